from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Path to a realistic corpus of 1,000 documents."""
    return str(data_root / "sf0.01")
