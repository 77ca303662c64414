"""CLI entry point for ``python -m tillflow`` and ``spark-submit``."""

import sys

from tillflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
