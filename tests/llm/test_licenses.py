"""Tests for license detection on text the classifier was not trained on."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    clashing_columns_preserved,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.oracle import collect_records
from tillflow.llm import queries
from tillflow.llm.license_templates import standard_templates
from tillflow.llm.licenses import scan_licenses, train_license_model

# Synthetic notices and sentences; none of them is a training template.
HELD_OUT = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and "
    'associated\n# documentation files (the "Software"), to deal in it.': "MIT",
    "Copyright 2031 Example Ltd. All rights reserved. Made available under the Apache License, Version 2.0": "Apache",
    "You may share this under the GNU General Public License, version 2 or later.": "GPL",
    "The library is covered by the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is published under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": "BSD",
    "Photo by A. Tester, licensed CC BY-SA 4.0": "CC-BY-SA",
    "Shared under CC BY-NC-ND 4.0 by its author.": "CC-BY-NC-ND",
    "Text licensed under cc by 4.0": "CC-BY",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This work is licensed under the Zorblax Community License.": "unknown",
    "Distributed under the terms of the Frobnitz Public License, version 7.": "unknown",
    "She studied at MIT and later flew an Apache helicopter.": "none",
    "His driving license lay under the general clutter in the public library.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        make_documents_df(
            spark, [(seed, generate_text(40, seed)) for seed in range(200)]
        )
    )


def detect_licenses(spark, model, texts) -> dict[str, str]:
    return dict(
        scan_licenses(make_documents_df(spark, enumerate(texts)), model)
        .select("text", "license")
        .collect()
    )


def test_classifies_held_out_texts(spark, model):
    assert detect_licenses(spark, model, HELD_OUT) == HELD_OUT


def test_detects_every_template_inside_long_paragraph(spark, model):
    expected = {
        f"{generate_text(150, 1)} {template} {generate_text(150, 2)}": family
        for family, templates in standard_templates().items()
        for template in templates
    }
    assert detect_licenses(spark, model, expected) == expected


def test_findings_have_paragraph_offsets_and_are_empty_for_edge_cases(spark, model):
    notices = ["Released under the MIT License.\r\n", "Licensed under the GNU GPL."]
    text = f"{generate_text(30_000, 0, 'cc')}.\n{notices[0]}{generate_text(9, 1)}\n\n{notices[1]}"
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(None, text) for text in [text, text, *EDGE_CASE_TEXTS]]
        )
    )
    first, second, *edge_case_rows = actual = collect_records(
        scan_licenses(docs, model)
    )
    assert first == second and (first["license"], first["licenses"]) == (
        "MIT",
        ["GPL", "MIT"],
    )
    assert [
        text.encode()[finding["start"] : finding["end"]].decode()
        for finding in first["findings"]
    ] == notices
    assert all(
        (row["license"], row["findings"]) == ("none", []) for row in edge_case_rows
    ) and clashing_columns_preserved(actual)


def test_trains_on_custom_templates_with_empty_corpus(spark):
    model = train_license_model(
        make_documents_df(spark, []), {"house": ["For the staff of Example Ltd only."]}
    )
    assert scan_licenses(make_documents_df(spark, []), model).collect() == []
    assert detect_licenses(
        spark, model, ["For the staff of Example Ltd only", None]
    ).popitem() == (None, "none")
    assert set(
        detect_licenses(spark, model, ["FOR THE STAFF OF EXAMPLE LTD ONLY"]).values()
    ) == {"house"}


def test_query_detects_corpus_notices_without_false_positives(spark, corpus_dir):
    license_phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    rows = run_duckdb_query(corpus_dir, "SELECT doc_id, text FROM documents")
    expected = {
        row["doc_id"]: [
            family
            for family, phrase in license_phrases.items()
            if phrase in row["text"]
        ]
        for row in rows
    }
    assert (
        dict(
            queries.document_licenses(spark, corpus_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
