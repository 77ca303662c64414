"""Test WARC writing and fixity audits of deliberately corrupted files. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)
from tillflow.llm.fixity import RANGE_BYTES, audit_replica, build_merkle_trees
from tillflow.llm.warc import hash_records, read_files, split_records, write_warc


def make_warc_record(number: int, filler: bytes = b".") -> bytes:
    body = f"{number:06d}".encode() + filler * 3000
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <r%d>\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (number, len(body), body)
    )


def build_trees(spark, files):
    return build_merkle_trees(
        table(spark, list(files), warc_file="string", content="binary")
    )


def test_pages_round_trip_through_warc(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        make_warc_record(1).decode(),
        generate_text(500, 0, "dd"),
        "twice",
    ]
    rows = [
        (page_id, "http://site.example/\r\nContent-Length: 1", body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [rows[-1], (None, None, "nameless")]
    pages = with_clashing_columns(
        table(spark, rows, page_id="int64", url="string", html="string")
    )
    write_warc(
        pages, str(tmp_path / "archive"), datetime(2024, 1, 1), records_per_file=4
    )

    actual = []
    for leaf in hash_records(read_files(spark, str(tmp_path / "archive"))).collect():
        record_bytes = (tmp_path / "archive" / leaf.warc_file).read_bytes()[
            leaf.offset : leaf.offset + leaf.length
        ]
        actual.append(
            (leaf.record_id, record_bytes.partition(b"\r\n\r\n")[2][:-4].decode())
        )
    assert sorted(actual) == sorted(
        (f"urn:page:{'' if n is None else n}", body or "") for n, _, body in rows
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_corrupt_byte_affects_at_most_two_records_and_spans_cover_all_bytes(pack):
    rng = random.Random(0)
    intact = b"".join(pack(make_warc_record(number, b"")) for number in range(8))
    intact_spans = set(split_records(intact))
    assert sorted(record_id for *_, record_id in intact_spans) == [
        f"r{number}" for number in range(8)
    ]
    for offset in range(len(intact)):
        spans = list(
            split_records(intact[:offset] + rng.randbytes(1) + intact[offset + 1 :])
        )
        starts, ends, _ = zip(*spans)
        assert (0, *ends) == (*starts, len(intact)) and len(
            intact_spans - set(spans)
        ) <= 2


def test_audit_locates_all_corruption_types(spark):
    records = [make_warc_record(number) for number in range(100, 900)]
    large_file = b"".join(records)
    small_file = b"".join(records[:3])
    record_size = len(records[0])
    original = dict.fromkeys(
        ["same", None, "cut", "gap", "grown", "lost"], small_file
    ) | {"rot": large_file, "void": None}
    replica = original | {
        "rot": large_file.replace(records[5], make_warc_record(105, b"!")).replace(
            records[700], make_warc_record(800, b"!")
        ),
        "cut": small_file[: record_size + 10],
        "gap": records[0] + records[2],
        "grown": small_file + records[3],
        "new": records[9],
        "void": b"",
    }
    del replica["lost"]

    findings = audit_replica(
        build_trees(spark, original.items()),
        build_trees(
            spark, [*replica.items(), ("new", records[9]), ("same", small_file)]
        ),
    )
    assert sorted(
        findings.select("warc_file", "finding", "record_id", "offset").collect()
    ) == [
        ("", "intact", None, None),
        ("cut", "altered", "r101", record_size),
        ("cut", "missing", "r102", 2 * record_size),
        ("gap", "missing", "r101", record_size),
        ("gap", "shifted", "r102", 2 * record_size),
        ("grown", "unexpected", "r103", 3 * record_size),
        *[
            ("lost", "missing", f"r{100 + number}", number * record_size)
            for number in range(3)
        ],
        ("new", "unexpected", "r109", 0),
        ("rot", "altered", "r105", 5 * record_size),
        ("rot", "altered", "r800", 700 * record_size),
        ("same", "intact", None, None),
        ("void", "intact", None, None),
    ]


def test_audit_skips_matching_subtrees(spark):
    content = b"".join(make_warc_record(number) for number in range(100, 200))
    original = build_trees(spark, [("a", content)])
    replica = build_trees(spark, [("a", content.replace(b"000100", b"damage"))])
    is_leaf_past_first_range = (col("level") == 0) & (col("position") >= RANGE_BYTES)
    tampered_replica = replica.withColumn(
        "digest",
        when(is_leaf_past_first_range, "never looked at").otherwise(col("digest")),
    )
    assert audit_replica(original, tampered_replica).select(
        "record_id", "finding"
    ).collect() == [("r100", "altered")]


def test_empty_archive_has_no_findings(spark, tmp_path):
    pages = table(spark, [], page_id="int64", url="string", html="string")
    write_warc(pages, str(tmp_path / "a"), datetime(2024, 1, 1))
    assert (
        audit_replica(
            build_merkle_trees(read_files(spark, str(tmp_path / "a"))),
            build_trees(spark, []),
        ).collect()
        == []
    )
