"""Check type conversion and strict JSON parsing against hand-computed cases and Python's JSON parser."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.oracle import collect_records
from tillflow.functions import documents, values
from tillflow.functions.measures import risk_score

CASES = {
    values.as_int: {
        "0": 0,
        "-0": 0,
        "1.0": 1,
        "1e1": 10,
        "1.5E1": 15,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                "1.5",
                "1e-1",
                "1.00000000000000000001",
                "01",
                "+1",
                " 1",
                "1\n",
                "",
                "1e400",
            ]
        ),
    },
    values.as_money: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.0049999999999999999999": Decimal(0),
        "1.2e3": Decimal(1200),
        "1e-400": Decimal(0),
        "1e-999999999": Decimal(0),
        "0e999999999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            [
                "9999999999.995",
                "1e10",
                "1,5",
                ".5",
                "5.",
                "NaN",
                "Infinity",
                "1e999999999",
                "١٢",
            ]
        ),
    },
    values.as_boolean: {
        "true": True,
        "false": False,
        **dict.fromkeys(["TRUE", "1", "t", " true"]),
    },
    values.as_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T00:00:00", "0000-01-01"]
        ),
    },
    values.as_time: {
        "2024-01-01": datetime(2024, 1, 1),
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T23:30:00.1234569-05:00": datetime(2024, 1, 2, 4, 30, 0, 123456),
        "2024-01-01T00:00:00.5Z": datetime(2024, 1, 1, 0, 0, 0, 500000),
        **dict.fromkeys(["2024", "now", "2024-01-01Z"]),
        **dict.fromkeys(
            ["2024-01-01T24:00:00", "2024-01-01T10:00", "2024-01-01T10:00:60"]
        ),
    },
    values.as_uuid: {
        "ABCDEF00-0000-4000-8000-000000000001": "abcdef00-0000-4000-8000-000000000001",
        **dict.fromkeys(
            [
                "abcdef00000040008000000000000001",
                "abcdef00-0000-4000-8000-000000000001\n",
            ]
        ),
    },
}


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parses_valid_text_and_returns_null_otherwise(spark, read):
    input_df = spark.createDataFrame(pa.table({"text": list(CASES[read])}))
    results = collect_records(input_df.withColumn("value", read(col("text"))))
    assert {row["text"]: row["value"] for row in results} == CASES[read]


def test_risk_score_rounding_matches_python_for_every_amount_in_range(spark):
    amounts_df = spark.range(100_000, 181_000).select((col("id") / 100).alias("amount"))
    score_cols = {
        method: risk_score(col("amount"), lit(method), 1000.0)
        for method in ("CARD", "PAYPAL")
    }
    for row in collect_records(amounts_df.withColumns(score_cols)):
        base_score = min(row["amount"] / 1000 * 50, 90)
        assert row["CARD"] == Decimal(f"{base_score:.2f}")
        assert row["PAYPAL"] == Decimal(f"{min(base_score + 10, 99.9):.2f}")


def _check_json_in_python(text: str) -> tuple[bool, bool]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return True, isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False, False


def test_both_parsers_match_strict_python_json_parsing(spark):
    # Synthetic documents, either randomly mutated or crafted to break out of the wrapper the parsers add.
    rng = random.Random(1)
    valid_json = (
        '{"a": 1.5, "b": "x\\n\\u00e9", "c": {"a": [true, null, -2e3]}, "a": "last"}'
    )
    texts = {
        valid_json,
        " {}\n",
        "{}]",
        '{},"1"]',
        "{},{}",
        '{},{"_seal":"1"}]}',
        '{}],"x":[1',
        "",
        "1,",
        "\ufeff{}",
        "[]",
    }
    while len(texts) < 6000:
        start = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice([*'{}[]",:\\ \t0e.-/', "", "NaN", "null", "/**/"])
        texts.add(
            valid_json[:start]
            + replacement
            + valid_json[start + rng.choice([0, 0, 1, 1, 2, 5, 99]) :]
        )

    text_col = col("text")
    is_object = col("document").isNotNull()
    steps = [
        *documents.parse_fields(text_col, as_text=["b"], as_variant=["a"]),
        {"is_json": documents.is_json(text_col), "has_fields": is_object},
        *documents.parse_members(text_col),
        {"has_members": is_object},
    ]
    parsed_df = documents.apply_steps(
        spark.createDataFrame(pa.table({"text": sorted(texts)})), steps
    )
    for row in collect_records(parsed_df.drop("parsed", "document", "spelled_out")):
        assert (row["is_json"], row["has_fields"]) == _check_json_in_python(
            row["text"]
        ), row["text"]
        assert row["has_members"] == row["has_fields"]
        if row["has_fields"] and isinstance(json.loads(row["text"]).get("a"), str):
            assert row["a_text"] == json.loads(row["text"])["a"]
