"""Helpers for building small test corpora. All words, texts and ids are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.oracle import collect_records

SYLLABLES = {
    "aa": "ta ko mi ra ne su hi yo ka no shi tsu".split(),
    "bb": "sch ung keit ver ein ach lich tz ö ü pf er".split(),
    "cc": "eau oi ré que ment è lle ç ou an ier tre".split(),
    "dd": "ст про ов ни ка ль же ый ра то ск ем".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "…",
    "12 34",
    "a\x00b \U0001f600 e\u0301",
    "\u00a0\u2003",
    "y" * 70_000,
]

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_NAMES = [
    "row",
    "added",
    "key",
    "node",
    "spans",
    "text_hash",
    "slice_no",
    "position",
    "a.b",
    "odd `name`",
]


def generate_words(n_words: int, seed: int, language: str = "aa") -> list[str]:
    """Generate random words with a skewed distribution: a few short words are common and most others are rare."""
    rng = random.Random(f"{language}-{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4, 4])))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, language: str = "aa") -> str:
    return " ".join(generate_words(n_words, seed, language))


def replace_random_words(text: str, fraction: float, seed: int) -> str:
    """Return the text with the given fraction of its words replaced at random."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame with at most two partitions. ``columns`` maps column names to Arrow type names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), doc_id="int64", text="string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit("untouched").alias(name) for name in CLASHING_NAMES])


def clashing_columns_preserved(records: list[dict]) -> bool:
    return all(row[name] == "untouched" for row in records for name in CLASHING_NAMES)


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return the rows as dicts."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{Path(data_dir, name)}.parquet')"
        )
    return collect_records(connection.sql(query).to_arrow_table())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
