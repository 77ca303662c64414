"""Name the refreshed models in the session's catalog, so that plain SQL finds ``gold.daily_revenue``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    posexplode,
    when,
    xxhash64,
)

from tillflow.operators.relational import literal_rows, union_all
from tillflow.plans.refresh import (
    LAYER_BY_MODEL,
    LAYERS,
    STAGING_MODELS,
    model_table,
    staging_columns,
)
from tillflow.session import map_concurrently
from tillflow.sources.lake import Lake

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def register_models(lake: Lake) -> None:
    """Register a ``<layer>.<model>`` view over the latest complete version of every published model.

    This requires only the lake, so any later session can call it without a rebuild or a metastore. Replacing or
    dropping a view never affects the underlying files.
    """

    def register_view(name: str) -> None:
        source = f"parquet.`{model_table(lake, name).location().replace('`', '``')}`"
        query = f"SELECT * FROM {source}"
        if name in STAGING_MODELS:
            query = f"SELECT {', '.join(staging_columns(STAGING_MODELS[name]))} FROM {source} WHERE fault IS NULL"
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {LAYER_BY_MODEL[name]}.{name} AS {query}"
        )

    for layer in LAYERS:
        lake.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {{folder}}",
            folder=lake.path(f"schemas.{layer}"),
        )
    map_concurrently(
        lake.spark,
        register_view,
        [name for name in LAYER_BY_MODEL if model_table(lake, name).exists()],
    )


def describe_columns(spark: SparkSession) -> DataFrame:
    """Profile the registered models' columns in one pass: exact row and null counts and approximate distinct counts."""
    entries, value_dfs = [], []
    for name, layer in LAYER_BY_MODEL.items():
        model_df = spark.table(f"{layer}.{name}")
        hashes = [
            when(col(column).isNotNull(), xxhash64(column))
            for column in model_df.columns
        ]
        unpivoted_df = model_df.select(
            posexplode(array(*hashes)).alias("place", "value")
        )
        value_dfs.append(
            unpivoted_df.select((col("place") + len(entries)).alias("number"), "value")
        )
        entries += [
            {"layer": layer, "model_name": name, "column_name": column}
            for column in model_df.columns
        ]

    aggregates = {
        "row_count": count("*"),
        "null_count": count_if(col("value").isNull()),
        "distinct_values": hll_sketch_estimate(hll_sketch_agg("value", _SKETCH_BITS)),
    }
    stats_df = (
        union_all(value_dfs)
        .groupBy("number")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    metadata = [entry | {"number": index} for index, entry in enumerate(entries)]
    metadata_df = literal_rows(
        spark,
        metadata,
        "number int, layer string, model_name string, column_name string",
    )
    return metadata_df.join(stats_df, "number", "left").fillna(0).drop("number")
