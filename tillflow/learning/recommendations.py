"""Recommend the products each customer is most likely to order next.

A product's score is the customer's category affinity times the product's share of that category's buyers. Affinity
is the category's share of the customer's purchased products, smoothed towards its share across all customers.

No customer-product cross join is needed. The score is monotonic in popularity within a category, and also across
all categories the customer has never ordered from. For a customer who has purchased n products, the exact top k
are therefore among the k + n most popular products in each of their categories and in the shop overall.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillflow.functions.values import instant
from tillflow.learning.store import save_model
from tillflow.operators.relational import join_parent
from tillflow.operators.sequences import with_rank
from tillflow.operators.staging import get_latest_events
from tillflow.operators.star import UNKNOWN, get_booked_orders
from tillflow.session import materialize
from tillflow.sources.lake import Lake
from tillflow.topics import GUEST_USER_ID, PRODUCTS

MODEL_NAME = "recommendations"
USER_PRODUCT_KEY = ["user_id", "product_id"]

# Weight of the global prior, as a pseudo-count of products purchased by the customer.
PRIOR_WEIGHT = 3.0

_GLOBAL_SCOPE = "shop"
_RANKS_PER_BLOCK = 10_000
_CANDIDATES_PER_TASK = 500_000


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into ``rank`` 1 to ``max_rank``. Large ranges are split into blocks and spread across tasks."""
    blocks = df.withColumn(
        "block", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    )
    ranks = sequence("block", least(col("block") + _RANKS_PER_BLOCK - 1, max_rank))
    return blocks.repartition(*blocks.columns).select(
        *df.columns, explode(ranks).alias("rank")
    )


def score_candidates(purchases: DataFrame, k: int) -> DataFrame:
    """Score the unpurchased products that could rank in a customer's top ``k`` by model score or by ``buyers``.

    ``purchases`` must have one row per customer and product, with the product's ``category``.
    """
    scopes = array(lit(_GLOBAL_SCOPE), concat(lit("category "), "category"))
    scoped = purchases.select(*USER_PRODUCT_KEY, explode(scopes).alias("shelf"))
    popularity = scoped.groupBy("shelf", "product_id").agg(count("*").alias("buyers"))
    ranked = with_rank(
        popularity, "rank", [-col("buyers"), "product_id"], within=["shelf"]
    )
    ranked = join_parent(
        ranked,
        scoped.groupBy("shelf").agg(count("*").alias("shelf_buyers")),
        "shelf",
        "inner",
    )

    purchase_counts = scoped.groupBy("user_id", "shelf").agg(count("*").alias("owned"))
    candidate_ranks = _explode_ranks(purchase_counts, col("owned") + k)
    buyer_share = col("buyers") / col("shelf_buyers")
    affinity_score = when(
        col("shelf") != _GLOBAL_SCOPE, col("owned") * buyer_share
    ).otherwise(0.0)
    # Spark sizes joins and tasks from the pre-explode input. Without the hint and repartition, it would broadcast
    # the candidate ranks and aggregate all customers' candidates in the single task that holds the ranking.
    candidates = join_parent(
        candidate_ranks, ranked.hint("shuffle_hash"), ["shelf", "rank"], "inner"
    )
    num_purchases = purchases.count()
    max_candidates = 2 * num_purchases * (k + 1)
    num_partitions = max(
        purchases.sparkSession.sparkContext.defaultParallelism,
        max_candidates // _CANDIDATES_PER_TASK + 1,
    )
    candidates = candidates.repartition(num_partitions, *USER_PRODUCT_KEY).groupBy(
        *USER_PRODUCT_KEY
    )
    candidates = candidates.agg(
        F.max("buyers").alias("buyers"), F.max(affinity_score).alias("own_taste")
    )
    score = col("own_taste") + PRIOR_WEIGHT * col("buyers") / num_purchases
    return candidates.join(purchases, USER_PRODUCT_KEY, "left_anti").select(
        *USER_PRODUCT_KEY, "buyers", score.alias("score")
    )


def top_k_per_customer(candidates: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return each customer's top ``k`` candidates, breaking ties by product ID. Tasks prune rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(desc(score_col), "product_id")
    )
    return candidates.withColumn("row_no", row_number).filter(col("row_no") <= k)


def _hit_counts(candidates: DataFrame, holdout_df: DataFrame, k: int) -> dict[str, int]:
    """Count holdout customers, and those with a top-``k`` hit from the model and from the popularity baseline."""
    outcomes = holdout_df.select(*USER_PRODUCT_KEY)
    score_cols = {"hits": "score", "baseline_hits": "buyers"}
    for name, score_col in score_cols.items():
        recommendations = top_k_per_customer(candidates, score_col, k).select(
            *USER_PRODUCT_KEY, lit(1).alias(name)
        )
        outcomes = outcomes.join(recommendations, USER_PRODUCT_KEY, "left")
    per_customer = outcomes.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in score_cols]
    )
    totals = per_customer.agg(
        count("*").alias("judged"), *[count(name).alias(name) for name in score_cols]
    )
    return totals.first().asDict()


def recommend_products(
    event_log: DataFrame, lake: Lake, cutoff: datetime, k: int = 5
) -> DataFrame:
    """Recommend products based on orders before ``cutoff``. Later orders are used only to evaluate the hit rate."""
    purchases = (
        get_booked_orders(event_log, "event_timestamp")
        .filter(col("user_id") != GUEST_USER_ID)
        .groupBy(*USER_PRODUCT_KEY)
        .agg((F.min("event_timestamp") < instant(cutoff)).alias("is_past"))
    )
    purchases = join_parent(
        purchases,
        get_latest_events(event_log, PRODUCTS, "category"),
        "product_id",
        "left",
    )
    purchases = materialize(purchases.fillna({"category": UNKNOWN}))
    candidates = materialize(score_candidates(purchases.filter("is_past"), k))

    customers = purchases.filter("is_past").select("user_id").distinct()
    holdout_df = join_parent(
        purchases.filter(~col("is_past")), customers, "user_id", "left_semi"
    )
    counts = _hit_counts(candidates, holdout_df, k)
    num_evaluated = max(counts["judged"], 1)
    rates = {
        "hit_rate": counts["hits"] / num_evaluated,
        "baseline_hit_rate": counts["baseline_hits"] / num_evaluated,
    }
    save_model(lake, MODEL_NAME, {"prior_weight": PRIOR_WEIGHT}, counts | rates)
    return top_k_per_customer(candidates, "score", k).select(
        "user_id", "row_no", "product_id", "score"
    )
