"""Identify accounts that pay for each other or share an email address, as leads for fraud investigations.

The guest account is always excluded because it is shared by many people and would link unrelated accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from tillflow.functions.values import trimmed_ascii_upper
from tillflow.operators.alerts import FRAUD_THRESHOLD
from tillflow.operators.graph import (
    connected_components,
    propagate_scores,
    to_undirected,
)
from tillflow.operators.relational import join_parent, mark_for_shuffle_reuse, union_all
from tillflow.operators.staging import get_latest_events
from tillflow.operators.star import filter_booked_orders, get_booked_orders
from tillflow.session import materialize
from tillflow.topics import GUEST_USER_ID, ORDERS, PAYMENTS, USERS

LOWEST_RISK, HIGHEST_RISK = 1.0, 100.0


def _non_guest_user_id(col_name: str) -> Column:
    return nullif(col(col_name), lit(GUEST_USER_ID))


def _build_payer_owner_edges(payments_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return payments with the payer as ``node`` and the matching order's owner, if any, as ``neighbour``."""
    owners_df = orders_df.select(
        "order_id", _non_guest_user_id("user_id").alias("neighbour")
    )
    payers_df = payments_df.withColumn("node", _non_guest_user_id("user_id")).dropna(
        subset="node"
    )
    return join_parent(payers_df, owners_df, "order_id", "left")


def linked_accounts(log_df: DataFrame) -> DataFrame:
    """Return each account with the minimum user ID and the size of its connected component.

    Accounts that share an email are linked to the one with the minimum ID rather than pairwise, so the edge count
    grows linearly with the number of accounts per address.
    """
    users_df = mark_for_shuffle_reuse(
        get_latest_events(log_df, USERS, "email")
    ).withColumn("node", _non_guest_user_id("user_id"))
    orders_df = mark_for_shuffle_reuse(
        get_latest_events(log_df, ORDERS, "user_id", "product_id")
    )
    emails_df = users_df.withColumn(
        "mailbox", when(col("email").contains("@"), trimmed_ascii_upper(col("email")))
    )
    min_user_per_email_df = emails_df.groupBy("mailbox").agg(
        F.min("node").alias("neighbour")
    )
    edge_dfs = [
        join_parent(emails_df, min_user_per_email_df, "mailbox", "left"),
        _build_payer_owner_edges(
            get_latest_events(log_df, PAYMENTS, "order_id", "user_id"),
            filter_booked_orders(orders_df),
        ),
        orders_df.withColumns(
            {"node": _non_guest_user_id("user_id"), "neighbour": lit(None)}
        ),
    ]
    raw_edges_df = union_all(df.select("node", "neighbour") for df in edge_dfs)
    edges_df = materialize(raw_edges_df.dropna(subset="node").distinct())

    components_df = materialize(connected_components(edges_df))
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members_df = join_parent(components_df, groups_df, "component", "inner")
    accounts_df = edges_df.select("node").distinct().join(members_df, "node", "left")
    return accounts_df.select(
        col("node").alias("user_id"),
        coalesce("group_id", "node").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def propagate_risk(log_df: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """Flag accounts with a payment of at least ``threshold`` and propagate their risk over the payer-owner graph.

    An account's risk is half its base score (100 if flagged, otherwise 1) plus half its neighbours' mean risk.
    """
    payments_df = _build_payer_owner_edges(
        get_latest_events(log_df, PAYMENTS, "order_id", "user_id", "amount"),
        get_booked_orders(log_df),
    )
    edges_df = materialize(
        payments_df.groupBy("node", "neighbour").agg(F.max("amount").alias("amount"))
    )
    # Propagate only the excess over LOWEST_RISK, so components with no flagged accounts stay at exactly that value.
    flagged_df = edges_df.filter(col("amount") >= threshold).select(
        "node", lit(HIGHEST_RISK - LOWEST_RISK).alias("base")
    )
    risk = least(
        greatest(F.round(col("value") + LOWEST_RISK, 9), lit(LOWEST_RISK)),
        lit(HIGHEST_RISK),
    )
    return propagate_scores(to_undirected(edges_df), flagged_df.distinct()).select(
        col("node").alias("user_id"),
        "neighbours",
        (col("base") > 0).alias("flagged"),
        risk.alias("risk"),
    )
