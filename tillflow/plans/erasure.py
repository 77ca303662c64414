"""Erase the PII of users who closed their account, leaving their orders and payments unchanged."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    when,
)

from tillflow.functions.documents import with_members
from tillflow.operators.relational import union_all
from tillflow.operators.staging import get_latest_events, parse_payloads
from tillflow.operators.star import placeholder_email
from tillflow.plans.quality import ChecksFailed
from tillflow.plans.star_load import star_table
from tillflow.session import materialize, run_concurrently
from tillflow.sources.bronze import dead_letter_table, log_table
from tillflow.sources.lake import Lake
from tillflow.topics import USERS

# Parse fields without defaults so that an event that omits is_active is not treated as an account closure.
_USERS_WITHOUT_DEFAULTS = replace(
    USERS, fields=tuple(replace(field, default=None) for field in USERS.fields)
)
_RECEIPT_COLUMNS = ("log_rows", "stored_rows", "letters")


def find_closed_accounts(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the IDs of users marked inactive by their latest event or, if they have no event, by their stored row."""
    event_status = get_latest_events(log, _USERS_WITHOUT_DEFAULTS, "is_active").select(
        "user_id", col("is_active").eqNullSafe(False).alias("says")
    )
    accounts = event_status.join(
        users.select("user_id", "is_active"), "user_id", "full"
    ).dropna(subset="user_id")
    return accounts.filter(coalesce("says", ~col("is_active"))).select(
        "user_id", lit(True).alias("closed")
    )


def erase_closed_accounts(
    log: DataFrame, letters: DataFrame, users: DataFrame, target: Lake
) -> DataFrame:
    """Write the raw log, dead letters and user dimension to ``target`` with closed accounts' PII removed.

    Emails and names are replaced with placeholders, cities are cleared, and dead-lettered user events that mention a
    closed account are dropped. The written tables are verified, and :class:`ChecksFailed` is raised if any PII
    remains. Returns an erasure receipt with each closed account's row count per table. The operation is idempotent.
    """
    closed_accounts = materialize(find_closed_accounts(log, users))
    is_closed = col("closed")
    redacted_payload = when(
        is_closed, with_members(col("payload"), _pii_replacements())
    ).otherwise(col("payload"))
    user_events = (
        _flag_user_events(log, closed_accounts)
        .withColumn("payload", redacted_payload)
        .select(*log.columns, "user_id", "closed")
    )
    user_events = materialize(user_events)
    mentions = materialize(_find_account_mentions(letters, closed_accounts))

    redacted_log = log.filter(col("topic_name") != USERS.name).unionByName(
        user_events.select(*log.columns)
    )
    retained_dead_letters = letters.join(
        mentions, _dead_letter_key() == col("letter"), "left_anti"
    )
    redacted_columns = {
        name: when(is_closed, value).otherwise(col(name))
        for name, value in _pii_replacements().items()
    }
    redacted_users = (
        users.join(closed_accounts, "user_id", "left")
        .withColumns(redacted_columns)
        .drop("closed")
    )
    writes = {
        "log": partial(log_table(target).replace, redacted_log),
        "letters": partial(dead_letter_table(target).replace, retained_dead_letters),
        "users": partial(star_table(target, USERS).replace, redacted_users),
    }
    _require_erased(closed_accounts, **run_concurrently(target.spark, writes))

    rows_by_source = dict(
        zip(
            _RECEIPT_COLUMNS,
            (
                user_events.filter(is_closed),
                users.join(closed_accounts, "user_id"),
                mentions,
            ),
        )
    ) | {"": closed_accounts}
    tagged_rows = union_all(
        df.select("user_id", lit(name).alias("place"))
        for name, df in rows_by_source.items()
    )
    return tagged_rows.groupBy("user_id").agg(
        *[count_if(col("place") == name).alias(name) for name in _RECEIPT_COLUMNS]
    )


def _pii_replacements() -> dict[str, Column | None]:
    return {
        "email": placeholder_email(col("user_id")),
        "full_name": col("user_id"),
        "city": None,
    }


def _flag_user_events(log: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    """Return all user events, including unreadable ones, with a ``closed`` flag for closed accounts."""
    return parse_payloads(log, _USERS_WITHOUT_DEFAULTS).join(
        closed_accounts, "user_id", "left"
    )


def _dead_letter_key() -> Column:
    return sha2(concat_ws("/", sha2("source_topic", 256), "payload"), 256)


def _find_account_mentions(letters: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    """Return one row per dead-lettered user event and closed account it mentions. Payloads may not be valid JSON."""
    tokens = array_distinct(regexp_extract_all("payload", lit("[A-Za-z0-9-]+"), 0))
    rejected = letters.filter(col("source_topic") == USERS.name).withColumn(
        "letter", _dead_letter_key()
    )
    return rejected.select("letter", explode(tokens).alias("user_id")).join(
        closed_accounts, "user_id", "left_semi"
    )


def _require_erased(
    closed_accounts: DataFrame, log: DataFrame, letters: DataFrame, users: DataFrame
) -> None:
    actual = array(*_pii_replacements())
    expected = array(*map(lit, _pii_replacements().values()))
    closed_account_dfs = (
        _flag_user_events(log, closed_accounts).filter("closed"),
        users.join(closed_accounts, "user_id"),
    )
    unredacted_dfs = [
        *(df.filter(actual != expected) for df in closed_account_dfs),
        _find_account_mentions(letters, closed_accounts),
    ]
    if count := union_all(df.select("user_id") for df in unredacted_dfs).count():
        raise ChecksFailed(f"{count} rows still hold details of closed accounts")
