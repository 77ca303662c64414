"""Business metric expressions shared by reports, alerts and streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_number,
    least,
    lit,
    to_date,
    trunc,
    try_divide,
    unix_micros,
    when,
)

MONEY_TOTAL = "decimal(22,2)"
LATE_AFTER = timedelta(minutes=30)
MICROS_PER_HOUR = 3_600_000_000

# Payment methods that add ten points to the risk score.
RISKIER_METHODS = ("PAYPAL", "NET_BANKING")


def is_successful_payment() -> Column:
    """Return whether a payment has status SUCCESS, the only status that counts as money received."""
    return col("payment_status") == "SUCCESS"


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def exact_ratio(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide two counts in decimal arithmetic, rounding half away from zero; null for a zero denominator."""
    return try_divide(numerator.cast("decimal(20,0)"), denominator).cast(data_type)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds between two timestamps, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def exceeds(micros: Column, limit: timedelta) -> Column:
    """Return whether a duration in microseconds is strictly greater than the limit."""
    return micros > limit // timedelta(microseconds=1)


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def risk_score(amount: Column, method: Column, threshold: float) -> Column:
    """Score a payment: linear in the amount (50 at the threshold, capped at 90), plus 10 for a riskier method.

    The total is capped at 99.9. ``format_number`` rounds the double's exact binary value half to even, whereas
    ``round`` and ``bround`` use its shortest decimal representation and differ on about one amount in sixty.
    """
    amount_score = least(amount / threshold * 50, lit(90.0))
    method_score = when(method.isin(*RISKIER_METHODS), 10.0).otherwise(0.0)
    score = least(amount_score + method_score, lit(99.9))
    return when(amount.isNotNull(), format_number(score, 2).try_cast("decimal(5,2)"))
