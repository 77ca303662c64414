"""Parse the text of a JSON value into a typed value.

Every parser returns null for invalid input and never raises. Spark's casts are too lenient: they trim whitespace,
truncate ``1.5`` to 1 and accept ``2024`` as a timestamp. Each cast is therefore guarded by a regex.
"""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    ltrim,
    rtrim,
    substring_index,
    translate,
    trim,
    when,
)

from tillflow.topics import FieldType

MONEY = "decimal(12,2)"

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
_UUID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column) -> Column:
    """Return whether the text is exactly a JSON number."""
    return full_match(text, _NUMBER_PATTERN)


def is_whole(number: Column) -> Column:
    """Return whether a numeric string is an integer. Checks the digits directly, as a double would lose precision."""
    mantissa, exponent = (substring_index(lower(number), "e", side) for side in (1, -1))
    significant_digits = length(rtrim(translate(mantissa, "-.", ""), lit("0")))
    integer_digits = length(ltrim(substring_index(mantissa, ".", 1), lit("-")))
    is_integral = (significant_digits == 0) | (
        significant_digits <= integer_digits + exponent.try_cast("double")
    )
    return when(lower(number).contains("e"), is_integral).otherwise(
        ~number.rlike(r"\.0*+[1-9]")
    )


def is_below(number: Column, minimum: int) -> Column:
    """Return whether a numeric string is below a minimum. The regex catches negatives that underflow a double."""
    return (
        number.rlike(r"\A-[0.]*+[1-9]")
        if minimum == 0
        else number.try_cast("double") < minimum
    )


def as_int(text: Column) -> Column:
    """Parse a 32-bit integer. Integral values such as ``1.0`` and ``1e1`` are accepted."""
    return when(
        is_number(text) & is_whole(text), text.try_cast("double").try_cast("int")
    )


def as_money(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to two decimal places."""
    # Handle extreme values by magnitude, because rescaling a decimal like 1e-999999999 would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    return when(
        is_number(text) & (magnitude < 1e11),
        when(magnitude < 1e-3, "0").otherwise(text).try_cast(MONEY),
    )


def as_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (lowercase only)."""
    return when(text.isin("true", "false"), text == "true")


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(full_match(text, _DATE_PATTERN), text.try_cast("date"))


def as_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, truncated to microseconds. Values without an offset are treated as UTC."""
    return when(full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def as_uuid(text: Column) -> Column:
    """Parse a UUID and normalize it to lowercase so that IDs compare equal regardless of case."""
    return when(full_match(text, _UUID_PATTERN), lower(text))


_PARSERS = {
    FieldType.UUID: as_uuid,
    FieldType.INT: as_int,
    FieldType.MONEY: as_money,
    FieldType.BOOLEAN: as_boolean,
    FieldType.DATE: as_date,
    FieldType.TIME: as_time,
}


def as_kind(text: Column, field_type: FieldType) -> Column:
    """Parse text as the given field type."""
    return text if field_type is FieldType.TEXT else _PARSERS[field_type](text)


def trimmed_ascii_upper(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters only, so that Unicode look-alikes remain distinct."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as the system time zone."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return lit(in_utc(moment).isoformat()).cast("timestamp")
