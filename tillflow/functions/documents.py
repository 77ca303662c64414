"""Strict JSON parsing with built-in Spark functions.

Spark's parsers ignore trailing content after the first value, so ``{"a": 1} x`` would be accepted. Both parsers
here wrap the input in a two-element array whose second element is a checksum of the input. The checksum is
parsed as the second element only if the input is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    parse_json,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps each JSON type to the prefixes of the type names returned by ``schema_of_variant``.
TYPE_CODES = {
    "string": ("STR",),
    "number": ("BIG", "DEC", "DOU"),
    "boolean": ("BOO",),
    "null": ("VOI",),
    "array": ("ARR",),
    "object": ("OBJ",),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Captures the next number literal outside a string (group 2) and the text preceding it (group 1).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Matches the parser's output for a number converted to double, or a negative zero, delimited by newlines.
_REWRITTEN_NUMBER = r'\n(-?\d++\.[\dE-]++|0|"?-?Infinity"?)\n'
_DIGITS_KEY = "digits_7c1e5b0a94d2"

# Ordered ``withColumns`` mappings, each building on earlier ones. Intermediate columns avoid repeated parsing.
Steps = list[dict[str, Column]]


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_checksum(text: Column) -> Column:
    return try_parse_json(concat(lit("["), text, lit(',"'), _checksum(text), lit('"]')))


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    return (
        try_variant_get(_parse_with_checksum(text), "$[1]", "string") == _checksum(text)
    ).eqNullSafe(True)


def parse_members(text: Column) -> Steps:
    """Return steps that add ``document``, a map of all top-level fields, or null if the text is not a single object."""
    parsed = col("parsed")
    is_valid = try_variant_get(parsed, "$[1]", "string") == col("seal")
    return [
        {"parsed": _parse_with_checksum(text), "seal": _checksum(text)},
        {
            "document": when(
                is_valid, try_variant_get(parsed, "$[0]", "map<string, variant>")
            )
        },
    ]


def parse_fields(
    text: Column, as_text: Sequence[str], as_variant: Sequence[str]
) -> Steps:
    """Return steps that add ``document``, a nullable struct of the given fields, and a ``<field>_text`` per field.

    Parsing as text is much faster, but unlike a variant it cannot distinguish ``1`` from ``"1"`` or null from missing.
    Both convert some numbers to double. The few affected documents are reparsed to recover the original literals.
    """
    field_types = dict.fromkeys([*as_text, "_seal"], "string") | dict.fromkeys(
        as_variant, "variant"
    )
    ddl = ", ".join(f"`{name}`: {data_type}" for name, data_type in field_types.items())
    wrapped = concat(
        lit('{"pair":['), text, lit(',{"_seal":"'), _checksum(text), lit('"}]}')
    )
    parsed = from_json(
        wrapped, f"pair array<struct<{ddl}>>, malformed string", _STRICT_JSON_OPTIONS
    )
    is_valid = isnull("parsed.malformed") & (
        get("parsed.pair", 1)["_seal"] == col("seal")
    )
    document = col("document")
    is_lossy = concat_ws(
        "\n", lit(""), *[document[name] for name in as_text], lit("")
    ).rlike(_REWRITTEN_NUMBER)
    for name in as_variant:
        is_lossy |= schema_of_variant(document[name]) == "DOUBLE"
    return [
        {"parsed": parsed, "seal": _checksum(text)},
        {"document": when(is_valid, get("parsed.pair", 0))},
        {"spelled_out": when(is_lossy, try_parse_json(_wrap_number_literals(text)))},
        {
            f"{name}_text": coalesce(
                _get_number_literal(name), variant_to_text(document[name])
            )
            for name in (*as_text, *as_variant)
        },
    ]


def _wrap_number_literals(text: Column) -> Column:
    """Replace each number in valid JSON with an object that stores the literal as a string under a reserved key."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1{{"{_DIGITS_KEY}":"$2"}}')


def _get_number_literal(name: str) -> Column:
    return try_variant_get("spelled_out", f"$.{name}.{_DIGITS_KEY}", "string")


def with_members(text: Column, updates: Mapping[str, Column | None]) -> Column:
    """Set top-level JSON fields to strings, or remove those mapped to ``None``. Number literals are preserved."""
    members = parse_json(_wrap_number_literals(text)).cast("map<string, variant>")
    unchanged = map_filter(members, lambda name, _: ~name.isin(*updates))
    new_values = {
        name: value.cast("variant")
        for name, value in updates.items()
        if value is not None
    }
    updated = map_from_arrays(lit(list(new_values)), array(*new_values.values()))
    return regexp_replace(
        to_json(map_concat(unchanged, updated)),
        rf'\{{"{_DIGITS_KEY}":"([^"]*+)"}}',
        "$1",
    )


def field_text(name: str) -> Column:
    """Return a field's text column from :func:`parse_fields`; null if the field is missing or JSON null."""
    return col(f"{name}_text")


def apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add each step's columns to the DataFrame, in order."""
    return reduce(lambda acc, step: acc.withColumns(step), steps, df)


def type_code(value: Column) -> Column:
    """Return a variant's type code (see :data:`TYPE_CODES`); null for a missing value."""
    return substring(schema_of_variant(value), 1, 3)


def has_type(value: Column, json_type: str) -> Column:
    """Return whether a variant has the given JSON type; null for a missing value."""
    return type_code(value).isin(*TYPE_CODES[json_type])


def type_name(code: Column) -> Column:
    """Return the JSON type name for a :func:`type_code`."""
    return coalesce(
        *[when(code.isin(*codes), name) for name, codes in TYPE_CODES.items()]
    )


def variant_to_text(value: Column) -> Column:
    """Return the content of a string variant, or the JSON text of any other variant. JSON null becomes null."""
    return value.try_cast("string")


def is_unambiguous_string(text: Column) -> Column:
    """Return whether a field's text must have come from a JSON string, as no other type serializes that way."""
    return ~text.rlike(r'\A([\[{"]|(true|false|[-+.\deE]+)\z)')
