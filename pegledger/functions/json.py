"""Typed JSON accessors that never raise on malformed or unexpected JSON.

Text is parsed once into Spark's variant type, which distinguishes strings, numbers and containers
and keeps the rest of an array readable when one element has an unexpected type.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from pegledger.functions import ColumnOrName, as_column
from pegledger.functions.amounts import parse_whole_units

BODY = "body"

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_MAX_BIGINT_DIGITS = 19
# Matches through the next unquoted number with _MAX_BIGINT_DIGITS+ digits and a zero fraction.
_LONG_ZERO_FRACTION = rf'\G(?:[^".]++|{JSON_STRING}|(?<!\d{{{_MAX_BIGINT_DIGITS}}})\.|\.(?!0++[^\deE]))*+\.0++'
# Random, so that crafted input cannot forge the sentinel and close the wrapper array early.
_SENTINEL = secrets.randbits(62)


def with_body(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse `text` into a `body` column, which is null unless `text` is exactly one JSON value."""
    # Spark's parser ignores trailing content after the first value. Wrap in an array to detect it.
    wrapped = concat(lit("["), text, lit(f",{_SENTINEL}]"))
    # Parsing drops the ".0" of a long number. Append an exponent to distinguish it from an integer.
    marked = regexp_replace(wrapped, _LONG_ZERO_FRACTION, "$0e0")
    values = try_parse_json(
        when(as_column(text).contains(".0"), marked).otherwise(wrapped)
    )
    # The generator stops the optimizer from inlining the parse into every downstream filter.
    parsed = df.withColumn(BODY, explode(array(json_array(values, "$"))))
    has_sentinel = try_variant_get(get(BODY, 1), "$", "bigint") == _SENTINEL
    return parsed.withColumn(BODY, when(has_sentinel, get(BODY, 0)))


def json_type(value: ColumnOrName, path: str) -> Column:
    """Return the field's Spark type name, such as `STRING`, or null if the field is missing."""
    return schema_of_variant(try_variant_get(value, path, "variant"))


def json_has(value: ColumnOrName, path: str) -> Column:
    """Check whether the field exists and is not JSON null."""
    return coalesce(json_type(value, path) != "VOID", lit(False))


def json_is_object(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object."""
    return coalesce(json_type(value, "$").startswith("OBJECT"), lit(False))


def json_text(value: ColumnOrName, path: str) -> Column:
    """Extract any field as a string. This is the cheapest accessor and suffices to match names."""
    return try_variant_get(value, path, "string")


def json_string(value: ColumnOrName, path: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return when(json_type(value, path) == "STRING", json_text(value, path))


def json_scalar(value: ColumnOrName, path: str) -> Column:
    """Return a string, number or boolean field as a string, or null for an array or object."""
    base_type = substring_index(json_type(value, path), "<", 1)
    return when(~base_type.isin("ARRAY", "OBJECT"), json_text(value, path))


def json_whole_units(value: ColumnOrName, path: str) -> Column:
    """Parse a string or number field of 1 to 30 ASCII digits. Return null for anything else."""
    text = json_text(value, path)
    # 5.0 is rendered as 5, so detect the fraction by type: a decimal short enough to be a bigint.
    had_fraction = json_type(value, path).startswith("DECIMAL") & (
        length(text) < _MAX_BIGINT_DIGITS
    )
    return when(~had_fraction, parse_whole_units(text))


def json_array(value: ColumnOrName, path: str) -> Column:
    """Return the field as an array of variants, or null if it is not an array."""
    return try_variant_get(value, path, "array<variant>")
