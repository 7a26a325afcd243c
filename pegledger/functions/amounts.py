"""Parse amounts from strings and preserve their precision until output.

Floating-point sums depend on evaluation order, which is nondeterministic on a cluster. Amounts
therefore stay exact, in `*_micro` columns, through all aggregations and window functions, and are
converted to tokens only in `with_token_columns` or `in_tokens`.

No Spark numeric type holds 38 integer digits plus a fraction, so an exact amount is a struct with
two fields: `whole`, a decimal of integer micro-units, and `rest`, a double holding either a
fraction of a micro-unit or a value over 38 digits. Use `apply_to_parts` for arithmetic on it.
Numeric values are never dropped, and a sum of `whole` exceeding 38 digits raises an overflow error.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    struct,
    when,
)

from pegledger.functions import ColumnOrName, as_column

MICRO_PER_TOKEN = 1e6
EXACT_SUFFIX = "_micro"

WHOLE_UNITS = "decimal(38,0)"

_AMOUNT_PARTS = ("whole", "rest")
_FRACTION_PLACES = 9
_NUMERIC_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*\z"


def unquote(text: ColumnOrName) -> Column:
    """Remove all double quotes from the string. Escape sequences are not interpreted."""
    return replace(text, lit('"'))


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]+\z")


def parse_whole_units(text: ColumnOrName) -> Column:
    """Parse 1 to 30 ASCII digits as a decimal, else null. The limit leaves headroom for sums."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]{1,30}\z"), text.cast(WHOLE_UNITS))


def try_parse_number(text: ColumnOrName) -> Column:
    """Parse a double, allowing a sign, fraction, exponent and padding; return null if invalid."""
    text = as_column(text)
    return when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse like `try_parse_number`, but fail the job on a non-numeric string."""
    text = as_column(text)
    parse_error = raise_error(concat(lit("Malformed amount: "), text))
    return coalesce(try_parse_number(text), when(text.isNotNull(), parse_error))


def parse_exact_amount(text: ColumnOrName) -> Column:
    """Parse a string into an exact amount struct. Both fields are null for non-numeric input."""
    text, number = as_column(text), try_parse_number(text)
    # Check the range first: casting a string with an extreme exponent to decimal is very slow.
    in_range_text = when(F.abs(number).between(0.5, 1e38), text)
    whole = in_range_text.try_cast(WHOLE_UNITS)
    decimal_value = in_range_text.try_cast(f"decimal(38,{_FRACTION_PLACES})")
    return struct(
        when(number.isNotNull(), or_zero(whole)).alias("whole"),
        when(whole.isNull(), number)
        .otherwise(or_zero(decimal_value - F.round(decimal_value)))
        .alias("rest"),
    )


def units_to_exact_amount(units: ColumnOrName) -> Column:
    """Convert integer micro-units to an exact amount struct."""
    units = as_column(units)
    zero_remainder = when(units.isNotNull(), 0.0)
    return struct(units.cast(WHOLE_UNITS).alias("whole"), zero_remainder.alias("rest"))


def apply_to_parts(linear_op: Callable[..., Column], *amounts: ColumnOrName) -> Column:
    """Apply a linear operation (e.g. sum, difference, running total) to exact amounts per field."""
    columns = list(map(as_column, amounts))
    return struct(
        *(
            linear_op(*(col[part] for col in columns)).alias(part)
            for part in _AMOUNT_PARTS
        )
    )


def to_micro_units(amount: ColumnOrName) -> Column:
    """Convert an exact amount struct to micro-units as a double."""
    amount = as_column(amount)
    return amount["whole"].cast("double") + F.round(amount["rest"], _FRACTION_PLACES)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return or_zero(F.sum(when(condition, as_column(value))))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise. The result is null if any input is null."""
    return reduce(operator.add, map(as_column, columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive.

    Dividing two high-precision decimals directly would round the result to six decimal places.
    """
    denominator = as_column(denominator).cast("double")
    return when(denominator > 0, as_column(numerator).cast("double") / denominator)


def to_tokens(units: ColumnOrName) -> Column:
    """Convert micro-units to tokens."""
    return as_column(units).cast("double") / MICRO_PER_TOKEN


def exact_column_name(name: str) -> str:
    """Return the name of the exact micro-unit column for the amount `name`."""
    return name + EXACT_SUFFIX


def exact_columns(df: DataFrame) -> list[str]:
    """Return the names of all exact micro-unit columns."""
    return [name for name in df.columns if name.endswith(EXACT_SUFFIX)]


def with_token_columns(df: DataFrame) -> DataFrame:
    """Add a token column `x` at the position of each `x_micro`, and move `x_micro` to the end.

    Reports are stored with this schema: consumers read tokens, and later runs read exact amounts.
    """
    exact_names = exact_columns(df)
    token_columns = {
        n: to_tokens(to_micro_units(n)).alias(n.removesuffix(EXACT_SUFFIX))
        for n in exact_names
    }
    return df.select(
        *(token_columns.get(name, name) for name in df.columns), *exact_names
    )


def drop_exact_columns(df: DataFrame) -> DataFrame:
    """Drop the `*_micro` columns from a stored report, leaving the consumer-facing columns."""
    return df.drop(*exact_columns(df))


def drop_token_columns(df: DataFrame) -> DataFrame:
    """Drop the token columns added by `with_token_columns`."""
    return df.drop(*(name.removesuffix(EXACT_SUFFIX) for name in exact_columns(df)))


def in_tokens(df: DataFrame) -> DataFrame:
    """Replace each `x_micro` column with a token column `x`."""
    return drop_exact_columns(with_token_columns(df))
