"""Column helpers for number parsing, safe division and null or non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

# ASCII digits with an optional sign, decimal point and exponent. A plain cast would also accept
# "1d" and "0x1p3".
DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_number(text: Column | str) -> Column:
    """Parse a string as a double, ignoring surrounding spaces. Return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Unlike `/`, this stays exact beyond 2^53."""
    return call_function("div", as_column(dividend), lit(divisor))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rate(count: Column | int, seconds: Column) -> Column:
    """Return events per second, or null if `seconds` is not positive."""
    return when(seconds > 0, try_divide(lit(count), seconds))
