"""Numeric parsing for string values from data providers.

Each cast is guarded by a regex. Placeholders such as ``.`` and ``:`` are common, and every failed cast incurs the cost
of a JVM exception, even with ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, sequence, when

INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, returning null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def require_integer(text: Column, field_name: str, data_type: str = "int") -> Column:
    """Parse an integer, failing the job with an error that names ``field_name`` if the value is null or invalid."""
    message = concat(
        lit(f"{field_name} is not an integer: "), coalesce(text, lit("null"))
    )
    return coalesce(parse_integer(text, data_type), raise_error(message))


def parse_number(text: Column) -> Column:
    """Parse a finite double, returning null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_code(text: Column, num_digits: int | None = None) -> Column:
    """Parse a digits-only code, optionally of exactly ``num_digits``, as an integer. Return null if invalid."""
    quantifier = f"{{{num_digits}}}" if num_digits else "+"
    return when(text.rlike(rf"\A\d{quantifier}\z"), text.try_cast("int"))


def integers(first: Column, last: Column) -> Column:
    """Return the inclusive range of integers, or null if ``first > last``, where ``sequence`` would count down."""
    return when(first <= last, sequence(first, last))
