"""Parse strings into typed values. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Spark's own cast would also accept "1d", "0x1p3", "NaN", "Infinity" and control characters.
_DECIMAL = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER = r"\A\s*[+-]?\d+\s*\z"
_BARE_INTEGER = r"\A[+-]?\d+\z"


def integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer with optional sign and surrounding whitespace; null if out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(sql_type))


def bare_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse like ``integer``, but reject surrounding whitespace."""
    return when(text.rlike(_BARE_INTEGER), text.try_cast(sql_type))


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) < float("inf")


def finite_double(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def flag(text: Column) -> Column:
    """Parse a form checkbox: 1 for exactly "1" or "true", and 0 for any other string."""
    return text.isin("1", "true").cast("int")
