"""Numeric transformations.

These are applied to dozens of columns at once, so they take column names and build each
expression in one step.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from almoner.functions.literals import quoted


def signed_log(col_name: str) -> Column:
    """Return sign(x) * ln(1 + |x|), which compresses amounts while keeping losses negative."""
    value = f"double({quoted(col_name)})"
    return expr(f"signum({value}) * log1p(abs({value}))")


def clipped_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio clipped to [-1, 1]: the numerator's sign if dividing by zero, 0 for nulls."""
    numerator = quoted(numerator)
    denominator = quoted(denominator)
    return expr(
        f"""CASE WHEN {numerator} IS NULL OR {denominator} IS NULL OR {numerator} = 0 THEN 0D
                 WHEN {denominator} = 0 THEN signum({numerator})
                 ELSE greatest(-1D, least(1D, {numerator} / {denominator})) END"""
    )


def z_score(col_name: str, mean: float, stddev: float) -> Column:
    """Standardize a column with the given mean and standard deviation; 0 for a constant column."""
    if not stddev:
        return lit(0.0)
    return expr(f"({quoted(col_name)} - ({mean!r}D)) / {stddev!r}D")
