"""Projections for expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so each column is evaluated once per row.

    The optimizer pushes a filter below a plain projection by inlining the column's expression
    at every reference. It cannot push filters on a generator's output below that generator, so
    the columns are emitted by a single-row generator.
    """
    columns_struct = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(columns_struct)))
