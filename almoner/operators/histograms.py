"""Histograms with fixed, equal-width bins. Several can be computed in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, posexplode, when

from almoner.functions.literals import nested_lit


@dataclass(frozen=True)
class Bins:
    """``count`` bins from ``start``. Each includes its lower edge; the last includes both edges."""

    start: float
    width: float
    count: int

    def index(self, value: Column) -> Column:
        """Return the zero-based bin index of a value, or null if it is out of range."""
        raw_index = floor((value - self.start) / self.width)
        in_range = value.between(self.start, self.start + self.width * self.count)
        return when(in_range, least(raw_index, lit(self.count - 1))).cast("int")

    def lower_edge(self, index: Column) -> Column:
        return index.cast("bigint") * self.width + self.start

    def middle(self, index: Column) -> Column:
        return self.lower_edge(index) + self.width / 2


@dataclass(frozen=True)
class Histogram:
    """A histogram specification. Rows with a null ``value`` are ignored."""

    name: str
    value: Column
    bins: Bins


def count_bins(df: DataFrame, histograms: Sequence[Histogram]) -> DataFrame:
    """Return one row per ``histogram`` and ``bin`` with its count ``n``, including empty bins."""
    binned_df = df.select(
        posexplode(array(*(hist.bins.index(hist.value) for hist in histograms))).alias(
            "histogram", "bin"
        ),
        lit(1).alias("n"),
    ).where("bin IS NOT NULL")

    all_bins = [
        {"histogram": hist_index, "bin": bin_index, "n": 0}
        for hist_index, hist in enumerate(histograms)
        for bin_index in range(hist.bins.count)
    ]
    zero_counts_df = df.sparkSession.tvf.inline(
        nested_lit(all_bins, "array<struct<histogram: int, bin: int, n: int>>")
    )
    names = nested_lit([hist.name for hist in histograms], "array<string>")
    return (
        binned_df.unionByName(zero_counts_df)
        .groupBy("histogram", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("histogram", names[col("histogram")])
    )
