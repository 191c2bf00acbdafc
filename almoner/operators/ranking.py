"""Ranks and running totals that scale to groups of any size.

A window function sends a whole group to one task. To avoid that, rows are first split into range
buckets by sort order. Each bucket is windowed separately, and only the bucket totals are combined
in a single task.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    conv,
    lead,
    lit,
    min_by,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    substring,
    when,
)

from almoner.functions.literals import nested_lit
from almoner.operators.projection import with_columns_no_pushdown
from almoner.session import shuffle_partitions

_RANGES_PER_SHUFFLE_PARTITION = 4


def _range_bits(df: DataFrame) -> int:
    """Return log2 of the number of range buckets, which scales with the shuffle partition count."""
    return (
        shuffle_partitions(df.sparkSession) * _RANGES_PER_SHUFFLE_PARTITION - 1
    ).bit_length()


def _hash_range(df: DataFrame, digest: Column) -> Column:
    """Bucket by a digest's leading bits. Digests are uniform, so no quantile scan is needed."""
    prefix = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return shiftright(prefix, 32 - _range_bits(df))


def quantile_range(df: DataFrame, column: str) -> Column:
    """Return an expression that assigns a numeric column to ascending, equal-frequency buckets.

    The boundaries are computed eagerly and inlined as literals, so task retries are deterministic.
    """
    n_bits = _range_bits(df)
    n_ranges = 2**n_bits
    probabilities = nested_lit([i / n_ranges for i in range(n_ranges)], "array<double>")
    value = col(column)
    quantiles = df.agg(
        percentile_approx(value.cast("double"), probabilities, 10 * n_ranges)
    ).first()[0]
    if not quantiles:
        return lit(0)
    lower_bounds = nested_lit(quantiles, "array<double>")
    steps = nested_lit([2**power for power in reversed(range(n_bits))], "array<int>")
    # Binary search for the last bucket whose lower bound is at or below the value.
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            lower_bounds[index + step] <= value, index + step
        ).otherwise(index),
    )


def running_totals(
    df: DataFrame,
    weights: Sequence[str],
    order_by: Sequence[Column | str],
    range_id: Column,
    group_by: Sequence[str] = (),
    *,
    look_ahead: bool = False,
    as_long_as: Column | None = None,
) -> DataFrame:
    """Add ``<w>_before`` (sum over a group's preceding rows) and ``<w>_total`` for each weight.

    ``order_by`` must be ascending with no ties, ``range_id`` must be non-decreasing in that order,
    and the ``group_by`` columns must not be null. ``look_ahead`` also adds ``following``, a struct
    of the next row's weights. ``as_long_as`` is an upper-bound predicate on the ``<w>_before``
    columns: only matching rows are returned, and buckets beyond it are pruned before sorting.
    """
    # Block predicate pushdown: the optimizer could otherwise copy this expression as a filter to
    # the other side of the join, which lacks its input columns.
    bucketed = with_columns_no_pushdown(df, _range=range_id)
    keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    across_buckets = group_window.orderBy("_range")
    within_bucket = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = within_bucket.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    aggregates = [F.sum(weight).alias(weight) for weight in weights]
    bucket_exprs, row_exprs = {}, {}
    for weight in weights:
        before_name = f"{weight}_before"
        value = col(weight)
        bucket_exprs[before_name] = F.sum(value).over(across_buckets) - value
        bucket_exprs[f"{weight}_total"] = F.sum(value).over(group_window)
        row_exprs[before_name] = (
            col(before_name) + F.sum(value).over(running_window) - value
        )
    if look_ahead:
        aggregates.append(
            min_by(struct(*weights), struct(*order_by)).alias("following")
        )
        bucket_exprs["following"] = lead("following").over(across_buckets)
        row_exprs["following"] = coalesce(
            lead(struct(*weights)).over(within_bucket), "following"
        )

    offsets = (
        bucketed.groupBy(*keys)
        .agg(*aggregates)
        .withColumns(bucket_exprs)
        .drop(*weights)
    )
    predicate = lit(True) if as_long_as is None else as_long_as
    joined = bucketed.join(
        offsets.where(predicate), keys, "left" if as_long_as is None else "inner"
    )
    return joined.withColumns(row_exprs).where(predicate).drop("_range")


def with_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    range_id: Column,
    group_by: Sequence[str] = (),
    *,
    first: int | None = None,
) -> DataFrame:
    """Add the zero-based ``position`` within each group and the group size ``n_rows``.

    If ``first`` is set, return only that many rows per group.
    """
    within_limit = None if first is None else col("_one_before") < first
    weighted = df.withColumn("_one", lit(1))
    totals = running_totals(
        weighted, ["_one"], order_by, range_id, group_by, as_long_as=within_limit
    )
    renamed = totals.withColumnsRenamed(
        {"_one_before": "position", "_one_total": "n_rows"}
    )
    return renamed.drop("_one")


def with_hash_positions(
    df: DataFrame, digest: Column, key: Sequence[str], *, first: int | None = None
) -> DataFrame:
    """Apply ``with_positions`` ordered by a hex digest, breaking ties with a unique key."""
    range_id = _hash_range(df, col("_digest"))
    hashed = df.withColumn("_digest", digest)
    return with_positions(hashed, ["_digest", *key], range_id, first=first).drop(
        "_digest"
    )


def hash_cutoff_conditions(
    df: DataFrame, digest: Column, key: str, get_sizes: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return one predicate per size n, matching exactly the first n rows in digest order.

    ``get_sizes`` maps the total row count to those sizes. Only buckets that contain a cutoff are
    shuffled and sorted. Only the unique ``key`` column of ``df`` is read.
    """
    sort_key = array(digest, key)
    bucketed = df.select(
        sort_key.alias("order"), _hash_range(df, digest).alias("range")
    )
    counts = dict(bucketed.groupBy("range").count().collect())
    offsets = list(
        accumulate((counts.get(n, 0) for n in range(2 ** _range_bits(df))), initial=0)
    )
    cutoffs = list(get_sizes(offsets[-1]))

    offset = nested_lit(offsets, "array<bigint>")[col("range").cast("int")]
    position = (
        offset + row_number().over(Window.partitionBy("range").orderBy("order")) - 1
    )
    candidates = bucketed.where(
        col("range").isin([bisect_right(offsets, n) - 1 for n in cutoffs])
    )
    ranked = candidates.select(position.alias("position"), "order")
    upper_bounds = dict(ranked.where(col("position").isin(cutoffs)).collect())
    return [
        sort_key < lit(upper_bounds[n]) if n in upper_bounds else lit(True)
        for n in cutoffs
    ]


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by``, or any row if omitted.

    This uses an aggregation, so even a skewed key shuffles only one row per task.
    """
    packed = df.select(
        *key,
        struct("*").alias("_row"),
        (lit(0) if order_by is None else order_by).alias("_order"),
    )
    return (
        packed.groupBy(*key)
        .agg(min_by("_row", "_order").alias("_row"))
        .select("_row.*")
    )


def top_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits at most ``n`` rows."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
