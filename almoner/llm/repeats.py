"""Salt heavily duplicated (id, text) rows so that hash partitioning spreads them evenly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, nullifzero, pmod

from almoner.session import shuffle_partitions

MAX_ROWS_PER_KEY = 16

# Hot keys are sent to all tasks as hash buckets, which bounds the size of that list.
_NUM_BUCKETS = 1 << 16
_COPIES_PER_RUN = 1024


def salt_duplicates(df: DataFrame, tags_df: DataFrame | None = None) -> DataFrame:
    """Add a ``copy`` salt column so that at most ``MAX_ROWS_PER_KEY`` rows are identical.

    Rows with a hot ``tag`` are aggregated to counts before the shuffle, then expanded again across
    many tasks with the salts null, 1, 2 and so on. Salts do not depend on the input partitioning,
    so every pass and every retry sees the same rows. Other rows are not shuffled and get a null
    salt. If given, ``tags_df`` is a cheaper source of the ``tag`` column and is counted instead.
    """
    bucket = pmod("tag", lit(_NUM_BUCKETS))
    tag_counts_df = (df if tags_df is None else tags_df).groupBy("tag").count()
    hot_buckets = (
        tag_counts_df.where(col("count") > MAX_ROWS_PER_KEY)
        .agg(collect_set(bucket))
        .first()[0]
    )
    is_hot = bucket.isin(hot_buckets)

    row_counts_df = df.where(is_hot).groupBy(*df.columns).count()
    runs_df = row_counts_df.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_PER_RUN})) AS run"
    )
    repartitioned_df = runs_df.repartition(
        shuffle_partitions(df.sparkSession), "tag", "run"
    )
    copy_index = expr(
        f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, count) - 1))"
    )
    copies_df = repartitioned_df.select(*df.columns, copy_index.alias("copy"))
    salted_df = copies_df.withColumn("copy", nullifzero("copy"))
    return df.where(~is_hot).unionByName(salted_df, allowMissingColumns=True)


def build_salted_tag_filter(salted_df: DataFrame) -> Column | None:
    """Return a predicate matching every salted ``tag``, with false positives, or None if none."""
    bucket = pmod("tag", lit(_NUM_BUCKETS))
    hot_buckets = (
        salted_df.where("copy IS NOT NULL").agg(collect_set(bucket)).first()[0]
    )
    return bucket.isin(hot_buckets) if hot_buckets else None
