"""Link duplicate passages to an earlier occurrence, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, rank, struct, when

from almoner.session import shuffle_partitions

_SALTS_PER_TASK = 4


def add_earlier_occurrence(
    occurrences: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``earlier``: the (rank, tag, start) of a row with the same key and a lower ``order_by``.

    The column is null for the first rows of each key. Rows are compared within each salt bucket,
    and only each bucket's first rows are then compared globally, so no task holds all rows of a hot
    key. Ties in ``order_by`` resolve to the lowest struct, which keeps task retries deterministic.
    """

    def find_earlier(bucket: Column) -> Column:
        window = Window.partitionBy(*key, bucket).orderBy(*order_by)
        first_occurrence = F.min(struct("rank", "tag", "start")).over(window)
        return when(rank().over(window) > 1, first_occurrence)

    salt = pmod(
        "tag", lit(_SALTS_PER_TASK * shuffle_partitions(occurrences.sparkSession))
    )
    linked_by_salt = occurrences.withColumn("earlier", find_earlier(salt))
    salt_if_linked = when(col("earlier").isNotNull(), salt)
    return linked_by_salt.withColumn(
        "earlier", coalesce("earlier", find_earlier(salt_if_linked))
    )
