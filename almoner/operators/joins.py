"""Joins that minimize shuffling and handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from almoner.functions.literals import nested_lit, quoted
from almoner.session import shuffle_partitions

# This many 64-bit words keep the false positive rate under 1% for up to ten million keys.
BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4

# Any key outside the top 200 accounts for less than 0.5% of the rows.
_MAX_HOT_KEYS = 200
_MAX_TRACKED_KEYS = 750

_SALTS_PER_TASK = 4
_MIN_ROWS_PER_SALT = 1_000


def possibly_among(
    rows: DataFrame, others: DataFrame, key: str, n_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose ``key`` may occur in ``others``. A later join must drop false positives.

    The keys are aggregated into a Bloom filter of at most ``n_words`` rows, which is broadcast.
    ``rows`` is therefore never shuffled, and more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64(CAST({quoted(key)} AS {dict(rows.dtypes)[key]}))"
    word_index = f"pmod({key_hash} >> {6 * _BITS_PER_KEY}, {n_words})"
    bitmask = " | ".join(
        f"(1L << int(({key_hash} >> {6 * n}) & 63))" for n in range(_BITS_PER_KEY)
    )
    bloom_df = others.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_df), might_contain, "left_semi")


def find_hot_keys(rows: DataFrame, key: str, n_buckets: int) -> dict[str | int, int]:
    """Return the salt count for each key that overflows one of ``n_buckets`` equal-sized buckets.

    An approximate top-k sketch finds at most ``_MAX_HOT_KEYS`` such keys in one pass.
    """
    sketch = f"approx_top_k({key}, {_MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})"
    n_rows, top_keys = rows.selectExpr("count(*)", sketch).first()
    bucket_size = max(n_rows // n_buckets, _MIN_ROWS_PER_SALT)
    return {
        value: n // bucket_size + 1
        for value, n in top_keys
        if value is not None and n > bucket_size
    }


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    keys: DataFrame | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join on a string or integer ``key`` that is skewed or often null in ``rows``.

    A sketch of ``rows`` first detects the hot keys. Their rows are salted, and only the matching
    rows of ``lookup_df``, which has one row per key, are replicated for each salt. Pass ``keys``
    to run the sketch on a cheaper source of the same key column. ``also_on`` lists additional
    join columns.

    The salt is a hash of the row and its input partition ID. This also spreads duplicate rows,
    and a retried task assigns the same salts regardless of row order.

    Neither side is broadcast, because Spark severely underestimates the size of rows parsed
    from compressed text.
    """
    n_buckets = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    salt_counts = find_hot_keys(rows if keys is None else keys, key, n_buckets)

    hot_key_n_salts = nested_lit(salt_counts, "map<string, int>")[
        col(key).cast("string")
    ]
    n_salts = when(col(key).isin(list(salt_counts)), hot_key_n_salts).otherwise(1)
    row_hash = F.hash("*", spark_partition_id())
    salt = pmod(row_hash, when(col(key).isNull(), n_buckets).otherwise(n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = lookup_df.withColumn("_salt", all_salts).hint("merge")
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [key, *also_on, "_salt"], how)
        .drop("_salt")
    )
