"""Deterministic sampling, splitting and shuffling.

The same seed gives the same result regardless of input order or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, least, lit, when

from almoner.functions import draws
from almoner.operators.panel import KEY
from almoner.operators.ranking import hash_cutoff_conditions, with_hash_positions
from almoner.storage import materialize

TEST_FRACTION = Fraction(1, 5)

# Copies of a row are generated in blocks of this size to spread the work across tasks.
_COPIES_PER_BLOCK = 10_000


def random_year_priority(seed: str = "year") -> Column:
    """Return a seeded random sort key for choosing among an organization's tax years.

    Keeping one year per organization prevents it from leaking across splits.
    """
    return draws.seeded_md5(seed, *KEY)


def sample_fraction(
    df: DataFrame, share: float, key: Sequence[str], seed: str
) -> DataFrame:
    """Keep each row with probability ``share``."""
    return df.where(draws.uniform(seed, *key) < share)


def sample_exact_sizes(
    df: DataFrame, sizes: Sequence[int], key: Sequence[str], seed: str
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per size without replacement, or all if there are fewer."""
    shuffled = with_hash_positions(
        df, draws.seeded_md5(seed, *key), key, first=max(sizes)
    )
    matching_sizes = F.filter(lit(list(sizes)), lambda size: col("position") < size)
    return shuffled.select(explode(matching_sizes).alias("sample_size"), *df.columns)


def assign_splits(
    organizations: DataFrame,
    validation: Fraction,
    test: Fraction = TEST_FRACTION,
    seed: str = "split",
) -> DataFrame:
    """Add a ``split`` column to a table with one row per EIN.

    Exactly the ``test`` fraction of the rows is "test", and the ``validation`` fraction of the
    remainder is "validation", each rounded up to a whole row. All other rows are "train".

    The input is materialized once and both cutoffs are computed from the EINs alone, so the result
    is cheap to read repeatedly.
    """

    def get_holdout_cutoffs(n_rows: int) -> tuple[int, int]:
        n_test = math.ceil(n_rows * test)
        return n_test, n_test + math.ceil((n_rows - n_test) * validation)

    df = materialize(organizations)
    is_test, is_holdout = hash_cutoff_conditions(
        df, draws.seeded_md5(seed, "ein"), "ein", get_holdout_cutoffs
    )
    split = when(~is_holdout, "train").when(is_test, "test").otherwise("validation")
    return df.withColumn("split", split)


def shuffled_batches(
    df: DataFrame, size: int, key: Sequence[str], seed: str
) -> DataFrame:
    """Shuffle rows into batches, adding ``batch_id`` and ``slot``. A partial batch is dropped."""
    shuffled = with_hash_positions(df, draws.seeded_md5(seed, *key), key)
    return shuffled.where(f"position < n_rows - n_rows % {size}").selectExpr(
        *df.columns,
        f"position div {size} AS batch_id",
        f"int(position % {size}) AS slot",
    )


def oversample(
    examples: DataFrame, label_column: str, seed: str = "oversample"
) -> DataFrame:
    """Balance the "train" split by oversampling the minority class, then shuffle all rows.

    ``examples`` has one row per EIN and is read several times. Originals get ``copy_no`` 0 and
    copies are numbered from 1. Other splits are not oversampled, so no copies leak into evaluation.
    """
    train = examples.where("split = 'train'")
    class_counts = train.agg(
        *(count_if(col(label_column) == value) for value in (0, 1))
    ).first()
    n_minority = min(class_counts)
    n_draws = max(class_counts) - n_minority if n_minority else 0

    copy_counts = (
        examples.sparkSession.range(n_draws)
        .groupBy(draws.seeded_randint(max(n_minority, 1), seed, "id").alias("position"))
        .agg(count("*").cast("int").alias("n_copies"))
    )
    minority = train.where(col(label_column) == list(class_counts).index(n_minority))
    copies = (
        with_hash_positions(minority, draws.seeded_md5(seed, "ein"), ["ein"])
        .join(copy_counts, "position")
        .withColumn(
            "block", expr(f"explode(sequence(1, n_copies, {_COPIES_PER_BLOCK}))")
        )
        .repartition(
            examples.sparkSession.sparkContext.defaultParallelism, "ein", "block"
        )
        .withColumn(
            "block_end", least(col("block") + (_COPIES_PER_BLOCK - 1), "n_copies")
        )
        .selectExpr(*examples.columns, "explode(sequence(block, block_end)) AS copy_no")
    )
    shuffle_key = draws.uniform(seed, "ein", "copy_no")
    balanced = examples.withColumn("copy_no", lit(0)).unionByName(copies)
    return balanced.repartition(shuffle_key).sortWithinPartitions(shuffle_key)
