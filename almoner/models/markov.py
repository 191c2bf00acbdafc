"""Markov chain model of mission text: the probability of each token given the previous one."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    ln,
    row_number,
    try_divide,
    zeroifnull,
)

from almoner.models.limits import check_model_size
from almoner.models.next_word import NextWordModel
from almoner.operators.vocabulary import PADDING_ID
from almoner.storage import materialize

# Interpolation weight of the unigram distribution in the smoothed model.
_SMOOTHING = 0.1


def count_bigrams(encoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each bigram (``src``, ``dst``) in the ``ids`` column as ``n``."""
    bigrams_expr = (
        "arrays_zip(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))"
    )
    return (
        encoded.selectExpr(*by, f"inline({bigrams_expr}) AS (src, dst)")
        .groupBy(*by, "src", "dst")
        .agg(count("*").alias("n"))
    )


def transitions(encoded: DataFrame) -> DataFrame:
    """Return the observed bigrams with their transition probability ``p``.

    Each ``src`` window partition has at most one row per vocabulary id.
    """
    probability = col("n") / F.sum("n").over(Window.partitionBy("src"))
    return count_bigrams(encoded).withColumn("p", probability)


def chain(encoded: DataFrame, n_ids: int) -> NextWordModel:
    """Build a first-order Markov model whose weights are the raw bigram counts."""
    check_model_size("the chain of words", n_ids**2)
    src, dst, n = map(np.asarray, count_bigrams(encoded).toArrow().columns)
    counts = np.zeros((1, n_ids, n_ids), np.float32)
    counts[0, src, dst] = n
    return NextWordModel(counts)


def evaluate(encoded: DataFrame) -> DataFrame:
    """Fit the chain on the "train" split and evaluate it on the "train" and "test" splits.

    Bigrams that start with padding are excluded. Metrics are computed from aggregated bigram
    counts, which avoids joining on individual occurrences.
    """
    src_window = Window.partitionBy("src")
    is_top_ranked = row_number().over(src_window.orderBy(desc("train"), "dst")) == 1
    scored_df = _count_bigrams_by_split(encoded).withColumns(
        {
            "surprise": -ln(try_divide("train", F.sum("train").over(src_window))),
            "is_likeliest": is_top_ranked & (col("train") > 0),
        }
    )
    metrics = [
        f"""named_struct(
              'split', '{split}',
              'n_pairs', coalesce(sum({split}), 0),
              'n_unseen', coalesce(sum(IF(train = 0, {split}, 0)), 0),
              'cross_entropy', try_divide(sum({split} * surprise), sum(IF(train > 0, {split}, 0))),
              'accuracy', try_divide(sum(IF(is_likeliest, {split}, 0)), sum({split})))"""
        for split in ("train", "test")
    ]
    return scored_df.selectExpr(f"array({', '.join(metrics)}) AS splits").selectExpr(
        "inline(splits)"
    )


def smoothed_cross_entropy(encoded: DataFrame, n_ids: int) -> float | None:
    """Return the "test" loss of the "train" bigram model interpolated with its unigram model.

    Unigram counts use add-one smoothing, so no bigram has zero probability. This is the baseline
    for models with a longer context.
    """
    counts_df = materialize(_count_bigrams_by_split(encoded))
    n_train = counts_df.agg(F.sum("train")).first()[0] or 0
    p_bigram = zeroifnull(
        try_divide("train", F.sum("train").over(Window.partitionBy("src")))
    )
    p_unigram = (F.sum("train").over(Window.partitionBy("dst")) + 1) / (n_train + n_ids)
    smoothed_df = counts_df.withColumn(
        "p", (1 - _SMOOTHING) * p_bigram + _SMOOTHING * p_unigram
    )
    return smoothed_df.selectExpr("try_divide(sum(-test * ln(p)), sum(test))").first()[
        0
    ]


def _count_bigrams_by_split(encoded: DataFrame) -> DataFrame:
    return (
        count_bigrams(encoded, by=["split"])
        .where(col("src") != PADDING_ID)
        .groupBy("src", "dst")
        .agg(
            expr("sum(IF(split = 'train', n, 0)) AS train"),
            expr("sum(IF(split = 'test', n, 0)) AS test"),
        )
    )
