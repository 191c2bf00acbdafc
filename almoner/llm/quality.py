"""Quality filtering: two heuristic rules, then an isolation forest on the text statistics.

The forest is trained on a bounded sample of the documents labelled good. Its threshold minimizes
misclassifications over all labelled documents. Only documents that pass the rules are used for
training and calibration.

Each row is scored on its own text, so duplicate rows get the same result and an id is needed only
to join labels. Empty text fails the rules. Labels other than 0 and 1 are ignored, and a document
with conflicting labels counts as bad. If either class has no labels, only the rules apply.
"""

import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from almoner.functions import draws
from almoner.llm.documents import doc_id, apply_text_udf, utf8
from almoner.llm.isolation_forest import IsolationForest
from almoner.operators.joins import salted_join
from almoner.reporting import report
from almoner.storage import materialize, working_copy

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_SIZE = 20_000

STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_capitals",
    "n_punctuation",
)

# Characters that are typical of markup, menus and spam.
_SYMBOLS = b"#*$%&|<>"

# In UTF-8, whitespace and continuation bytes do not start a word character.
_WORD_CHAR_START_BYTES = (
    set(range(256)) - set(string.whitespace.encode()) - set(range(128, 192))
)
_BYTE_CLASSES = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in (
            _WORD_CHAR_START_BYTES,
            _SYMBOLS,
            string.ascii_uppercase.encode(),
            string.punctuation.encode(),
        )
    ],
    np.int64,
)

# Forest features as (numerator, denominator, scale), where the scale is a change that a reader
# would notice. Scaling only makes the features comparable; the labels determine what is rejected.
_FEATURE_SPECS = (
    ("word_chars", "n_words", 4.0),
    ("n_symbols", "n_words", 0.05),
    ("n_dup_lines", "n_lines", 0.5),
    ("n_repeat_words", "n_words", 0.5),
    ("n_doubled_words", "n_words", 0.1),
    ("n_capitals", "word_chars", 0.1),
    ("n_punctuation", "word_chars", 0.1),
)

_SCORE_STEPS = 1000

# Size of the bitmap filter that avoids computing statistics for unlabelled texts when fitting.
_LABEL_BITMAP_WORDS = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    """Rejects documents whose anomaly score is at or above the threshold."""

    forest: IsolationForest | None
    threshold: float

    def judge(self, stats: np.ndarray) -> pa.StructArray:
        """Return ``anomaly`` (null without a forest) and ``kept`` for rows of ``STAT_COLUMNS``."""
        keep_mask = ~_fails_rules(_stats_to_dict(stats))
        anomaly_scores = pa.nulls(len(stats), pa.float64())
        if self.forest:
            anomaly_scores = self.forest.anomaly(_compute_features(stats))
            keep_mask &= anomaly_scores < self.threshold
        return pa.StructArray.from_arrays(
            [anomaly_scores, keep_mask], ["anomaly", "kept"]
        )


def score_quality(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``STAT_COLUMNS``, ``base_failed``, ``anomaly`` and ``kept`` per row."""
    stats_df = materialize(measure(documents))
    return apply_quality_model(
        stats_df, fit_quality_model(stats_df, labels, sample_size)
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows that pass the quality filter, with all columns. No text is shuffled."""
    with working_copy(measure(_prefilter_labelled(documents, labels))) as stats_df:
        model = fit_quality_model(stats_df, labels, sample_size)

    def is_kept(texts: pa.Array) -> pa.Array:
        stats = np.array([text_statistics(text.as_py()) for text in texts])
        return model.judge(stats).field("kept")

    return documents.where(arrow_udf(is_kept, "boolean")(utf8()))


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STAT_COLUMNS`` values for a text. Blank lines are not counted."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars, n_symbols, n_capitals, n_punctuation = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(lines),
        sum(map(eq, words, words[1:])),
        n_capitals,
        n_punctuation,
    )


def measure(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``STAT_COLUMNS`` and ``base_failed`` (too short or too repetitive)."""
    stats_col = apply_text_udf(
        text_statistics, pa.struct(dict.fromkeys(STAT_COLUMNS, pa.int64()))
    )
    stats_df = documents.select(doc_id(), stats_col.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return stats_df.withColumn("base_failed", _fails_rules(stats_df))


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit a model on a materialized ``stats_df`` and ``labels`` (doc_id, quality).

    At most ``sample_size`` rows are collected to the driver.
    """
    valid_labels = labels.select(doc_id(), col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("is_good")
    )
    passing_df = stats_df.where("NOT base_failed")
    with working_copy(
        salted_join(passing_df, doc_labels, "doc_id", "inner")
    ) as labelled_df:
        if not (
            sample := _sample_statistics(labelled_df.where("is_good"), sample_size)
        ):
            return QualityModel(None, 1.0)
        forest = IsolationForest.grow(_compute_features(np.array(sample)))
        scored_df = apply_quality_model(labelled_df, QualityModel(forest, 1.0))
        return QualityModel(forest, _calibrate_threshold(scored_df))


def apply_quality_model(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``anomaly`` and ``kept`` columns to the document statistics."""

    def predict(stats: pa.Array) -> pa.Array:
        return model.judge(stats.flatten().to_numpy().reshape(-1, len(STAT_COLUMNS)))

    predict_udf = arrow_udf(
        predict, "anomaly double, kept boolean"
    ).asNondeterministic()
    scored_df = stats_df.withColumn("judged", predict_udf(array(*STAT_COLUMNS)))
    return scored_df.select(*stats_df.columns, "judged.*")


def _prefilter_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled documents with a bitmap of hashed ids. False positives are possible."""
    bitmap_cols = {
        "word": pmod(xxhash64("doc_id"), lit(_LABEL_BITMAP_WORDS)),
        "bit": expr("shiftleft(1L, pmod(hash(doc_id), 64))"),
    }
    label_bits_df = labels.select(doc_id()).withColumns(bitmap_cols)
    bitmap_df = broadcast(
        label_bits_df.groupBy("word").agg(bit_or("bit").alias("bits"))
    )
    texts_df = documents.select(doc_id(), "text").withColumns(bitmap_cols)
    return texts_df.join(bitmap_df, "word").where("bits & bit != 0")


def _sample_statistics(stats_df: DataFrame, size: int) -> list[Row]:
    """Collect the statistics of ``size`` random rows. Tasks emit about twice that many in total."""
    random_key = draws.uniform("forest", "doc_id")
    oversampled_df = stats_df.where(random_key * stats_df.count() < 2 * size)
    return (
        oversampled_df.orderBy(random_key, *STAT_COLUMNS)
        .limit(size)
        .select(*STAT_COLUMNS)
        .collect()
    )


def _fails_rules(stats: DataFrame | Mapping[str, np.ndarray]) -> Column | np.ndarray:
    n_words = stats["n_words"]
    n_repeated = stats["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[i:] for i in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), int) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))


def _stats_to_dict(stats: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(STAT_COLUMNS, stats.T))


def _compute_features(stats: np.ndarray) -> np.ndarray:
    columns = _stats_to_dict(stats)
    ratios = [
        columns[numerator] / np.maximum(columns[denominator], 1) / scale
        for numerator, denominator, scale in _FEATURE_SPECS
    ]
    return np.column_stack(ratios)


def _calibrate_threshold(scored_df: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the median on ties."""
    histogram_df = scored_df.groupBy(
        "is_good", floor(col("anomaly") * _SCORE_STEPS)
    ).count()
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, score_bin, count in histogram_df.collect():
        counts[int(is_good), score_bin] = count
    if not bad_counts.any():
        return 1.0
    bad_kept = np.cumsum(bad_counts) - bad_counts
    good_rejected = np.cumsum(good_counts[::-1])[::-1]
    errors = bad_kept + good_rejected
    best_bins = np.flatnonzero(errors == errors.min())
    threshold_bin = int(best_bins[len(best_bins) // 2])
    report(
        "quality threshold",
        threshold=threshold_bin / _SCORE_STEPS,
        n_good=int(good_counts.sum()),
        n_good_rejected=int(good_rejected[threshold_bin]),
        n_bad=int(bad_counts.sum()),
        n_bad_kept=int(bad_kept[threshold_bin]),
    )
    return threshold_bin / _SCORE_STEPS
