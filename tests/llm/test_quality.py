"""Test quality statistics against a Python reference and the isolation forest on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa

from almoner.llm import quality, queries
from almoner.llm.isolation_forest import IsolationForest
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_table_rows,
    table,
    split_words,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BASE_COLUMNS = ("doc_id", *quality.STAT_COLUMNS[:5], "base_failed")


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(n - 1 for n in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_brute_force(spark, small_dir):
    expected = (
        brute_force(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(
        queries.quality_rules(spark, small_dir), *BASE_COLUMNS
    ) == to_multiset(expected)


def test_base_rules_filter_edge_cases_without_labels(spark):
    repeated_text = f"{generate_text('repeat', 15)} {generate_text('repeat', 15)}"
    rows = [
        *[(1, None), (2, ""), (3, " \n \n"), (4, generate_text(4, 19))],
        *[(5, generate_text(5, 20))] * 2,
        *[
            (6, f"{repeated_text} {generate_text(6, 70)}"),
            (7, f"{repeated_text} {generate_text(7, 69)}"),
            (8, "a " * 9),
        ],
        *[
            (None, "x\ny\nx\r\nx\n <é> 🙂\x1c#\x0b|"),
            (9, generate_text("long", 200_000)),
        ],
    ]
    scored_df = quality.score_quality(
        table(spark, rows), table(spark, [], LABELS_SCHEMA)
    )
    assert to_multiset(scored_df, *BASE_COLUMNS) == to_multiset(
        brute_force(*row) for row in rows
    )
    assert to_multiset(scored_df.where("kept"), "doc_id") == to_multiset(
        [(5,), (5,), (6,), (9,)]
    )


def test_held_out_labels_are_predicted(spark, large_dir):
    labels = queries.read_corpus_table(spark, large_dir, "labels")
    documents = queries.read_corpus_table(spark, large_dir, "documents")
    scored_df = quality.score_quality(
        documents, labels.where("doc_id % 2 = 0"), sample_size=1000
    )
    held_out_df = scored_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = to_multiset(held_out_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_drop_low_quality_preserves_clean_rows_and_ignores_invalid_labels(spark):
    clean_rows = [(n, generate_text(n, 40 + 7 * n)) for n in range(60)] + [
        (None, generate_text("none", 90_000))
    ]
    low_quality_rows = [
        (n, generate_text(n, 80).replace(" ", " | ")) for n in range(100, 110)
    ]
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 105)]
    labels += [(None, 0), (41, None), (42, 7), (100, 1), (1, 1)]
    documents = table(spark, clean_rows + low_quality_rows)
    filtered_df = quality.drop_low_quality(
        documents, table(spark, labels, LABELS_SCHEMA)
    )
    assert filtered_df.columns == documents.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(clean_rows)


def test_forest_rejects_nothing_without_negative_labels(spark):
    rows = [(1, generate_text(1, 50)), (2, generate_text(2, 50).replace(" ", " # "))]
    scored_df = quality.score_quality(
        table(spark, rows), table(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert to_multiset(scored_df, "kept") == to_multiset([(True,), (True,)])


def test_forest_detects_anomaly_in_constant_feature():
    points = np.column_stack([np.random.default_rng(0).normal(size=500), np.zeros(500)])
    inlier_score, outlier_score, unseen_score = IsolationForest.grow(points).anomaly(
        np.array([[0, 0], [3, 0], [0, 30]])
    )
    assert inlier_score < 0.5 < outlier_score < unseen_score


def test_empty_table(spark):
    labels = table(spark, [(1, 1)], LABELS_SCHEMA)
    assert quality.drop_low_quality(table(spark, []), labels).collect() == []
