"""Tests for word embeddings: dense reference solution, synthetic synonyms and use as features."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from almoner.models.embeddings import Embedding
from almoner.operators.vocabulary import Encoder
from almoner.plans import embeddings
from tests.support import (
    compute_roc_auc,
    make_filing,
    load,
    run_reference_sql,
    collect_sorted_tuples,
)


def test_vectors_match_dense_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    tokens = np.array(list("abcdefghi"))
    token_mask = rng.random((300, 9)) < np.where(
        np.arange(9) % 3 == np.c_[:300] % 3, 0.7, 0.1
    )
    missions_df = spark.createDataFrame(
        [(" ".join(tokens[row]),) for row in token_mask], ["mission"]
    )
    vectors = Embedding.fit(
        missions_df, Encoder(tuple(tokens), 9), n_dimensions=5
    ).vectors

    cooccurrence = token_mask.T.astype(float) @ token_mask * (1 - np.eye(9))
    marginals = cooccurrence.sum(axis=1)
    smoothed = marginals + marginals.sum() / 11
    residuals = cooccurrence - np.outer(marginals, marginals) / marginals.sum()
    eigvals, eigvecs = np.linalg.eigh(residuals / np.sqrt(np.outer(smoothed, smoothed)))
    expected = (eigvecs * eigvals)[:, eigvals > 0] * np.c_[
        2 * marginals.sum() / smoothed
    ] ** 0.5
    np.testing.assert_allclose(
        vectors[2:] @ vectors[2:].T, expected @ expected.T, atol=1e-6
    )
    assert not vectors[:2].any()


def test_synonyms_are_nearest_neighbours_without_cooccurring(spark, data):
    # Each synthetic mission has one of its topic's two synonyms, plus words from the topic's
    # two fields.
    rng = random.Random(0)
    topics = list(combinations("abcde", 2))

    def make_mission(topic: int) -> str:
        words = [f"field{field}{rng.randrange(6)}" for field in topics[topic] * 2]
        return f"we support {rng.choice(['this', 'that'])}{topic} {' '.join(words)}"

    data.add(
        "filings",
        [
            make_filing(n, str(n + 1), mission=make_mission(n % 10))
            for n in range(3_000)
        ],
    )
    nearest = dict(
        collect_sorted_tuples(
            embeddings.similar_words(spark, data.path, k=1), "token", "neighbour"
        )
    )
    assert [nearest[f"this{topic}"] for topic in range(10)] == [
        f"that{n}" for n in range(10)
    ]


def test_mission_vectors_are_mean_pooled_and_predict_schools(spark, large_dir):
    rows = embeddings.mission_embeddings(spark, large_dir).toPandas().set_index("item")
    words = rows[rows.kind == "word"]
    organizations = rows[rows.kind == "organization"]
    assert (
        len(words) == 3_000
        and words.split.isna().all()
        and {"", "[UNK]"} <= set(words.index)
    )

    vector_by_token = words.vector.to_dict()
    for row in run_reference_sql(large_dir, "decode_missions"):
        tokens = (row["decoded"].split(" ") + [""] * 100)[:100]
        mean = np.mean([vector_by_token[token] for token in tokens], axis=0)
        assert abs(organizations.vector[row["ein"]] - mean).max() < 1e-9

    flags = (
        pd.DataFrame(run_reference_sql(large_dir, "longest_mission"))
        .set_index("ein")
        .is_school
    )
    actual = flags[organizations.index]
    inputs = np.column_stack([np.ones(len(actual)), np.stack(organizations.vector)])
    is_train, is_test = (organizations.split == split for split in ("train", "test"))
    pred = inputs @ np.linalg.lstsq(inputs[is_train], actual[is_train])[0]
    assert inputs.shape == (len(flags), 33)
    assert (
        compute_roc_auc(pd.DataFrame({"actual": actual, "pred": pred})[is_test]) >= 0.87
    )


def test_held_out_missions_do_not_leak_into_word_vectors(spark, small_dir, data):
    splits = run_reference_sql(small_dir, "train_test_split")
    held_out = {row["ein"] for row in splits if row["split"] == "test"}
    filings = load(small_dir, "filings").to_pylist()
    for row in filings:
        if row["ein"] in held_out and len(row["mission"] or "") >= 40:
            row["mission"] = "quite other words " * 9
    data.add("filings", filings)
    modified_df, original_df = (
        embeddings.mission_embeddings(spark, path) for path in (data.path, small_dir)
    )
    assert collect_sorted_tuples(
        modified_df.where("kind = 'word'")
    ) == collect_sorted_tuples(original_df.where("kind = 'word'"))


@pytest.mark.parametrize("mission", ["!" * 40, "lonely" * 9, "two words " * 9])
def test_vectors_are_finite_for_degenerate_missions(spark, data, mission):
    data.add("filings", [make_filing(n, str(n + 1), mission=mission) for n in range(9)])
    vectors = np.stack(
        embeddings.mission_embeddings(spark, data.path).toPandas().vector
    )
    assert vectors.shape[1] == 32 and np.isfinite(vectors).all()
