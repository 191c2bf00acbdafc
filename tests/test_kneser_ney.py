"""The model of whole beginnings against its textbook recursion, and on held-out missions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from almoner.errors import ModelTooLargeError
from almoner.models import kneser_ney, markov
from almoner.models.kneser_ney import KneserNey
from almoner.models.next_word import NextWordModel
from almoner.plans import language
from tests.support import get_query_plan, run_reference_sql

N_IDS, REACHES = 8, (1, 2, 4)
DISCOUNTS = [
    [0.5, 1, 1.5],
    [0.75, 1.25, 2],
    [0.25, 0.5, 0.75],
    [1, 1, 1],
    [0.5, 2, 2.5],
]


def generate_sequences(n: int, seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    weights = (2, 19, 5, 1, 1)
    texts = [rng.choices(range(1, 6), weights, k=rng.randrange(11)) for _ in range(n)]
    return [(text + [0] * 9)[:9] for text in texts]


def make_encoded_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "ein int, ids array<int>")


def get_contexts(prefix: list[int]) -> list[tuple]:
    full_context = ("start", *prefix)
    return list(
        dict.fromkeys(
            [(), *(full_context[-length:] for length in REACHES), full_context]
        )
    )


def reference_distribution(train: list[list[int]], prefix: list[int]) -> np.ndarray:
    continuations = defaultdict(set)
    for sequence_id, ids in enumerate(train):
        for pos in (pos for pos in range(1, len(ids)) if ids[pos - 1]):
            contexts = get_contexts(ids[:pos])
            for context, extension in zip(contexts, [*contexts[1:], sequence_id]):
                continuations[context, ids[pos]].add(extension)

    probs = np.full(N_IDS, 1 / N_IDS)
    for context, discounts in zip(get_contexts(prefix), DISCOUNTS):
        counts = np.array(
            [len(continuations[context, target]) for target in range(N_IDS)]
        )
        if counts.any():
            applied_discounts = np.array([0, *discounts])[np.minimum(counts, 3)]
            probs = (
                counts - applied_discounts + applied_discounts.sum() * probs
            ) / counts.sum()
    return probs


def test_scores_and_predicted_ids_match_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_discounts", lambda counts, n_levels: DISCOUNTS)
    train = generate_sequences(60, seed=1)
    test = [*generate_sequences(40, seed=2), [7] * 9]
    model = KneserNey.fit(make_encoded_df(spark, train), N_IDS, REACHES)
    rows = model.score(make_encoded_df(spark, test)).collect()
    assert len(rows) == sum(np.count_nonzero(ids[:-1]) for ids in test)
    for row in rows:
        probs = reference_distribution(train, test[row.ein][: row.pos])
        assert row.target_id == test[row.ein][row.pos]
        assert row.p_target == pytest.approx(probs[row.target_id])
        assert [row.p_predicted, probs[row.predicted_id]] == pytest.approx(
            [probs.max()] * 2
        )
        assert row.p_target <= row.p_predicted


@pytest.mark.parametrize("reaches", [(), (2,), kneser_ney.REACHES])
def test_scores_match_reference_for_any_number_of_context_lengths(
    spark, monkeypatch, reaches
):
    train = [
        [*ids[:1], *ids]
        for ids in generate_sequences(50, seed=3) + generate_sequences(10, seed=3)
    ]
    test = train[:10] + [[*ids[:1], *ids] for ids in generate_sequences(20, seed=4)]
    model = KneserNey.fit(make_encoded_df(spark, train), N_IDS, reaches)
    monkeypatch.setitem(globals(), "REACHES", reaches)
    monkeypatch.setitem(globals(), "DISCOUNTS", model.discounts)
    rows = model.score(make_encoded_df(spark, test)).collect()
    assert len(rows) == sum(np.count_nonzero(ids[:-1]) for ids in test)
    for row in rows:
        probs = reference_distribution(train, test[row.ein][: row.pos])
        assert row.p_target == pytest.approx(probs[row.target_id])
        assert [row.p_predicted, probs[row.predicted_id]] == pytest.approx(
            [probs.max()] * 2
        )


def test_long_contexts_add_no_extra_rows_or_shuffles(spark):
    encoded_df = make_encoded_df(
        spark, np.random.default_rng(0).integers(1, N_IDS, (50, 21)).tolist()
    )
    model = KneserNey.fit(encoded_df, N_IDS)
    assert model.contexts.count() <= 1 + N_IDS + N_IDS**2
    assert model.beginnings.count() <= 50 * 20
    after_shuffle, before_shuffle = get_query_plan(model.score(encoded_df)).split(
        "Exchange", 1
    )
    assert after_shuffle.count("- Sort ") == 2 and "Window" not in before_shuffle


def test_captures_long_range_dependency_and_probabilities_sum_to_one(spark):
    middle = [4] * 11
    model = KneserNey.fit(
        make_encoded_df(spark, [[2, *middle, 5], [3, *middle, 6]] * 20), N_IDS
    )
    candidates = [
        [first, *middle, last] for first in (2, 3, 7) for last in range(N_IDS)
    ]
    rows = (
        model.score(make_encoded_df(spark, candidates))
        .where("pos = 12")
        .orderBy("ein")
        .toPandas()
    )
    by_prefix = rows.groupby(rows.ein // N_IDS)
    assert list(by_prefix.predicted_id.max()[:2]) == [5, 6]
    assert list(by_prefix.p_target.sum()) == pytest.approx([1, 1, 1])
    assert list(by_prefix.p_target.max()) == list(by_prefix.p_predicted.min())


def test_held_out_loss_beats_bigram_baseline_and_short_context_model(
    spark, large_dir, reported
):
    rows = language.long_context_model(spark, large_dir).toPandas()
    short_context_rows = language.next_word_model(spark, large_dir).toPandas()
    join_keys = ["ein", "pos", "target_id"]
    assert (
        len(rows)
        == len(short_context_rows)
        == len(rows.merge(short_context_rows, on=join_keys))
    )

    held_out = set(rows.ein)
    pairs = [row for row in run_reference_sql(large_dir, "word_pairs") if row["src"]]
    train = [(row["src"], row["dst"]) for row in pairs if row["ein"] not in held_out]
    test = [(row["src"], row["dst"]) for row in pairs if row["ein"] in held_out]
    bigram_counts, src_counts, dst_counts = Counter(train), *map(Counter, zip(*train))
    baseline = -np.mean(
        [
            math.log(
                0.9 * bigram_counts[src, dst] / max(src_counts[src], 1)
                + 0.1 * (dst_counts[dst] + 1) / (len(train) + 2_000)
            )
            for src, dst in test
        ]
    )
    loss = -np.log(rows.p_target).mean()
    assert loss <= 0.8 * baseline and loss < -np.log(short_context_rows.p_target).mean()
    (metrics,) = reported()["language model on held-out missions"]
    assert metrics["cross_entropy"] == pytest.approx(loss)
    assert metrics["baseline_cross_entropy"] == pytest.approx(baseline)


@pytest.mark.parametrize("fit", [NextWordModel.fit, markov.chain])
def test_dense_models_fail_fast_on_large_vocabulary(fit):
    with pytest.raises(ModelTooLargeError, match="MB in every task"):
        fit(None, 50_000)
