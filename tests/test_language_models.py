"""Tests for the next-word language model and text generation."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from almoner.models import markov
from almoner.models.generation import generate_texts
from almoner.models.next_word import DISCOUNT, NextWordModel
from almoner.operators.vocabulary import Encoder
from almoner.plans import language
from tests.support import load, run_reference_sql, collect_sorted_tuples

ENCODER = Encoder(tuple("abcdef"), length=7)


def generate_sequences(n, seed):
    rng = random.Random(seed)
    weights = (2, 9, 5, 3, 1, 1)
    texts = [rng.choices(range(1, 7), weights, k=rng.randrange(9)) for _ in range(n)]
    return [(text + [0] * ENCODER.length)[: ENCODER.length] for text in texts]


def make_encoded_df(spark, sequences):
    rows = [(str(sequence_id), ids) for sequence_id, ids in enumerate(sequences)]
    return spark.createDataFrame(rows, "ein string, ids array<int>")


def make_requests_df(spark, *words):
    return spark.createDataFrame(
        list(enumerate(words)), "request_id bigint, word string"
    )


def build_reference_model(sequences, depth):
    """Return a function that maps the preceding token IDs to the next-token distribution."""
    counts, unigram = defaultdict(lambda: np.zeros(ENCODER.n_ids)), np.ones(
        ENCODER.n_ids
    )
    for ids in sequences:
        for pos in (pos for pos in range(1, len(ids)) if ids[pos - 1]):
            unigram[ids[pos]] += 1
            for lag in range(1, depth + 1):
                counts[lag, ids[pos - lag] if lag <= pos else 0][ids[pos]] += 1
    unigram /= unigram.sum()

    def smooth_counts(observed):
        discounted = np.maximum(observed - DISCOUNT, 0)
        return (
            (discounted + (observed - discounted).sum() * unigram) / observed.sum()
            if observed.any()
            else unigram
        )

    def predict_proba(history):
        probs = unigram.copy()
        for lag in range(1, depth + 1):
            lift = smooth_counts(counts[lag, ([0] * depth + history)[-lag]]) / unigram
            probs *= lift ** (2 / 2**lag)
        return probs / probs.sum()

    return predict_proba


@pytest.fixture(scope="module")
def model(spark):
    return NextWordModel.fit(
        make_encoded_df(spark, generate_sequences(25, seed=1)), ENCODER.n_ids
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_match_brute_force(spark, depth):
    train = generate_sequences(25, seed=1)
    test = [*generate_sequences(40, seed=2), [7] * 7]
    predict_proba = build_reference_model(train, depth)
    fitted = NextWordModel.fit(make_encoded_df(spark, train), ENCODER.n_ids, depth)
    rows = fitted.score(make_encoded_df(spark, test)).collect()
    assert len(rows) == sum(np.count_nonzero(ids[:-1]) for ids in test)
    for row in rows:
        ids = test[int(row.ein)]
        probs = predict_proba(ids[: row.pos])
        assert row.target_id == ids[row.pos]
        assert row.p_target == pytest.approx(probs[row.target_id], rel=1e-5)
        assert probs[row.predicted_id] == pytest.approx(probs.max())


def test_sampled_words_follow_model_distribution(spark, model):
    texts_df = generate_texts(
        make_requests_df(spark, *["a"] * 20_000), model, ENCODER, 3, "seed"
    )
    sample_counts = Counter(row.mission_text for row in texts_df.collect())
    predict_proba = build_reference_model(generate_sequences(25, seed=1), depth=2)

    def get_word_probs(history):
        probs = predict_proba(history)[2:]
        return enumerate(probs / probs.sum(), 2)

    for second, p_second in get_word_probs([2]):
        for third, p_third in get_word_probs([2, second]):
            expected = 20_000 * p_second * p_third
            text = f"a {ENCODER.tokens[second - 2]} {ENCODER.tokens[third - 2]}"
            assert abs(sample_counts[text] - expected) <= 4 * math.sqrt(expected) + 2


def test_generation_is_independent_of_partitioning(spark, model):
    requests_df = make_requests_df(spark, *"abcdefaaaa" * 30, None, "z")
    repartitioned_dfs = map(requests_df.repartition, (1, 5))
    single_partition_df, multi_partition_df = (
        generate_texts(df, model, ENCODER, 200, "seed") for df in repartitioned_dfs
    )
    assert collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )


def test_generation_stops_at_word_with_no_successor(spark):
    chain = markov.chain(
        make_encoded_df(spark, [[2, 3, 1, 2], [2, 3, 0, 0]]), ENCODER.n_ids
    )
    texts_df = generate_texts(
        make_requests_df(spark, *"abc", "A"), chain, ENCODER, 4, "seed"
    )
    assert collect_sorted_tuples(texts_df, "word", "is_known", "mission_text") == [
        ("A", False, None),
        ("a", True, "a b"),
        ("b", True, "b"),
        ("c", True, "c"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_generated_missions_use_only_vocabulary_words(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tokens = {
        row["token_id"]: row["token"]
        for row in run_reference_sql(data_dir, "mission_vocabulary")
    }
    transitions = run_reference_sql(data_dir, "word_transitions")
    pairs = {
        (tokens.get(row["src"]), tokens[row["dst"]])
        for row in transitions
        if row["dst"] >= 2
    }
    start_words = {
        row["request_id"]: row["word"]
        for row in load(data_dir, "start_words").to_pylist()
    }

    for job in (language.markov_missions, language.learned_mission_texts):
        rows = job(spark, data_dir).collect()
        assert sorted((row.request_id, row.word) for row in rows) == sorted(
            start_words.items()
        )
        assert all(row.is_known == (row.word in tokens.values()) for row in rows)
        texts = [row.mission_text.split(" ") for row in rows if row.is_known]
        assert [text[0] for text in texts] == [row.word for row in rows if row.is_known]
        long_texts = [tuple(text) for text in texts if len(text) >= 20]
        assert len(set(long_texts)) == len(long_texts) > 0
        if job is language.markov_missions:
            assert {pair for text in texts for pair in pairwise(text)} <= pairs
            assert (
                not {text[-1] for text in texts if len(text) != 200}
                & dict(pairs).keys()
            )
        else:
            assert set(map(len, texts)) == {200}
            assert {word for text in texts for word in text} <= set(tokens.values())


def test_model_beats_unigram_baseline_on_held_out_missions(spark, large_dir, reported):
    rows = language.next_word_model(spark, large_dir).collect()
    held_out = {row.ein for row in rows}
    pairs = [row for row in run_reference_sql(large_dir, "word_pairs") if row["src"]]
    train_counts = Counter(row["dst"] for row in pairs if row["ein"] not in held_out)
    total = train_counts.total() + 2000
    unigram_loss = sum(
        -math.log((train_counts[row.target_id] + 1) / total) for row in rows
    )
    assert len(rows) == len(pairs) - train_counts.total()
    assert sum(-math.log(row.p_target) for row in rows) <= 0.85 * unigram_loss
    assert (
        reported()["language model on its training missions"][0]["n_positions"]
        == train_counts.total()
    )
