"""Tests for the LSTM language model: gradients, reference parity, long-term memory, reloading."""

import numpy as np
import pandas as pd
import pytest

from almoner.errors import ModelNotFoundError, ModelTooLargeError
from almoner.ml.store import ModelStore
from almoner.models import lstm, recurrent
from almoner.models.epochs import TrainingSchedule
from almoner.models.generation import generate_texts
from almoner.models.lstm import Lstm, LstmShape
from almoner.models.next_word import NextWordModel
from almoner.operators.vocabulary import Encoder
from almoner.plans import language
from almoner.plans.inputs import Inputs
from tests.support import assert_same_rows, load, collect_sorted_tuples

ENCODER = Encoder(tuple("abcd"), length=5)
SIZES = LstmShape(ENCODER.n_ids, 3, 4)
WEIGHTS = np.random.default_rng(0).normal(size=SIZES.n_weights)
MODEL = Lstm.within(WEIGHTS, SIZES)
TEXTS = [[2, 3, 0, 0, 0], [0] * 5, [4, 4, 1, 5, 2], [5, 0, 0, 0, 0], [2, 3, 2, 3, 0]]


def make_encoded_df(spark, sequences):
    return spark.createDataFrame(
        list(enumerate(sequences)), "key bigint, ids array<int>"
    )


def reference_distribution(model: Lstm, prefix: list[int]) -> np.ndarray:
    hidden = cell = np.zeros(len(model.output))
    for token_id in prefix:
        inputs = np.append(model.vectors[token_id], hidden)
        preactivations = (inputs @ model.gates + model.gate_bias).reshape(4, -1)
        input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-preactivations[:3]))
        cell = forget_gate * cell + input_gate * np.tanh(preactivations[3])
        hidden = output_gate * np.tanh(cell)
    exp_logits = np.exp(hidden @ model.output + model.output_bias)
    return exp_logits / exp_logits.sum()


def reference_scores(model: Lstm, sequences: list[list[int]]) -> list[dict]:
    return [
        {"key": key, "pos": pos, "target_id": ids[pos]}
        | {"predicted_id": int(probs.argmax()), "p_target": float(probs[ids[pos]])}
        for key, ids in enumerate(sequences)
        for pos in range(1, len(ids))
        if ids[pos - 1]
        for probs in [reference_distribution(model, ids[:pos])]
    ]


@pytest.fixture
def output_passes(monkeypatch) -> list[int]:
    """Record the batch size of each forward pass through the output layer."""
    original, batch_sizes = Lstm._chances, []

    def record_batch_size(*args) -> np.ndarray:
        batch_sizes.append(len(probs := original(*args)))
        return probs

    monkeypatch.setattr(Lstm, "_chances", record_batch_size)
    return batch_sizes


def test_gradients_match_finite_differences():
    def loss(weights: np.ndarray) -> float:
        scores = reference_scores(Lstm.within(weights, SIZES), TEXTS)
        return -np.log([row["p_target"] for row in scores]).mean()

    gradients = np.zeros_like(WEIGHTS)
    perturbations = np.eye(len(WEIGHTS)) * 1e-6
    MODEL.back_propagate(np.array(TEXTS), Lstm.within(gradients, SIZES))
    numerical_gradients = [
        (loss(WEIGHTS + eps) - loss(WEIGHTS - eps)) / 2e-6 for eps in perturbations
    ]
    np.testing.assert_allclose(gradients, numerical_gradients, atol=1e-7)


def test_output_layer_is_batched_across_time_steps(output_passes, monkeypatch):
    monkeypatch.setitem(vars(lstm), "_CHANCES_PER_PRODUCT", 300 * SIZES.n_ids)
    rng = np.random.default_rng(2)
    lengths = np.array([0, 41, *rng.integers(1, 40, 40)])
    ids = rng.integers(1, SIZES.n_ids, (42, 42)) * (np.arange(42) < lengths[:, None])
    batch_gradients, *sequence_gradients = np.zeros((1 + len(ids), len(WEIGHTS)))
    MODEL.back_propagate(ids, Lstm.within(batch_gradients, SIZES))
    assert sum(output_passes) == lengths.sum() and len(output_passes) < 10

    for sequence, gradients in zip(ids, sequence_gradients):
        MODEL.back_propagate(sequence[None], Lstm.within(gradients, SIZES))
    np.testing.assert_allclose(
        batch_gradients,
        np.average(sequence_gradients, axis=0, weights=lengths),
        atol=1e-12,
    )


def test_scores_match_per_prefix_reference(spark):
    expected = pd.DataFrame(reference_scores(MODEL, TEXTS * 60))
    scores = recurrent.score(
        make_encoded_df(spark, TEXTS * 60).coalesce(1), MODEL
    ).toPandas()
    pd.testing.assert_frame_equal(scores, expected, check_dtype=False, rtol=1e-6)


def test_duplicate_prefixes_are_scored_once(output_passes):
    ids = np.array(TEXTS * 3)
    predicted_ids, target_probs = MODEL.judge(ids)
    expected = reference_scores(MODEL, ids.tolist())
    assert sum(output_passes) == len(
        {tuple(ids[row["key"], : row["pos"]]) for row in expected}
    )
    for row in expected:
        assert predicted_ids[row["key"], row["pos"] - 1] == row["predicted_id"]
        assert target_probs[row["key"], row["pos"] - 1] == pytest.approx(
            row["p_target"]
        )


def test_sampling_is_conditioned_on_full_prefix(spark):
    requests_df = spark.range(20_000).selectExpr("id AS request_id", "'a' AS word")
    texts = (
        generate_texts(requests_df, MODEL, ENCODER, 4, "seed").toPandas().mission_text
    )
    for text, frequency in texts.value_counts(normalize=True).items():
        ids = [2 + ENCODER.tokens.index(word) for word in text.split()]
        steps = [
            (reference_distribution(MODEL, ids[:pos]), ids[pos]) for pos in (1, 2, 3)
        ]
        expected_prob = np.prod(
            [probs[sampled_id] / probs[2:].sum() for probs, sampled_id in steps]
        )
        assert frequency == pytest.approx(
            expected_prob, abs=5 * (expected_prob / len(texts)) ** 0.5 + 2e-4
        )


def test_learns_long_range_dependency_on_first_token(spark):
    rng = np.random.default_rng(1)
    first_ids = rng.integers(2, 4, (2_200, 1))
    df = make_encoded_df(
        spark,
        np.hstack([first_ids, rng.integers(4, 10, (2_200, 9)), first_ids]).tolist(),
    )
    train_df = df.where("key >= 200")
    test_df = df.where("key < 200")
    shape = LstmShape(10, 8, 32)
    weights = recurrent.train(
        train_df, shape, TrainingSchedule(3, 16, 0, rate=recurrent.LEARNING_RATE)
    )

    def accuracy(scores_df) -> float:
        return (
            scores_df.where("pos = 10")
            .selectExpr("avg(int(predicted_id = target_id))")
            .first()[0]
        )

    assert accuracy(recurrent.score(test_df, Lstm.within(weights, shape))) > 0.98
    assert accuracy(NextWordModel.fit(train_df, shape.n_ids).score(test_df)) < 0.6


def test_training_uses_each_row_once_regardless_of_partitioning(spark, reported):
    df = make_encoded_df(spark, TEXTS * 20)
    schedule = TrainingSchedule(1, 4, 0)
    single_partition, multi_partition = (
        recurrent.train(df.repartition(n), SIZES, schedule) for n in (1, 3)
    )
    assert np.array_equal(single_partition, multi_partition)
    assert (
        reported()["trained an epoch"]
        == [{"epoch": 1, "n_rows": 100, "n_shards": 2}] * 2
    )


def test_training_on_padding_only_gives_uniform_distribution(spark):
    weights = recurrent.train(
        make_encoded_df(spark, [[0] * 5]), SIZES, TrainingSchedule(1, 4, 0)
    )
    assert reference_distribution(Lstm.within(weights, SIZES), [2, 3]) == pytest.approx(
        1 / SIZES.n_ids
    )


def test_model_beats_bigram_baseline_and_reloads_for_inference(
    spark, large_dir, small_dir, output, reported, monkeypatch
):
    scores_df = language.recurrent_word_model(spark, large_dir, models_dir=output)
    (metrics,) = reported()["language model on held-out missions"]
    assert -np.log(scores_df.toPandas().p_target).mean() == pytest.approx(
        metrics["cross_entropy"]
    )
    assert metrics["cross_entropy"] < 0.9 * metrics["baseline_cross_entropy"]

    missions_df = Inputs(spark, large_dir).drawn_missions()
    n_train = missions_df.count() * 4 // 5
    assert [entry["n_rows"] for entry in reported()["trained an epoch"]] == [
        n_train
    ] * 5

    monkeypatch.setattr(recurrent, "train", None)
    reloaded = ModelStore(spark, output).load("recurrent_words")
    rescored_df = reloaded.transform(missions_df.join(scores_df, "ein", "left_semi"))
    assert_same_rows(rescored_df.drop("mission"), scores_df)
    texts_df = language.recurrent_mission_texts(
        spark, small_dir, n_words=30, models_dir=output
    )
    generated = collect_sorted_tuples(texts_df, "word", "mission_text")
    assert len(generated) == len(load(small_dir, "start_words"))
    assert {
        (text.split()[0] == word, len(text.split())) for word, text in generated if text
    } == {(True, 30)}


def test_missing_or_oversized_model_raises(spark, small_dir, output):
    with pytest.raises(ModelNotFoundError):
        language.recurrent_mission_texts(spark, small_dir, models_dir=output)
    with pytest.raises(ModelTooLargeError):
        recurrent.train(None, LstmShape(10**6, 64, 128), TrainingSchedule(5, 64, 0))
