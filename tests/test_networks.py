"""Tests for neural networks: gradients, non-linear signals, epochs, data leakage and reloading."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from almoner.errors import ModelTooLargeError
from almoner.ml.network import build_network_pipeline
from almoner.ml.store import ModelStore
from almoner.models import epochs, network
from almoner.models.epochs import TrainingSchedule
from almoner.models.layers import NetworkShape
from almoner.models.least_squares import Moments
from almoner.plans import networks
from almoner.plans.inputs import Inputs
from almoner.session import default_settings
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    make_filing,
    load,
    run_reference_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("is_classifier", [False, True])
def test_gradients_match_finite_differences(is_classifier):
    rng = np.random.default_rng(0)
    shape = NetworkShape(3, 6, 4, 5, is_classifier)
    weights = rng.normal(size=shape.n_weights)
    labels = rng.integers(0, 2, 7)
    inputs = rng.normal(size=(7, 3)), rng.integers(0, 5, (7, 4))

    def loss(params: np.ndarray) -> float:
        errors = abs(shape.estimate(params, *inputs) - labels)
        return np.mean(-np.log(1 - errors) if is_classifier else errors**2 / 2)

    perturbations = np.eye(len(weights)) * 1e-6
    loss_diffs = shape.layers(
        np.array([loss(weights + eps) - loss(weights - eps) for eps in perturbations])
    )
    active_ids, gradients = shape.gradients(
        shape.layers(weights), *inputs, labels, np.ones((7, 5))
    )
    for gradient, loss_diff in zip(
        gradients, loss_diffs._replace(vectors=loss_diffs.vectors[active_ids])
    ):
        np.testing.assert_allclose(gradient, loss_diff / 2e-6, atol=1e-5)


def test_mini_batches_contain_each_row_once_for_uneven_input_batches():
    input_batches = [
        pa.record_batch({"n": chunk}) for chunk in np.split(np.arange(23), [2, 3, 15])
    ]
    batches = [
        batch["n"].to_pylist() for batch in epochs._mini_batches(input_batches, 5)
    ]
    assert batches == [
        list(range(start, min(start + 5, 23))) for start in range(0, 23, 5)
    ]


def test_regressor_learns_feature_interaction_that_ridge_cannot(spark):
    df = spark.range(5_000).selectExpr(
        "id",
        "IF(id % 5 = 0, 'test', 'train') AS split",
        "hash(id, 1) / 2e9 AS size",
        "IF(hash(id, 2) > 0, 1, 0) AS is_clinic",
        "IF(is_clinic = 1, 'a clinic', 'a fund') AS mission",
        "IF(is_clinic = 1, size, -size) AS label",
    )
    train_df = df.where("split = 'train'")
    test_df = df.where("split = 'test'")
    schedule = TrainingSchedule(epochs=4, batch_size=32, dropout=0.3)
    pipeline = build_network_pipeline(
        schedule, numbers=["size"], words=(9, 5, 8), keyCols=["id"]
    )
    ridge = Moments.measure(train_df, ["size", "is_clinic"], ["label"]).fit(
        "label", 0.01
    )
    model = pipeline.fit(train_df)
    scores = model.transform(test_df).withColumn("ridge", ridge.predict()).toPandas()
    assert ((scores.ridge - scores.label) ** 2).mean() > 0.95 * scores.label.var()
    assert ((scores.prediction - scores.label) ** 2).mean() < 0.05 * scores.label.var()

    outlier_df = test_df.selectExpr("1e12 AS size", "mission")
    assert model.transform(outlier_df).toPandas().prediction.abs().max() < 10


def test_classifier_learns_xor_of_two_words(spark, data):
    # Synthetic missions: a school's mission contains exactly one of the two words.
    def make_mission(n: int) -> str:
        return f"{'pupils ' * 9 * (n & 1)}{'lessons ' * 9 * (n >> 1 & 1)}{'for our town ' * 4}"

    examples = [
        {"mission": make_mission(n), "is_school": (n ^ n >> 1) & 1}
        for n in range(3_000)
    ]
    data.add(
        "filings",
        [make_filing(n, str(n + 1), **values) for n, values in enumerate(examples)],
    )
    curve = networks.network_training_curve(spark, data.path).toPandas()
    assert len(curve) == 11 and set(curve.n_rows[curve.split == "train"]) == {2_160}
    assert list(curve.accuracy[curve.split == "test"]) == [1.0]


def test_training_uses_each_row_once_per_epoch_and_is_deterministic_per_seed(
    spark, reported
):
    df = spark.range(700).selectExpr(
        "id AS key",
        "array(sin(id)) AS numbers",
        "array(int(id % 3)) AS ids",
        "cos(id) AS label",
    )
    shape = NetworkShape(1, 3, 2, 8, False)
    schedule = TrainingSchedule(2, 8, 0.3)
    baseline = network.train(df, shape, schedule).history
    assert reported()["trained an epoch"] == [
        {"epoch": epoch, "n_rows": 700, "n_shards": 4} for epoch in (1, 2)
    ]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        assert np.array_equal(
            network.train(df.repartition(5), shape, schedule).history, baseline
        )
    assert not np.allclose(
        network.train(df, shape, replace(schedule, seed=-1)).history, baseline
    )


def test_staff_networks_beat_baseline_and_reload(spark, large_dir, output, reported):
    scores = networks.staff_network(spark, large_dir, models_dir=output).toPandas()
    examples = pd.DataFrame(run_reference_sql(large_dir, "regression_dataset"))
    train_mean = examples.n_employees[examples.split == "train"].mean()
    assert set(scores.model) == {"numeric", "text", "combined"}
    for model_name, rows in scores.groupby("model"):
        assert sorted(zip(rows.ein, rows.split)) == sorted(
            zip(examples.ein, examples.split)
        )
        errors = np.stack(rows.epoch_preds) - rows.actual.to_numpy()[:, None]
        train_errors = errors[rows.split == "train"]
        test_errors = errors[rows.split == "test", -1]
        baseline_errors = rows.actual[rows.split == "test"] - train_mean
        assert (
            errors.shape[1] == 10
            and (train_errors[:, -1] ** 2).mean() < (train_errors[:, 0] ** 2).mean()
        )
        assert (test_errors**2).mean() <= 0.9 * (baseline_errors**2).mean()
        assert (
            model_name == "text"
            or np.median(abs(test_errors)) <= 0.5 * baseline_errors.abs().median()
        )
        assert (rows.pred == rows.pred_no_text).all() == (model_name == "numeric")
        assert (rows.pred_no_text.nunique() == 1) == (model_name == "text")

    combined = scores[scores.model == "combined"].merge(examples[["ein", "mission"]])
    assert (combined.pred - combined.pred_no_text).groupby(
        combined.mission
    ).std().max() > 1e-4
    assert len(reported()["training history"]) == 3 * 10 * 2
    assert len(reported()["test metrics"]) == 4

    reloaded = ModelStore(spark, output).load("staff_combined")
    panel_predictions = collect_sorted_tuples(
        reloaded.transform(Inputs(spark, large_dir).panel()), "ein", "prediction"
    )
    assert set(zip(combined.ein, combined.pred)) <= set(panel_predictions)


def test_mission_network_classifies_schools(spark, large_dir, reported):
    scores = networks.mission_network(spark, large_dir).toPandas()
    splits = run_reference_sql(large_dir, "train_test_split")
    assert_same_rows(scores[["ein", "split"]].to_dict("records"), splits)
    train, test = (scores[scores.split == split] for split in ("train", "test"))
    assert compute_roc_auc(test) >= 0.85
    assert ((test.pred > 0.5) == test.actual).groupby(test.actual).mean().mean() >= 0.75

    n_balanced = 2 * (train.actual == 0).sum()
    assert [entry["n_rows"] for entry in reported()["trained an epoch"]] == [
        n_balanced
    ] * 5
    losses = {
        (entry["split"], entry["epoch"]): entry["log_loss"]
        for entry in reported()["training history"]
    }
    assert len(losses) == 10 and losses["train", 5] < losses["train", 1]


def test_held_out_rows_do_not_leak_into_training(spark, odd_dir, data):
    splits = run_reference_sql(odd_dir, "regression_dataset")
    test_eins = {row["ein"] for row in splits if row["split"] == "test"}
    overrides = {"mission": "quite other words " * 30, "total_revenue": 10**12}
    filings = load(odd_dir, "filings").to_pylist()
    data.add(
        "filings",
        [row | overrides if row["ein"] in test_eins else row for row in filings],
    )
    modified_df, original_df = (
        networks.staff_network(spark, path, epochs=2) for path in (data.path, odd_dir)
    )
    assert collect_sorted_tuples(modified_df, "pred") != collect_sorted_tuples(
        original_df, "pred"
    )
    assert_same_rows(
        modified_df.where("split != 'test'"), original_df.where("split != 'test'")
    )


@pytest.mark.parametrize(
    ("n_rows", "ticked", "pred"), [(9, 1, 1.0), (9, 0, 0.0), (1, 1, 0.0)]
)
def test_classifier_handles_single_class_or_empty_training_set(
    spark, data, n_rows, ticked, pred
):
    rows = [
        make_filing(n, f"{n + 1}", mission="!" * 40, is_school=ticked)
        for n in range(n_rows)
    ]
    data.add("filings", rows)
    actual = collect_sorted_tuples(
        networks.mission_network(spark, data.path), "epoch_preds", "pred"
    )
    assert actual == [([pred] * 5, pred)] * n_rows


def test_oversized_network_raises_before_training():
    with pytest.raises(ModelTooLargeError, match="smaller vocabulary"):
        network.train(
            None, NetworkShape(0, 10**6, 128, 256, False), TrainingSchedule(10, 32, 0.3)
        )
