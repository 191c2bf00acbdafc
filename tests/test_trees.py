"""Tests for boosted trees: feature interactions, edge cases, reports, leakage and reloading."""

import numpy as np
import pandas as pd
import pytest

from almoner.ml.store import ModelStore
from almoner.ml.trees import BoostingParams, fit_trees
from almoner.models import staffing
from almoner.models.least_squares import Moments
from almoner.operators.vocabulary import Encoder
from almoner.plans.inputs import Inputs
from almoner.plans.trees import staff_trees
from tests.support import collect_sorted_tuples

N_TREES = 3


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("trees"))
    scores_df = staff_trees(
        spark, small_dir, n_trees=N_TREES, output=output_dir, models_dir=output_dir
    )
    return scores_df.toPandas().set_index(["model", "ein"]).sort_index(), output_dir


def test_trees_recover_an_interaction_that_ridge_misses(spark):
    # Synthetic data: the label increases with size for clinics and decreases with size for funds.
    df = spark.range(0, 4_000, 1, 2).selectExpr(
        "id % 5 = 0 AS is_test",
        "hash(id, 1) / 2e9 AS size",
        "IF(hash(id, 2) > 0, 1, 0) AS is_clinic",
        "IF(is_clinic = 1, 'A Clinic', 'a fund') AS mission",
        "IF(is_clinic = 1, 0.3 + size, -size) AS label",
    )
    train_df = df.where("NOT is_test")
    test_df = df.where("is_test")
    encoder = Encoder(("a", "clinic"), 5)
    model = fit_trees(
        train_df, "label", BoostingParams(2, 4), numbers=["size"], encoder=encoder
    )
    ridge = Moments.measure(train_df, ["size", "is_clinic"], ["label"]).fit(
        "label", 0.01
    )
    scored_df = model.pipeline.transform(test_df).withColumn("ridge", ridge.predict())
    scores = scored_df.select("label", "prediction", "ridge").toPandas()
    assert ((scores.ridge - scores.label) ** 2).mean() > 0.85 * scores.label.var()
    assert ((scores.prediction - scores.label) ** 2).mean() < 0.05 * scores.label.var()
    assert [importance[:2] for importance in model.importances()] == [
        ("figure", "size"),
        ("word", "clinic"),
    ]
    assert model.errors_by_tree(test_df.limit(0)) == []

    edge_cases_df = spark.sql(
        "VALUES (1e300, 'fund'), (2D, 'fund'), (NULL, NULL), (0D, '') t(size, mission)"
    )
    extreme_pred, large_pred, null_pred, empty_pred = (
        model.pipeline.transform(edge_cases_df).select("prediction").collect()
    )
    assert extreme_pred == large_pred != null_pred == empty_pred


def test_predicts_mean_label_without_features_and_zero_without_labeled_rows(spark):
    df = spark.sql(
        "VALUES (1D, 1, ''), (4D, 2, NULL), (NULL, 3, '') t(label, size, mission)"
    )
    no_features_model = fit_trees(df, "label", BoostingParams(), encoder=Encoder((), 5))
    no_labels_model = fit_trees(
        df.where("size = 3"), "label", BoostingParams(), numbers=["size"]
    )
    for model, expected in ((no_features_model, 2.5), (no_labels_model, 0.0)):
        assert (
            collect_sorted_tuples(model.pipeline.transform(df).select("prediction"))
            == [(expected,)] * 3
        )
        assert model.importances() == model.errors_by_tree(df) == []


@pytest.mark.parametrize(
    "settings", [{"n_trees": 0}, {"depth": 0}, {"rate": 0}, {"rate": 1.5}]
)
def test_rejects_invalid_boosting_params(settings):
    with pytest.raises(ValueError, match="boosting needs"):
        BoostingParams(**settings)


def test_reports_match_returned_predictions(trained):
    scores, output_dir = trained
    expected_mse = (
        ((scores.pred - scores.actual) ** 2).groupby(["model", scores.split]).mean()
    )
    assert scores.index.is_unique and len(expected_mse) == 9

    history = pd.read_parquet(f"{output_dir}/training_history.parquet").sort_values(
        "n_trees"
    )
    assert set(history.split) == {"train", "validation"}
    for (model, split), curve in history.groupby(["model", "split"]):
        assert curve.n_trees.tolist() == list(range(1, N_TREES + 1))
        assert curve.mse.iloc[-1] == pytest.approx(expected_mse[model, split])
        assert split != "train" or curve.mse.is_monotonic_decreasing

    test_mse = (
        pd.read_parquet(f"{output_dir}/test_metrics.parquet").set_index("model").mse
    )
    assert dict(test_mse.drop("linear")) == pytest.approx(dict(expected_mse[:, "test"]))
    assert test_mse["combined"] < 0.6 * scores.actual[scores.split == "test"].var()

    importance = pd.read_parquet(f"{output_dir}/input_importance.parquet").groupby(
        "model"
    )
    assert importance.share.sum().tolist() == pytest.approx([1, 1, 1])
    feature_kinds = importance.kind.agg(set)
    assert (feature_kinds["numeric"], feature_kinds["text"]) == ({"figure"}, {"word"})


def test_held_out_labels_and_test_missions_do_not_leak_into_training(
    spark, small_dir, trained, monkeypatch
):
    original_build_examples = staffing.build_examples

    def build_corrupted_examples(scaled_df):
        return original_build_examples(scaled_df).selectExpr(
            "* EXCEPT (mission, n_employees)",
            "IF(split = 'test', repeat('spoiled ', 900), mission) AS mission",
            "IF(split = 'train', n_employees, 99D) AS n_employees",
        )

    monkeypatch.setattr(staffing, "build_examples", build_corrupted_examples)
    scores, _ = trained
    retrained_scores = (
        staff_trees(spark, small_dir, n_trees=N_TREES)
        .where("split = 'train'")
        .toPandas()
    )
    predictions = retrained_scores.set_index(["model", "ein"]).sort_index().pred
    np.testing.assert_allclose(predictions, scores.pred[scores.split == "train"])


def test_reloaded_model_reproduces_predictions_from_unscaled_columns(
    spark, small_dir, trained
):
    scores, models_dir = trained
    model = ModelStore(spark, models_dir).load("staff_trees_combined")
    panel_predictions_df = model.transform(Inputs(spark, small_dir).panel()).select(
        "ein", "prediction"
    )
    assert set(scores.pred["combined"].items()) <= set(
        collect_sorted_tuples(panel_predictions_df)
    )
