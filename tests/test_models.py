"""Tests for regression models and classifiers: correctness, held-out accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest

from almoner.catalog import FLAG_COLUMNS
from almoner.models import classifier, staffing
from almoner.models.classifier import TrainingSpec
from almoner.models.descent import minimize
from almoner.models.least_squares import Moments
from almoner.models.word_model import WordModel
from almoner.models.word_regression import fit_ridges
from almoner.operators.vocabulary import Encoder
from almoner.plans import classification, datasets, features, regression
from almoner.plans.inputs import Inputs
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    make_filing,
    load,
    run_reference_sql,
    collect_sorted_tuples,
)


def compute_least_squares_mse(inputs: np.ndarray, labels: np.ndarray) -> float:
    centred = inputs - inputs.mean(axis=0)
    scaled = centred / np.maximum(centred.std(axis=0), 1e-9)
    design = np.column_stack([np.ones(len(labels)), scaled])
    return ((design @ np.linalg.lstsq(design, labels)[0] - labels) ** 2).mean()


def test_least_squares_handles_constant_collinear_and_large_features(spark):
    df = spark.range(200).selectExpr(
        "sin(id) AS a", "1e12 + id AS b", "3 * a - id / 2 AS y"
    )
    model = Moments.measure(df, ["a", "2 * a", "b", "0.1"], ["y"]).fit("y")
    assert model.weights == pytest.approx((1.5, 0.75, -0.5, 0))
    assert (
        df.withColumn("pred", model.predict()).where("abs(pred - y) > 1e-3").isEmpty()
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_linear_regression_minimizes_mse(spark, request, folder, reported):
    data_dir = request.getfixturevalue(folder)
    train_rows = [
        row
        for row in run_reference_sql(data_dir, "regression_dataset")
        if row["split"] != "test"
    ]
    inputs = np.array([np.hstack(list(row.values())[4:]) for row in train_rows])
    optimal_mse = compute_least_squares_mse(
        inputs, np.array([row["n_employees"] for row in train_rows])
    )

    scores = regression.employee_linear_regression(spark, data_dir).toPandas()
    squared_errors = (scores.actual - scores.pred) ** 2
    assert squared_errors[scores.split != "test"].mean() == pytest.approx(
        optimal_mse, abs=1e-8
    )
    (metrics,) = reported()["linear model"]
    assert metrics["mse"] == pytest.approx(
        squared_errors[scores.split == "test"].mean()
    )


def test_staff_models_beat_mean_baseline_on_held_out_rows(spark, large_dir, reported):
    examples = pd.DataFrame(run_reference_sql(large_dir, "regression_dataset"))
    labels = examples.groupby("split").n_employees
    baseline_errors = labels.get_group("test") - labels.get_group("train").mean()

    scores = regression.employee_model_comparison(spark, large_dir).toPandas()
    errors = {model: rows.actual - rows.pred for model, rows in scores.groupby("model")}
    assert [len(residuals) for residuals in errors.values()] == [
        len(baseline_errors)
    ] * 4
    assert (errors.pop("text") ** 2).mean() <= 0.9 * (baseline_errors**2).mean()
    assert all(
        residuals.abs().median() <= 0.4 * baseline_errors.abs().median()
        for residuals in errors.values()
    )
    assert len(reported()["validation error"]) == 3


def test_growth_predictions_are_rank_correlated_with_latest_year_labels(
    spark, large_dir
):
    labels = pd.DataFrame(run_reference_sql(large_dir, "growth_labels")).set_index(
        "ein"
    )
    latest = labels[labels.tax_year == labels.tax_year.max()].sort_index()
    scores = regression.growth_model(spark, large_dir).toPandas().sort_values("ein")
    correlations = []
    for measure, rows in scores.groupby("measure"):
        np.testing.assert_allclose(rows.actual, latest[f"{measure}_growth"], atol=1e-9)
        correlations.append(rows.actual.rank().corr(rows.pred.rank()))
    assert len(correlations) == 4
    assert np.mean(correlations) >= 0.3


def test_school_classifier_scores_and_reports(spark, large_dir, output):
    scores = classification.mission_classifier(
        spark, large_dir, output=output
    ).toPandas()
    splits = {
        row["ein"]: row["split"]
        for row in run_reference_sql(large_dir, "train_test_split")
    }
    expected = [
        {name: row[name] for name in ("ein", "actual", "p_error")}
        for row in run_reference_sql(large_dir, "label_disagreement")
        if row["category"] == "is_school" and splits[row["ein"]] == "test"
    ]
    assert_same_rows(scores.drop(columns="pred").to_dict("records"), expected)
    assert compute_roc_auc(scores) >= 0.85

    def read_report(name):
        return pd.read_parquet(f"{output}/{name}.parquet")

    curve = read_report("roc_curve").sort_values(["fp", "tp"])
    assert read_report("test_metrics").auc[0] == pytest.approx(compute_roc_auc(scores))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(compute_roc_auc(scores))
    expected_counts = {
        "class_balance": 1,
        "training_curve": 11,
        "most_mistaken": 20,
        "least_certain": 20,
    }
    assert {name: len(read_report(name)) for name in expected_counts} == expected_counts
    assert {"mission", "p_error"} <= set(read_report("most_mistaken"))


def test_flag_classifiers_identify_schools_and_hospitals(spark, large_dir, reported):
    by_flag = (
        classification.flag_classifiers(spark, large_dir).toPandas().groupby("category")
    )
    assert set(by_flag.groups) == set(FLAG_COLUMNS)
    assert {row["category"] for row in reported()["test metrics"]} == set(FLAG_COLUMNS)
    assert compute_roc_auc(by_flag.get_group("is_school")) >= 0.85
    assert compute_roc_auc(by_flag.get_group("is_hospital")) >= 0.85


def test_training_curve_counts_all_rows_and_reaches_target_balanced_accuracy(
    spark, large_dir
):
    rows = classification.training_curve(spark, large_dir).collect()
    split_sizes = pd.DataFrame(
        run_reference_sql(large_dir, "train_test_split")
    ).split.value_counts()
    assert len({(row.epoch, row.split) for row in rows}) == 11
    assert all(row.n_rows == split_sizes[row.split] for row in rows)
    assert len({(row.tp, row.fp) for row in rows if row.split == "train"}) > 1
    (test,) = (row for row in rows if row.split == "test")
    assert test.epoch == 5
    assert (test.recall_score + test.tn / (test.tn + test.fp)) / 2 >= 0.8


def test_saved_classifier_scores_full_panel(spark, large_dir):
    scores = classification.score_panel(spark, large_dir).toPandas()
    assert len(scores) == len(run_reference_sql(large_dir, "org_categories"))
    assert scores.pred.between(0, 1).all()
    assert compute_roc_auc(scores) >= 0.85


def test_model_round_trips_and_ignores_case_and_truncated_tokens(
    spark, odd_dir, output
):
    examples = Inputs(spark, odd_dir).classifier_examples("mission", *FLAG_COLUMNS)
    trained = classifier.train(
        examples, [TrainingSpec("is_liquidated"), TrainingSpec("is_school")]
    )
    for model in trained.values():
        model.save(spark, output)
        assert WordModel.load(spark, output) == model

    texts = [("youth " * 100,), ("YOUTH! " * 100 + "elderly",), ("elderly",)]
    missions_df = spark.createDataFrame(texts, "mission string")
    lowercase_pred, uppercase_pred, other_pred = missions_df.select(
        model.probability()
    ).collect()
    assert lowercase_pred == uppercase_pred != other_pred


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
    assert set(
        collect_sorted_tuples(
            classification.mission_classifier(spark, data.path), "pred"
        )
    ) == {(pred,)}


@pytest.mark.parametrize("n_rows", [3, 12])
def test_predictions_are_finite_for_tiny_dataset_without_tokens(spark, data, n_rows):
    data.add(
        "filings",
        [
            make_filing(
                n, f"{n + 1}", mission="!" * 40, is_school=n % 2, n_employees=10 + n
            )
            for n in range(n_rows)
        ],
    )
    assert (
        classification.score_panel(spark, data.path).toPandas().pred.between(0, 1).all()
    )
    staff_scores = regression.employee_model_comparison(spark, data.path).toPandas()
    assert staff_scores.model.nunique() == 4
    assert staff_scores.pred.between(*staffing.LABEL_RANGE).all()


def test_minimize_solves_multiple_problems_in_shared_passes():
    curvatures = {"round": np.ones(3), "narrow": np.array([0.01, 1, 300])}
    passes = []

    def compute_loss_and_gradient(points):
        passes.append(set(points))
        gradients = {
            name: curvatures[name] * (point - 2) for name, point in points.items()
        }
        return {
            name: (1 + gradients[name] @ (points[name] - 2) / 2, gradients[name])
            for name in points
        }

    histories = minimize(
        compute_loss_and_gradient,
        dict.fromkeys(curvatures, np.zeros(3)),
        tolerance=1e-12,
    )
    assert passes[0] == {"round", "narrow"} and passes[-1] == {"narrow"}
    for history in histories.values():
        losses = [loss for loss, _ in history]
        assert losses == sorted(losses, reverse=True)
        assert history[-1][1] == pytest.approx([2, 2, 2], abs=1e-3)


def test_epochs_are_evenly_spaced_checkpoints_of_one_run(spark, small_dir, reported):
    examples = Inputs(spark, small_dir).classifier_examples("mission", "is_school")
    specs = classifier.specs_per_epoch("is_school")
    one_step_models, two_step_models = (
        classifier.train(examples, specs, steps_per_epoch=n) for n in (1, 2)
    )
    assert len({model.intercept for model in one_step_models.values()}) == 5
    assert one_step_models[specs[3]].weights == pytest.approx(
        two_step_models[specs[1]].weights
    )
    assert [report["model"] for report in reported()["converged"]] == ["is_school"] * 2


def test_default_step_count_is_multiple_of_epochs_for_every_flag(
    spark, small_dir, reported
):
    examples = Inputs(spark, small_dir).classifier_examples("mission", *FLAG_COLUMNS)
    classifier.train(examples, [TrainingSpec(flag) for flag in FLAG_COLUMNS])
    step_counts = [report["n_steps"] for report in reported()["converged"]]
    assert len(step_counts) > 10 and all(
        n and n % classifier.EPOCHS == 0 for n in step_counts
    )


def test_ridge_regressions_match_closed_form_solutions(spark):
    rng = np.random.default_rng(0)
    words = np.array([f"w{n}" for n in range(90)])
    token_mask = rng.random((200, 90)) < 0.1
    labels = rng.normal(size=(200, 2)).round(6)
    rows = [
        (" ".join(words[row]), *targets)
        for row, targets in zip(token_mask, labels.tolist())
    ]
    examples = spark.createDataFrame(rows, "mission string, y double, z double")
    trials = [("y", 0.1), ("y", 0.001), ("z", 0.1)]
    models = fit_ridges(
        examples, Encoder((*words.tolist(), "unused"), 99), trials, 1e-9
    )
    design = np.column_stack([np.ones(200), token_mask])
    for model, (target, penalty) in zip(models, trials):
        ridge = np.diag([0] + [200 * penalty] * 90)
        expected = np.linalg.solve(
            design.T @ design + ridge, design.T @ labels[:, "yz".index(target)]
        )
        assert [model.intercept, *model.weights[2:]] == pytest.approx(
            [*expected, 0], abs=1e-7
        )


def test_oversampled_classifier_scores_every_organization(spark, large_dir, reported):
    scores = classification.oversampled_classifier(spark, large_dir).toPandas()
    splits = run_reference_sql(large_dir, "train_test_split")
    assert_same_rows(scores[["ein", "split"]].to_dict("records"), splits)
    train, test = (scores[scores.split == split] for split in ("train", "test"))
    assert train.groupby("actual").n_rows.sum().nunique() == 1
    assert set(scores.n_rows[scores.split != "train"]) == {1}
    assert compute_roc_auc(test) >= 0.85
    assert ((test.pred > 0.5) == test.actual).groupby(test.actual).mean().mean() >= 0.8
    assert reported()["class balance after oversampling"][0]["pct_positive"] == 50


def test_staff_estimates_read_only_saved_feature_table(spark, large_dir, data, output):
    n_feature_rows = features.scaled_features(spark, large_dir, output=output).count()
    rows = regression.staff_estimates(spark, data.path, scaled_dir=output).toPandas()
    assert len(rows) == n_feature_rows and np.isfinite(rows.pred).all()
    assert (rows.in_range == rows.actual.between(2, 7)).all()
    assert (rows.split.notna() == rows.groupby("ein").in_range.transform("any")).all()
    train, test = (
        rows[rows.in_range & (rows.split == split)] for split in ("train", "test")
    )
    baseline_errors = test.actual - train.actual.mean()
    assert (
        test.actual - test.pred
    ).abs().median() <= 0.4 * baseline_errors.abs().median()

    large_orgs_df = datasets.regression_dataset(
        spark, data.path, scaled_dir=output, min_log_staff=5.0
    )
    assert 5 <= large_orgs_df.toPandas().n_employees.min() < 5.1


def test_held_out_year_does_not_leak_into_growth_predictions(spark, small_dir, data):
    filings = load(small_dir, "filings").to_pylist()
    last_year = max(row["tax_year"] for row in filings)
    overrides = dict.fromkeys(
        ("net_assets", "total_revenue", "n_employees", "program_expense"), 10**9
    )
    data.add(
        "filings",
        [row | overrides if row["tax_year"] == last_year else row for row in filings],
    )
    modified_df, original_df = (
        regression.growth_model(spark, path) for path in (data.path, small_dir)
    )
    assert collect_sorted_tuples(modified_df, "actual") != collect_sorted_tuples(
        original_df, "actual"
    )
    assert_same_rows(modified_df.drop("actual"), original_df.drop("actual"))


def test_unknown_flag_raises_value_error(spark, data):
    with pytest.raises(ValueError, match="is_school"):
        classification.mission_classifier(spark, data.path, "is_zoo")


@pytest.mark.parametrize(
    ("job", "splits", "relabel"),
    [
        (classification.score_panel, "train_test_split", lambda row: {"is_school": 1}),
        (
            regression.employee_model_comparison,
            "regression_dataset",
            lambda row: (
                {staffing.LABEL: 99} if 7 <= row[staffing.LABEL] <= 1095 else {}
            ),
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, data, job, splits, relabel
):
    held_out = {
        row["ein"]
        for row in run_reference_sql(odd_dir, splits)
        if row["split"] == "test"
    }
    filings = load(odd_dir, "filings").to_pylist()
    data.add(
        "filings",
        [row | relabel(row) if row["ein"] in held_out else row for row in filings],
    )
    assert_same_rows(
        job(spark, data.path).drop("actual"), job(spark, odd_dir).drop("actual")
    )
