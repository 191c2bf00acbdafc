"""Tests that saved pipelines reproduce the fitted models' scores without refitting."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from almoner import storage
from almoner.errors import ModelNotFoundError
from almoner.ml.features import Standardizer
from almoner.ml.store import ModelStore
from almoner.plans import features, regression, serving
from almoner.plans.inputs import Inputs
from tests.support import (
    Stopped,
    assert_same_rows,
    make_filing_xml,
    make_index_entry,
    make_index_file,
    stop_at,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def served(spark, large_dir, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    output_dir = str(tmp_path_factory.mktemp("served"))
    return (
        output_dir,
        serving.score_new_returns(spark, large_dir, output=output_dir).toPandas(),
    )


@pytest.fixture
def one_return(data):
    data.add(
        "index_files",
        [
            make_index_file(
                1, 2015, make_index_entry("1.xml"), make_index_entry("lost.xml")
            )
        ],
    )
    data.add("filing_xml", [("1.xml", make_filing_xml("<EmployeeCnt>9</EmployeeCnt>"))])
    return data.path


def test_predictions_cover_new_filings_and_track_actuals(spark, served):
    output_dir, scores = served
    scaled = features.scaled_features(spark, f"{output_dir}/delivery").toPandas()
    growth = features.growth_labels(spark, f"{output_dir}/delivery").toPandas()
    actuals = (
        scaled[["ein", "tax_year"]]
        .assign(staff=scaled.n_employees)
        .merge(growth, how="left")
    )
    expected = actuals.melt(["ein", "tax_year"], var_name="measure").merge(
        scores, how="outer"
    )
    assert (
        len(expected) == len(scores) == 5 * len(scaled)
        and np.isfinite(scores.pred).all()
    )
    np.testing.assert_allclose(expected.actual, expected.value)

    staff = scores[(scores.measure == "staff") & scores.actual.between(2, 7)]
    baseline_errors = staff.actual - staff.actual.mean()
    assert (
        staff.actual - staff.pred
    ).abs().median() <= 0.5 * baseline_errors.abs().median()
    growth_groups = scores[scores.measure != "staff"].dropna().groupby("measure")
    assert (
        np.mean(
            [group.actual.rank().corr(group.pred.rank()) for _, group in growth_groups]
        )
        >= 0.2
    )


def test_reloaded_models_match_fitted_predictions(spark, large_dir, served):
    store = ModelStore(spark, f"{served[0]}/models")
    panel_df = Inputs(spark, large_dir).panel()
    rescored = serving.estimate(
        panel_df, store.load("staff"), store.load("growth")
    ).toPandas()
    staff = (
        regression.staff_estimates(spark, large_dir).toPandas().assign(measure="staff")
    )
    growth = regression.growth_model(spark, large_dir).toPandas()
    for expected, tolerance in (
        (staff, 1e-6),
        (growth.assign(measure=growth.measure + "_growth"), 0.02),
    ):
        joined = expected.merge(rescored, on=["ein", "tax_year", "measure"])
        assert (
            len(joined) == len(expected)
            and (joined.pred_x - joined.pred_y).abs().max() < tolerance
        )


def test_saved_models_score_without_stored_filings(
    spark, served, one_return, monkeypatch
):
    monkeypatch.delattr(Pipeline, "_fit")
    rows = serving.score_new_returns(
        spark, one_return, models_dir=f"{served[0]}/models"
    ).collect()
    assert {row.measure for row in rows if row.actual is not None} == {"staff"}
    assert len(rows) == 5 and all(row.pred for row in rows)


def test_models_without_training_rows_predict_zero(spark, one_return):
    assert (
        collect_sorted_tuples(serving.score_new_returns(spark, one_return), "pred")
        == [(0.0,)] * 5
    )


def test_interrupted_save_keeps_previous_version_active(spark, output):
    df = spark.createDataFrame([(1.0, 5), (3.0, 5), (None, 5)], "x double, same int")
    standardizer = Standardizer(inputCols=["x", "same"], outputCol="scores")
    old_model, new_model = (
        PipelineModel([standardizer.fit(train_df)]) for train_df in (df.dropna(), df)
    )
    store = ModelStore(spark, output)
    with pytest.raises(ModelNotFoundError):
        store.load("scaling")
    store.save("scaling", old_model)
    with stop_at(storage, "touch"), pytest.raises(Stopped):
        store.save("scaling", new_model)
    scores = collect_sorted_tuples(store.load("scaling").transform(df), "scores")
    assert scores == [([-2.0, 0.0],), ([-1.0, 0.0],), ([1.0, 0.0],)]

    assert store.save("scaling", new_model) == 3 and store.versions("scaling") == [1, 3]
    assert_same_rows(store.load("scaling").transform(df), new_model.transform(df))
    assert (
        collect_sorted_tuples(store.load("scaling", 1).transform(df), "scores")
        == scores
    )
