"""Jobs that train and evaluate regression models for staff size and growth.

The staff models train on organization-years whose ln(1 + employees) is between ``min_log_staff``
and ``max_log_staff``. ``scaled_dir`` points to an existing ``scaled_features`` output to reuse.
Missions are truncated to ``length`` words and encoded with a vocabulary of size ``n_ids``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from almoner.models import growth, staffing
from almoner.operators.evaluation import regression_errors
from almoner.operators.panel import KEY
from almoner.plans.features import load_or_build_scaled_features, write_scaled_features
from almoner.plans.inputs import Inputs
from almoner.reporting import log_rows
from almoner.session import run_concurrently
from almoner.storage import materialize, resolve_output_dir


def employee_linear_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    scaled_dir: str | None = None,
    min_log_staff: float = staffing.LABEL_RANGE[0],
    max_log_staff: float = staffing.LABEL_RANGE[1],
) -> DataFrame:
    """Regress log staff size on the numeric features, score all splits, and log the test errors."""
    scaled = load_or_build_scaled_features(Inputs(spark, data_dir), scaled_dir)
    examples = staffing.build_examples(scaled, (min_log_staff, max_log_staff))
    pred = staffing.fit_baseline(examples).predict()
    scores = examples.select(
        "ein", "split", *_actual_and_pred_columns(staffing.LABEL, pred)
    )
    log_rows(
        "linear model", regression_errors(scores.where("split = 'test'"), ["split"])
    )
    return scores


def employee_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    scaled_dir: str | None = None,
    min_log_staff: float = staffing.LABEL_RANGE[0],
    max_log_staff: float = staffing.LABEL_RANGE[1],
    n_ids: int = staffing.N_IDS,
    length: int = staffing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Compare a linear baseline for staff size with numeric, text and combined models.

    This shows how much the mission text adds to the numeric features. The models train on the
    stored scaled feature table; their validation and test errors are logged.
    """
    scaled = _materialize_scaled_features(Inputs(spark, data_dir), scaled_dir, output)
    examples = staffing.build_examples(scaled, (min_log_staff, max_log_staff))
    baseline, candidates = run_concurrently(
        spark,
        lambda: staffing.fit_baseline(examples),
        lambda: staffing.fit_candidate_models(examples, n_ids, length),
    )
    predictions = {"linear": baseline.predict()} | candidates.predictions()
    cols_by_model = {
        name: _actual_and_pred_columns(staffing.LABEL, pred)
        for name, pred in predictions.items()
    }
    test = examples.where("split = 'test'").select(
        "ein", _explode_predictions("model", cols_by_model)
    )
    scores = materialize(test.select("model", "ein", "actual", "pred"))
    log_rows("test error", regression_errors(scores, ["model"]))
    return scores


def staff_estimates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    scaled_dir: str | None = None,
    min_log_staff: float = staffing.LABEL_RANGE[0],
    max_log_staff: float = staffing.LABEL_RANGE[1],
    n_ids: int = staffing.N_IDS,
    length: int = staffing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Predict log staff size for every organization-year from its numeric features and mission.

    Rows outside the training label range are also scored, with ``in_range`` set to false.
    ``split`` is null for an organization with no year in the range. The test errors are logged.
    """
    label_range = (min_log_staff, max_log_staff)
    scaled = _materialize_scaled_features(Inputs(spark, data_dir), scaled_dir, output)
    examples = staffing.build_examples(scaled, label_range)
    candidates = staffing.fit_candidate_models(examples, n_ids, length)
    score_cols = _actual_and_pred_columns(
        staffing.LABEL, candidates.predictions()["combined"]
    )
    test = examples.where("split = 'test'").select("split", *score_cols)
    log_rows("test error", regression_errors(test, ["split"]))

    estimates = staffing.with_numeric_inputs(scaled, *KEY).select(*KEY, *score_cols)
    in_range = col("actual").between(*label_range).alias("in_range")
    with_split = estimates.join(examples.select("ein", "split"), "ein", "left")
    return with_split.select(*KEY, "split", in_range, "actual", "pred")


def growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict growth from financial ratios, training on earlier years and testing on the latest.

    The test error of each measure is logged.
    """
    panel = Inputs(spark, data_dir).panel(*growth.PANEL_COLUMNS)
    examples = materialize(growth.build_examples(panel))
    is_test = growth.is_test(examples)
    cols_by_measure = {
        measure: _actual_and_pred_columns(f"{measure}_growth", model.predict())
        for measure, model in growth.fit(examples.where(~is_test)).items()
    }
    test = examples.where(is_test).select(
        "ein", "tax_year", _explode_predictions("measure", cols_by_measure)
    )
    log_rows("test error", regression_errors(test, ["measure"]))
    return test.select("ein", "measure", "tax_year", "actual", "pred")


def _materialize_scaled_features(
    inputs: Inputs, scaled_dir: str | None, output: str | None
) -> DataFrame:
    if scaled_dir:
        return load_or_build_scaled_features(inputs, scaled_dir)
    return write_scaled_features(
        inputs, resolve_output_dir(inputs.spark, output, "scaled_features")
    )


def _actual_and_pred_columns(label: str, pred: Column) -> list[Column]:
    return [col(label).alias("actual"), pred.alias("pred")]


def _explode_predictions(
    name_col: str, cols_by_name: Mapping[str, list[Column]]
) -> Column:
    """Unpivot ``cols_by_name`` into one row per entry, with the entry's name in ``name_col``."""
    structs = [
        struct(lit(name).alias(name_col), *cols) for name, cols in cols_by_name.items()
    ]
    return inline(array(*structs))
