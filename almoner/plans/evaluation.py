"""Jobs that evaluate predictions from any model and select cases for manual review."""

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import FLAG_COLUMNS
from almoner.functions.filings import mission_length
from almoner.operators import evaluation, labels
from almoner.operators.joins import possibly_among
from almoner.operators.panel import build_panel
from almoner.plans.inputs import Inputs
from almoner.storage import materialize

_CLASSIFIER_KEY = ("model_name", "category")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and explained variance for each staff-size model."""
    scores = Inputs(spark, data_dir).table("staff_scores")
    return evaluation.regression_errors(scores, ["model_name"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, derived rates and log loss for each flag classifier."""
    return evaluation.confusion_metrics(
        Inputs(spark, data_dir).table("class_scores"), _CLASSIFIER_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve, omitting redundant points."""
    return evaluation.roc_points(
        Inputs(spark, data_dir).table("class_scores"), _CLASSIFIER_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return evaluation.area_under_roc(
        Inputs(spark, data_dir).table("class_scores"), _CLASSIFIER_KEY
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, *, n_thresholds: int = 200
) -> DataFrame:
    """Estimate the area under each model's ROC curve from evenly spaced thresholds."""
    scores = Inputs(spark, data_dir).table("class_scores")
    return evaluation.binned_area_under_roc(scores, _CLASSIFIER_KEY, n_thresholds)


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the label error probability for each organization and flag."""
    histories = labels.build_flag_histories(
        Inputs(spark, data_dir).panel("mission_length", *FLAG_COLUMNS)
    )
    return labels.estimate_label_noise(histories).select(
        "ein", "category", "actual", "n_years", "n_agree", "p_error"
    )


def worst_predictions(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """List each model's most confident errors with their label error probability."""
    inputs = Inputs(spark, data_dir)
    predictions = evaluation.most_mistaken(
        inputs.table("class_scores"), _CLASSIFIER_KEY, "score_id", n
    )
    return _with_review_context(predictions, inputs)


def ambiguous_predictions(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """List each model's most uncertain predictions with their label error probability."""
    inputs = Inputs(spark, data_dir)
    predictions = evaluation.least_certain(
        inputs.table("class_scores"), _CLASSIFIER_KEY, "score_id", n
    )
    return _with_review_context(predictions, inputs)


def _with_review_context(predictions: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``p_error`` and ``mission``, building the panel only for the relevant organizations."""
    predictions = materialize(predictions)
    panel = build_panel(
        possibly_among(inputs.table("filings"), predictions, "ein"),
        ["mission", *FLAG_COLUMNS],
    )
    histories = labels.build_flag_histories(
        panel.withColumn("mission_length", mission_length())
    )
    enriched = labels.with_label_error_probability(
        predictions.join(histories, "ein", "left")
    )
    return enriched.select(*predictions.columns, "p_error", "mission")
