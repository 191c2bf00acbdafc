"""Evaluation metrics for regression and binary classification.

Every function takes a DataFrame with ``actual`` and ``pred`` columns and evaluates each ``by``
group separately. Group sizes may be arbitrarily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, row_number

from almoner.functions.literals import nested_lit
from almoner.functions.parsing import is_finite
from almoner.operators.ranking import quantile_range, running_totals

THRESHOLD = 0.5

# Clip probabilities this far from 0 and 1 so that a confident misprediction has a finite loss.
_LOG_LOSS_MARGIN = 1e-7


def regression_errors(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MSE, MAE, MAPE and R-squared over rows with finite ``actual`` and ``pred``."""
    finite_df = scores.where(is_finite(col("actual")) & is_finite(col("pred")))
    mse = "avg((actual - pred) * (actual - pred))"
    variance = "IF(min(actual) < max(actual), var_pop(actual), 0)"
    return finite_df.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"{mse} AS mse"),
        expr("avg(abs(actual - pred)) AS mae"),
        expr("100 * avg(abs(try_divide(actual - pred, actual))) AS mape"),
        expr(f"1 - try_divide({mse}, {variance}) AS r2"),
    )


def filter_valid_probabilities(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``pred`` is in [0, 1], which also excludes null and NaN."""
    return scores.where("pred BETWEEN 0 AND 1")


def confusion_metrics(
    scores: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and log loss. Undefined ratios are 0."""
    predicted_positive = f"pred > {threshold!r}D"
    clipped = f"greatest({_LOG_LOSS_MARGIN!r}D, least({1 - _LOG_LOSS_MARGIN!r}D, pred))"
    counts_df = (
        filter_valid_probabilities(scores)
        .groupBy(*by)
        .agg(
            expr(f"count_if(actual = 1 AND {predicted_positive}) AS tp"),
            expr(f"count_if(actual = 0 AND {predicted_positive}) AS fp"),
            expr(f"count_if(actual = 0 AND NOT {predicted_positive}) AS tn"),
            expr(f"count_if(actual = 1 AND NOT {predicted_positive}) AS fn"),
            expr(f"avg(-ln(IF(actual = 1, {clipped}, 1 - {clipped}))) AS log_loss"),
        )
    )
    return counts_df.selectExpr(
        *by,
        *("tp", "fp", "tn", "fn"),
        "coalesce(try_divide(tp + tn, tp + fp + tn + fn), 0) AS accuracy",
        "coalesce(try_divide(tp, tp + fp), 0) AS precision_score",
        "coalesce(try_divide(tp, tp + fn), 0) AS recall_score",
        "log_loss",
    )


def confusion_metrics_by_epoch(scores: DataFrame, n_epochs: int) -> DataFrame:
    """Compute confusion metrics per epoch and split, with the test split for the last epoch only."""
    epoch_splits = [
        {"epoch": epoch, "split": split}
        for epoch in range(1, n_epochs + 1)
        for split in ("train", "validation", "test")
        if split != "test" or epoch == n_epochs
    ]
    grid_df = scores.sparkSession.tvf.inline(
        nested_lit(epoch_splits, "array<struct<epoch: int, split: string>>")
    )
    metrics_df = grid_df.join(
        confusion_metrics(scores, grid_df.columns), grid_df.columns, "left"
    )
    return metrics_df.fillna(0).selectExpr(
        *grid_df.columns,
        "tp + fp + tn + fn AS n_rows",
        "tp + fn AS n_positive",
        *("tp", "fp", "tn", "fn", "accuracy", "precision_score", "recall_score"),
    )


def _count_per_score(scores: DataFrame, by: Sequence[str], score: Column) -> DataFrame:
    return (
        filter_valid_probabilities(scores)
        .groupBy(*by, score.alias("threshold"))
        .agg(expr("count_if(actual = 1) AS pos"), expr("count_if(actual = 0) AS neg"))
    )


def _cumulative_class_counts(
    scores: DataFrame, by: Sequence[str], *, look_ahead: bool = False
) -> DataFrame:
    """Return one row per distinct score, with positive and negative counts at and above it."""
    thresholds = filter_valid_probabilities(scores).selectExpr("pred AS threshold")
    return running_totals(
        _count_per_score(scores, by, col("pred")),
        ["pos", "neg"],
        [-col("threshold")],
        -quantile_range(thresholds, "threshold"),
        by,
        look_ahead=look_ahead,
    )


def roc_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve from the origin, dropping collinear points between equal steps."""
    is_first = "pos_before + neg_before = 0"
    vertices_df = _cumulative_class_counts(scores, by, look_ahead=True).where(
        f"{is_first} OR following IS NULL OR following.pos != pos OR following.neg != neg"
    )
    return (
        vertices_df.selectExpr(
            *by,
            "pos_total",
            "neg_total",
            f"""stack(2, true, neg_before + neg, pos_before + pos, threshold,
                         {is_first}, 0L, 0L, double(NULL)) AS (is_point, fp, tp, threshold)""",
        )
        .where("is_point")
        .selectExpr(
            *by,
            *("fp", "tp", "threshold"),
            "try_divide(fp, neg_total) AS fpr",
            "try_divide(tp, pos_total) AS tpr",
        )
    )


def _compute_auc(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    return counts_df.groupBy(*by).agg(
        expr("sum(pos) AS n_positive"),
        expr("sum(neg) AS n_negative"),
        expr(
            "try_divide(sum(neg * (pos_before + pos / 2)), double(sum(pos)) * sum(neg)) AS auc"
        ),
    )


def area_under_roc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, which is null for groups with only one class."""
    return _compute_auc(_cumulative_class_counts(scores, by), by)


def binned_area_under_roc(
    scores: DataFrame, by: Sequence[str], n_thresholds: int
) -> DataFrame:
    """Approximate ROC AUC with evenly spaced thresholds, in one pass and without a large sort."""
    counts_df = _count_per_score(scores, by, ceil(col("pred") * (n_thresholds - 1)))
    window = Window.partitionBy(*by).orderBy(desc("threshold"))
    return _compute_auc(
        counts_df.withColumn("pos_before", F.sum("pos").over(window) - col("pos")), by
    )


def classification_summary(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``confusion_metrics`` joined with the exact ROC AUC."""
    return confusion_metrics(scores, by).join(
        area_under_roc(scores, by).select(*by, "auc"), list(by)
    )


def _top_n_per_group(
    scores: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    # Spark pushes the row_number limit below the shuffle, so a task emits at most n rows per group.
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        filter_valid_probabilities(scores)
        .withColumn("review_rank", rank)
        .where(f"review_rank <= {n}")
    )


def most_mistaken(
    scores: DataFrame, by: Sequence[str], key: str, n: int = 10
) -> DataFrame:
    """Return each group's ``n`` highest-scored negatives and ``n`` lowest-scored positives."""
    return _top_n_per_group(
        scores, [*by, "actual"], [expr("IF(actual = 1, pred, -pred)"), key], n
    )


def least_certain(
    scores: DataFrame, by: Sequence[str], key: str, n: int = 20
) -> DataFrame:
    """Return each group's ``n`` rows with scores closest to the decision threshold."""
    return _top_n_per_group(scores, by, [F.abs(col("pred") - THRESHOLD), key], n)
