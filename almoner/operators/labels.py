"""Class imbalance and label noise statistics for the flags used as training labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_element_at, when

from almoner.catalog import FLAG_COLUMNS

# Shorter missions carry too little signal for training.
MIN_MISSION_LENGTH = 40


def validate_flag(name: str) -> str:
    """Return ``name`` if it is one of the form's flags; otherwise raise ``ValueError``."""
    if name not in FLAG_COLUMNS:
        raise ValueError(
            f"unknown flag {name!r}; choose from {', '.join(FLAG_COLUMNS)}"
        )
    return name


def is_informative() -> Column:
    """Return whether a mission is long enough to classify, based on ``mission_length``."""
    return col("mission_length") >= MIN_MISSION_LENGTH


def count_classes(
    examples: DataFrame, flags: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Return one row per flag, named in ``category``, with ``n_negative`` and ``n_positive``."""
    count_exprs = [
        f"struct('{flag}', count_if({flag} = 0), count_if({flag} = 1))"
        for flag in flags
    ]
    return examples.selectExpr(f"array({', '.join(count_exprs)}) AS counts").selectExpr(
        "inline(counts) AS (category, n_negative, n_positive)"
    )


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add class percentages to two decimal places, using decimals for exact half-even rounding."""
    total = "CAST(n_negative + n_positive AS decimal(15, 0))"
    return counts.withColumns(
        {
            f"pct_{label}": expr(
                f"double(bround(try_divide(CAST(100 * n_{label} AS decimal(19, 2)), {total}), 2))"
            )
            for label in ("negative", "positive")
        }
    )


def with_class_weights(counts: DataFrame) -> DataFrame:
    """Add inverse-frequency class weights and the log-odds of the positive class."""
    return counts.selectExpr(
        "*",
        "try_divide(n_negative + n_positive, n_negative) AS weight_negative",
        "try_divide(n_negative + n_positive, n_positive) AS weight_positive",
        "ln(try_divide(n_positive, n_negative)) AS log_odds",
    )


def build_flag_histories(
    panel: DataFrame, flags: Sequence[str] = FLAG_COLUMNS
) -> DataFrame:
    """Return each EIN's row with the greatest ``mission_length``, plus flag counts across years.

    The ``chosen`` map holds that row's flags. ``n_years`` is the EIN's row count, and the
    ``n_ticked`` map counts the rows in which each flag was set.
    """
    flag_names = f"array({', '.join(repr(flag) for flag in flags)})"
    flag_sums = ", ".join(f"sum(year.{flag})" for flag in flags)
    return (
        panel.selectExpr("ein", "struct(*) AS year")
        .groupBy("ein")
        .agg(
            expr(
                "min_by(year, struct(-year.mission_length, year.tax_year)) AS longest"
            ),
            expr("count(*) AS n_years"),
            expr(f"map_from_arrays({flag_names}, array({flag_sums})) AS n_ticked"),
        )
        .selectExpr("longest.*", "n_years", "n_ticked")
        .withColumn(
            "chosen", expr(f"map_from_arrays({flag_names}, array({', '.join(flags)}))")
        )
    )


def with_label_error_probability(labelled_df: DataFrame) -> DataFrame:
    """Add ``n_agree`` and ``p_error`` to histories that have a ``category`` and ``actual`` label.

    An organization's type rarely changes, so the fraction of its years that contradict a label
    estimates the probability that the label is wrong.
    """
    n_flagged = try_element_at("n_ticked", "category")
    n_agree = when(col("actual") == 1, n_flagged).otherwise(col("n_years") - n_flagged)
    return labelled_df.withColumns(
        {"n_agree": n_agree, "p_error": 1 - n_agree / col("n_years")}
    )


def estimate_label_noise(histories: DataFrame) -> DataFrame:
    """One row per flag of each history with an informative mission, with its error chance."""
    labelled_df = histories.where(is_informative()).selectExpr(
        "*", "explode_outer(chosen) AS (category, actual)"
    )
    return with_label_error_probability(labelled_df)
