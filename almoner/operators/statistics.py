"""Descriptive statistics of the panel: distributions, categories, rankings and trends."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log2,
    percentile_approx,
    row_number,
    when,
)

from almoner.functions.filings import COHORT_FLAGS, cohorts
from almoner.functions.literals import nested_lit
from almoner.operators.histograms import Bins, Histogram
from almoner.operators.ranking import top_rows

BOARD_BINS = Bins(start=-0.5, width=1, count=41)
FOUNDING_BINS = Bins(start=1849.5, width=1, count=169)
PAY_BINS = Bins(start=20_000, width=5_000, count=35)
COHORT_PAY_BINS = Bins(start=1, width=10_000, count=99)

# Log2 values are scaled by this factor so that every bin edge is an integer.
BINS_PER_DOUBLING = 5
LOG_PAY_BINS = Bins(start=10 * BINS_PER_DOUBLING, width=1, count=49)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def board_sizes() -> Histogram:
    return Histogram("board_size", col("n_board"), BOARD_BINS)


def founding_year_histogram() -> Histogram:
    return Histogram("founded_year", col("median_year"), FOUNDING_BINS)


def top_salary_histogram() -> Histogram:
    return Histogram("pay", col("highest_comp"), PAY_BINS)


def log_top_salary_histogram() -> Histogram:
    return Histogram("log2_pay", log2("highest_comp") * BINS_PER_DOUBLING, LOG_PAY_BINS)


def cohort_top_salary_histograms(suffix: str = "") -> list[Histogram]:
    return [
        Histogram(
            cohort + suffix, when(col(flag) == 1, col("highest_comp")), COHORT_PAY_BINS
        )
        for cohort, flag in COHORT_FLAGS.items()
    ]


def median_founding_years(panel: DataFrame) -> DataFrame:
    """Compute each EIN's exact median founding year, from one reported value per tax year."""
    window = Window.partitionBy("ein").orderBy("founded_year")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = 2 * row_number().over(window) - 1 - count("*").over(full_window)
    middle_value = when(F.abs(median_offset) <= 1, col("founded_year"))
    return (
        panel.select("ein", middle_value.alias("middle"))
        .groupBy("ein")
        .agg(count("*").alias("n_years"), avg("middle").alias("median_year"))
    )


def count_cohorts(panel: DataFrame) -> DataFrame:
    """Count the rows in the school and hospital cohorts."""
    counts = [
        count_if(col(flag) == 1).alias(name) for name, flag in COHORT_FLAGS.items()
    ]
    return panel.agg(*counts).unpivot([], list(COHORT_FLAGS), "cohort", "n")


def count_categories(panel: DataFrame) -> DataFrame:
    """Count the rows for each ``category`` present in the panel."""
    return panel.groupBy("category").agg(count("*").alias("n"))


def highest_salaries(panel: DataFrame, n: int, offset: int) -> DataFrame:
    """Rank rows by descending ``highest_comp`` and return ``n`` rows after the first ``offset``."""
    order_by = [desc("highest_comp"), "tax_year", "ein"]
    return top_rows(panel, offset + n, order_by, "pay_rank").where(
        col("pay_rank") > offset
    )


def pay_percentiles(panel: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of positive top salaries per tax year, overall and per cohort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    cohort_labels = concat(array(lit("all")), cohorts())
    return (
        panel.where("highest_comp > 0")
        .select(explode(cohort_labels).alias("cohort"), "tax_year", "highest_comp")
        .groupBy("cohort", "tax_year")
        .agg(
            count("*").alias("n"),
            percentile_approx(
                "highest_comp", probabilities, _PERCENTILE_ACCURACY
            ).alias("pay"),
        )
        .withColumn("pct", nested_lit(percentiles, "array<int>"))
        .select("cohort", "tax_year", "n", inline(arrays_zip("pct", "pay")))
        .select("cohort", "tax_year", "pct", "n", "pay")
    )


def fit_log_log_trends(
    df: DataFrame, predictor: str, measures: Sequence[str]
) -> DataFrame:
    """Fit a least-squares regression of log10(``measure``) on log10(``predictor``) per measure.

    Each fit uses the ``n`` rows where both are positive, and is null if they have no variance.
    """
    fits = [
        _linear_fit_sql(measure, x=f"paired_{measure}", y=measure)
        for measure in measures
    ]
    log_values = df.where(col(predictor) > 0).selectExpr(
        *(f"log10({name}) AS {name}" for name in measures),
        *(
            f"IF({measure} > 0, log10({predictor}), NULL) AS paired_{measure}"
            for measure in measures
        ),
    )
    return log_values.selectExpr(f"array({', '.join(fits)}) AS fits").selectExpr(
        "inline(fits)"
    )


def correlate(df: DataFrame, xs: Mapping[str, str], ys: Mapping[str, str]) -> DataFrame:
    """Compute the Pearson correlation of many ``xs`` columns with a few ``ys`` in a single pass.

    ``xs`` and ``ys`` map output labels (``x_name`` and ``y_name``) to columns without nulls.
    Every pair gets a row; its correlation is null if either column is constant.
    """
    exploded = df.selectExpr(
        f"posexplode(array({', '.join(xs.values())})) AS (place, x)", *ys.values()
    )
    correlations = exploded.groupBy("place").agg(
        count("*").alias("n"),
        *(expr(f"{_correlation_sql('x', y)} AS {y}") for y in ys.values()),
    )
    x_names = df.sparkSession.tvf.posexplode(nested_lit(list(xs), "array<string>"))
    y_columns = [col(column).alias(name) for name, column in ys.items()]
    return (
        x_names.toDF("place", "x_name")
        .join(correlations, "place", "left")
        .fillna({"n": 0})
        .unpivot(["x_name", "n"], y_columns, "y_name", "correlation")
    )


def _linear_fit_sql(measure: str, x: str, y: str) -> str:
    return f"""named_struct(
        'measure', '{measure}',
        'n', regr_count({y}, {x}),
        'slope', IF({_has_variance_sql(x)}, regr_slope({y}, {x}), NULL),
        'intercept', IF({_has_variance_sql(x)}, regr_intercept({y}, {x}), NULL),
        'correlation', {_correlation_sql(x, y)})"""


def _correlation_sql(x: str, y: str) -> str:
    # Spark's corr raises an error for a constant column, so compute the formula explicitly.
    pearson_sql = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"IF({_has_variance_sql(x)} AND {_has_variance_sql(y)}, {pearson_sql}, NULL)"


def _has_variance_sql(column: str) -> str:
    # Merging partial aggregates can give a constant column a variance just above 0.
    return f"min({column}) < max({column})"
