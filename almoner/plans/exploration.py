"""Jobs that compute chart data on board size, age, compensation and organization category."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from almoner.functions.filings import COHORT_FLAGS, log_employees
from almoner.operators import statistics
from almoner.operators.histograms import count_bins
from almoner.operators.panel import KEY
from almoner.operators.sampling import sample_fraction
from almoner.plans.inputs import Inputs
from almoner.storage import resolve_output_dir, save_table

PAY_PERCENTILES = (25, 50, 75, 90, 99)


def board_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years by board size, from 0 to 40 members."""
    counts = count_bins(
        Inputs(spark, data_dir).panel("n_board"), [statistics.board_sizes()]
    )
    return counts.selectExpr("bin AS board_size", "n")


def founded_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median reported founding year for each organization."""
    return statistics.median_founding_years(
        Inputs(spark, data_dir).panel("founded_year")
    )


def founded_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organizations by median founding year, from 1850 to 2018."""
    counts = count_bins(
        founded_year_median(spark, data_dir), [statistics.founding_year_histogram()]
    )
    year = statistics.FOUNDING_BINS.middle(col("bin")).cast("int")
    return counts.select(year.alias("founded_year"), "n")


def compensation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years by top salary, from 20,000 to 195,000 dollars."""
    counts = count_bins(
        Inputs(spark, data_dir).panel("highest_comp"),
        [statistics.top_salary_histogram()],
    )
    edge = statistics.PAY_BINS.lower_edge(col("bin"))
    return counts.select("bin", edge.alias("lower_edge"), "n")


def log_compensation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years by the base-2 logarithm of their top salary, from 10 to 19.8."""
    panel = Inputs(spark, data_dir).panel("highest_comp")
    counts = count_bins(panel, [statistics.log_top_salary_histogram()])
    edge = statistics.LOG_PAY_BINS.lower_edge(col("bin")) / statistics.BINS_PER_DOUBLING
    return counts.select("bin", edge.alias("lower_edge"), "n")


def cohort_pay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years by top salary, to compare the school and hospital cohorts."""
    panel = Inputs(spark, data_dir).panel("highest_comp", *COHORT_FLAGS.values())
    counts = count_bins(panel, statistics.cohort_top_salary_histograms())
    edge = statistics.COHORT_PAY_BINS.lower_edge(col("bin"))
    return counts.select(
        col("histogram").alias("cohort"), "bin", edge.alias("lower_edge"), "n"
    )


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years in the school and hospital cohorts."""
    return statistics.count_cohorts(
        Inputs(spark, data_dir).panel(*COHORT_FLAGS.values())
    )


def org_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, top salary and log employee count of each organization-year."""
    panel = Inputs(spark, data_dir).panel("highest_comp", "n_employees", "category")
    return panel.select(
        *KEY, "highest_comp", log_employees().alias("log_employees"), "category"
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organization-years per category, most frequent first."""
    counts = statistics.count_categories(Inputs(spark, data_dir).panel("category"))
    return counts.orderBy(desc("n"), "category")


def explore_statistics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute all histograms and counts from a single panel build and save them for charting.

    Bins are sorted in ascending order and categories by descending count.
    """
    panel = Inputs(spark, data_dir).panel(
        "n_board", "founded_year", "highest_comp", "category", *COHORT_FLAGS.values()
    )
    histograms = [
        statistics.board_sizes(),
        statistics.top_salary_histogram(),
        statistics.log_top_salary_histogram(),
        *statistics.cohort_top_salary_histograms(suffix="_pay"),
    ]
    founding_counts = count_bins(
        statistics.median_founding_years(panel), [statistics.founding_year_histogram()]
    )
    stat_dfs = [
        count_bins(panel, histograms),
        founding_counts.withColumn(
            "bin", statistics.FOUNDING_BINS.middle(col("bin")).cast("int")
        ),
        statistics.count_cohorts(panel).selectExpr("'cohort'", "*"),
        statistics.count_categories(panel).selectExpr("'category'", "*"),
    ]
    aligned_dfs = [
        df.toDF("statistic", "bucket", "n").withColumn(
            "bucket", col("bucket").cast("string")
        )
        for df in stat_dfs
    ]
    folder = resolve_output_dir(spark, output, "explore_statistics")
    saved_df = save_table(reduce(DataFrame.union, aligned_dfs), folder, "statistics")
    return saved_df.orderBy(
        "statistic", col("bucket").try_cast("int"), desc("n"), "bucket"
    )


def top_compensation(
    spark: SparkSession, data_dir: str, *, n: int = 30, skip: int = 1
) -> DataFrame:
    """List the highest officer salaries, by default skipping the first (a known entry error)."""
    ranked = statistics.highest_salaries(
        Inputs(spark, data_dir).panel("highest_comp"), n, skip
    )
    return ranked.select("pay_rank", *KEY, "highest_comp")


def pay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate top salary percentiles per tax year, overall and for schools and hospitals."""
    panel = Inputs(spark, data_dir).panel("highest_comp", *COHORT_FLAGS.values())
    return statistics.pay_percentiles(panel, PAY_PERCENTILES)


def pay_endowment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top salary and endowment for every organization-year with a positive endowment."""
    panel = Inputs(spark, data_dir).panel("highest_comp", "current_endowment")
    return panel.where("current_endowment > 0")


def pay_revenue_sample(
    spark: SparkSession, data_dir: str, *, share: float = 0.1, seed: str = "pay_revenue"
) -> DataFrame:
    """Sample organization-years for a scatter plot of top salary against revenue."""
    panel = Inputs(spark, data_dir).panel("highest_comp", "total_revenue")
    return sample_fraction(panel, share, KEY, seed)


def assets_expense_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.01,
    seed: str = "assets_expense"
) -> DataFrame:
    """Sample organization-years for a scatter plot of assets against program expense."""
    plot_cols = ("total_assets", "program_expense", "category")
    sample = sample_fraction(
        Inputs(spark, data_dir).panel(*plot_cols, "n_employees"), share, KEY, seed
    )
    return sample.select(*KEY, *plot_cols, log_employees().alias("log_employees"))


def pay_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-log regressions of revenue and endowment on top salary, using positive amounts."""
    measures = ("total_revenue", "current_endowment")
    panel = Inputs(spark, data_dir).panel("highest_comp", *measures)
    return statistics.fit_log_log_trends(panel, "highest_comp", measures)
