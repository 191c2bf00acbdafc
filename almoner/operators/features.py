"""Model features and labels derived from the panel.

Windows are partitioned by organization, so each holds at most one row per tax year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lead,
    lit,
    struct,
    when,
)

from almoner.catalog import (
    AMOUNT_COLUMNS,
    COMPONENT_GROUPS,
    OFFICER_COLUMNS,
    field_names_by_group,
)
from almoner.functions.literals import quoted
from almoner.functions.scaling import clipped_ratio, signed_log, z_score

# Founding years outside these bounds are data entry errors. Scaled years are in centuries from
# the default, which is also imputed for organizations that never reported a valid year.
EARLIEST_FOUNDING_YEAR = 1600
LATEST_FOUNDING_YEAR = 2030
DEFAULT_FOUNDING_YEAR = 2000

# Maps each ratio's numerator column to its denominator column.
RATIO_DENOMINATORS = {
    **{
        component: f"total_{group}"
        for group in COMPONENT_GROUPS
        for component in field_names_by_group(group)
    },
    **{f"minus{years}_endowment": "current_endowment" for years in range(1, 5)},
    **dict.fromkeys(OFFICER_COLUMNS[1:], OFFICER_COLUMNS[0]),
}

GROWTH_MEASURES = ("net_assets", "total_revenue", "n_employees", "program_expense")


def with_founding_year_mode(panel: DataFrame) -> DataFrame:
    """Add ``is_usual_year`` and ``consensus_year``, based on each EIN's modal founding year.

    ``is_usual_year`` flags rows with the most frequently reported valid year. Several years may
    tie, so ``consensus_year`` is the mean of the modes.
    """
    year = col("founded_year")
    is_valid_year = year.between(EARLIEST_FOUNDING_YEAR, LATEST_FOUNDING_YEAR)
    ein_window = Window.partitionBy("ein")
    same_year_window = ein_window.orderBy(year).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    is_mode = is_valid_year & (col("votes") == F.max("votes").over(ein_window))
    mean_of_modes = avg(when(col("is_usual_year"), year)).over(ein_window)
    # Keep the EIN as a top-level column so that Spark preserves the partitioning.
    unpacked_cols = [
        name if name == "ein" else f"row.{quoted(name)}" for name in panel.columns
    ]
    return (
        panel.select("ein", year, struct("*").alias("row"))
        .withColumn("votes", count_if(is_valid_year).over(same_year_window))
        .withColumn("is_usual_year", is_mode)
        .withColumn("consensus_year", mean_of_modes)
        .selectExpr(*unpacked_cols, "is_usual_year", "consensus_year")
    )


def scale_features(panel: DataFrame) -> DataFrame:
    """Assign each organization one scaled founding year and apply a signed log to the amounts."""
    centuries = coalesce(
        (col("consensus_year") - DEFAULT_FOUNDING_YEAR) / 100, lit(0.0)
    )
    scaled_cols = {"founded_year": centuries} | {
        name: signed_log(name) for name in AMOUNT_COLUMNS
    }
    with_mode_df = with_founding_year_mode(panel)
    return with_mode_df.withColumns(scaled_cols).drop("is_usual_year", "consensus_year")


def ratio_inputs(numerators: Sequence[str]) -> list[str]:
    """Return the panel columns that ``with_ratios`` reads for the given numerators."""
    return list(
        dict.fromkeys([*numerators, *(RATIO_DENOMINATORS[name] for name in numerators)])
    )


def with_ratios(
    panel: DataFrame, numerators: Sequence[str] = tuple(RATIO_DENOMINATORS)
) -> DataFrame:
    """Add ``<numerator>_ratio`` columns: unscaled amounts over their denominators, clipped."""
    return panel.withColumns(
        {
            f"{name}_ratio": clipped_ratio(name, RATIO_DENOMINATORS[name])
            for name in numerators
        }
    )


def with_growth(
    panel: DataFrame,
    measures: Sequence[str] = GROWTH_MEASURES,
    *,
    keep_last_years: bool = False,
) -> DataFrame:
    """Add ``<measure>_growth`` columns, keeping rows whose EIN also has the next tax year.

    Growth is the difference in signed log, which is also defined for zero and negative values.
    With ``keep_last_years``, the remaining rows are kept too, with null growth.
    """
    window = Window.partitionBy("ein").orderBy("tax_year")
    has_next_year = lead("tax_year").over(window) - 1 == col("tax_year")

    def compute_growth(name: str) -> Column:
        return when(
            has_next_year, lead(signed_log(name)).over(window) - signed_log(name)
        )

    growth_cols = {f"{name}_growth": compute_growth(name) for name in measures}
    growth_df = panel.withColumns(
        growth_cols | {"is_wanted": has_next_year | lit(keep_last_years)}
    )
    return growth_df.where("is_wanted").drop("is_wanted")


def compute_mean_and_stddev(
    df: DataFrame, expressions: Sequence[str]
) -> list[tuple[float, float]]:
    """Return the mean and population stddev of each SQL expression; both are 0 for empty input."""
    stats_df = (
        df.selectExpr(
            f"posexplode(array({', '.join(expressions)})) AS (position, value)"
        )
        .groupBy("position")
        .agg(avg("value"), expr("IF(min(value) < max(value), stddev_pop(value), 0)"))
    )
    moments = {
        position: (mean, stddev) for position, mean, stddev in stats_df.collect()
    }
    return [moments.get(position, (0.0, 0.0)) for position in range(len(expressions))]


def standardize(
    df: DataFrame, columns: Sequence[str], fit_condition: Column
) -> DataFrame:
    """Convert columns to z-scores, using the mean and population stddev of ``fit_condition`` rows.

    A column that is constant across those rows becomes 0. ``df`` is scanned twice.
    """
    moments = compute_mean_and_stddev(df.where(fit_condition), columns)
    return df.withColumns(
        {name: z_score(name, *stats) for name, stats in zip(columns, moments)}
    )
