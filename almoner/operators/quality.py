"""Data quality reports on stored filings and on the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from almoner.catalog import VALUE_COLUMNS
from almoner.functions.filings import cleaned_mission, is_placeholder, is_unnamed
from almoner.functions.literals import nested_lit
from almoner.operators.features import EARLIEST_FOUNDING_YEAR, with_founding_year_mode
from almoner.operators.joins import possibly_among
from almoner.operators.panel import KEY, LOAD_ORDER
from almoner.storage import materialize

# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that size.
_SKETCH_LG_NOM_ENTRIES = 14


def cleaning_stats_by_year(filings: DataFrame) -> DataFrame:
    """Count the rows that cleaning drops, keeps or flags as incomplete, per index year.

    A panel row is attributed to the latest index year that has a filing for it.
    """
    is_valid = ~is_placeholder()
    row_counts = filings.groupBy("index_year").agg(
        count("*").alias("n_rows"),
        count_if(~is_valid).alias("n_placeholders"),
        count_if(is_valid & is_unnamed()).alias("n_unnamed"),
        count_if(is_valid & (cleaned_mission() == "")).alias("n_blank_missions"),
    )
    deduplicated_counts = (
        filings.where(is_valid)
        .groupBy(*KEY)
        .agg(F.max("index_year").alias("index_year"))
        .groupBy("index_year")
        .agg(count("*").alias("n_kept"))
    )
    return (
        row_counts.join(deduplicated_counts, "index_year", "left")
        .fillna({"n_kept": 0})
        .selectExpr(
            "index_year",
            "n_rows",
            "n_placeholders",
            "n_rows - n_placeholders - n_kept AS n_superseded",
            "n_kept",
            "n_unnamed",
            "n_blank_missions",
        )
    )


def find_suspect_founding_years(panel: DataFrame, max_year: int) -> DataFrame:
    """Return panel rows whose founding year is out of range or not a mode for the organization."""
    year = col("founded_year")
    reason = (
        when(year < EARLIEST_FOUNDING_YEAR, "too_early")
        .when(year > max_year, "future")
        .when(~col("is_usual_year"), "conflict")
    )
    return (
        with_founding_year_mode(panel.where(year != 0))
        .select(*KEY, year, "consensus_year", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def compare_amendments(filings: DataFrame) -> DataFrame:
    """List the changed fields for each organization-year that was filed more than once.

    The latest return is compared with the first; those in between are only counted. Both are
    identified from the keys alone, so the values of other returns can stay out of the shuffle.
    """
    valid_filings = filings.where(~is_placeholder())
    sort_key = struct(*LOAD_ORDER)
    first_and_last_ids = array(F.min(sort_key), F.max(sort_key))["entry_id"].alias(
        "entry_ids"
    )
    amended = materialize(
        valid_filings.select(*KEY, *LOAD_ORDER)
        .distinct()
        .groupBy(*KEY)
        .agg(count("*").alias("n_filings"), first_and_last_ids)
        .where("n_filings > 1")
    )
    entry_ids = amended.select(explode("entry_ids").alias("entry_id"))
    value_columns = sorted(set(VALUE_COLUMNS) - set(KEY))
    # Structs compare field by field, so the leading load order fields determine the min and max.
    original_and_latest = (
        possibly_among(valid_filings, entry_ids, "entry_id")
        .selectExpr(
            *KEY, f"struct({', '.join([*LOAD_ORDER, *value_columns])}) AS filing"
        )
        .groupBy(*KEY)
        .agg(F.min("filing").alias("original"), F.max("filing").alias("latest"))
    )
    diff_exprs = [
        f"IF(original.{name} <=> latest.{name}, NULL, '{name}')"
        for name in value_columns
    ]
    return original_and_latest.join(amended, list(KEY)).selectExpr(
        *KEY,
        "n_filings",
        "original.index_year AS first_index_year",
        "latest.index_year AS last_index_year",
        f"array_compact(array({', '.join(diff_exprs)})) AS changed_fields",
    )


def profile_numeric_columns(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, min, max and mean per tax year, as doubles to avoid overflow."""
    casts_sql = ", ".join(f"double({name})" for name in columns)
    return (
        panel.selectExpr(
            "tax_year", f"posexplode(array({casts_sql})) AS (field_name, value)"
        )
        .groupBy("tax_year", "field_name")
        .agg(
            expr("count(value) AS n_values"),
            expr("count_if(value = 0) AS n_zero"),
            expr("count_if(value < 0) AS n_negative"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
        )
        .withColumn(
            "field_name", nested_lit(columns, "array<string>")[col("field_name")]
        )
    )


def estimate_distinct_eins(filings: DataFrame) -> DataFrame:
    """Count filings and estimate distinct EINs per index year, per tax year and overall.

    One theta sketch is built per (index year, tax year) pair, and the three rollups are unions of
    those sketches. No EIN is shuffled, and the estimate does not depend on row order.
    """
    sketches = (
        filings.where(~is_placeholder())
        .groupBy("index_year", "tax_year")
        .agg(
            count("*").alias("n"),
            theta_sketch_agg("ein", _SKETCH_LG_NOM_ENTRIES).alias("eins"),
        )
        .selectExpr(
            """stack(3, 'index_year', index_year, 'tax_year', tax_year, 'all', 0)
               AS (counted_by, year_value)""",
            "n",
            "eins",
        )
    )
    default_total = filings.sparkSession.sql(
        "SELECT 'all' AS counted_by, 0 AS year_value, 0L AS n"
    )
    approx_distinct = theta_sketch_estimate(
        theta_union_agg("eins", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        sketches.unionByName(default_total, allowMissingColumns=True)
        .groupBy("counted_by", "year_value")
        .agg(F.sum("n").alias("n_filings"), approx_distinct.alias("n_organizations"))
    )
