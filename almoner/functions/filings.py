"""Column expressions for filings and index entries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    log1p,
    substring_index,
    when,
)

from almoner.catalog import OFFICER_COLUMNS, TRANSITION_YEAR

# Placeholder values that filers and earlier exports use for a missing mission statement.
MISSING_MISSION_MARKERS = ("N/A", "n/a", "NA", "NULL", "null", "None")

COHORT_FLAGS = {"school": "is_school", "hospital": "is_hospital"}

# An organization with more than one of these flags is labeled "multicategory".
_CATEGORY_FLAGS = (
    "is_school",
    "is_hospital",
    "is_lobbying",
    "is_grants_individuals",
    "is_grants_organizations",
)


def document_name(url: Column | str = "url") -> Column:
    """Extract the document's file name: the part of the URL after the last slash."""
    return substring_index(url, "/", -1)


def layout(version_year: Column) -> Column:
    """Return the XML layout of a schema version; the column form of ``catalog.get_layout``."""
    return (
        when(version_year < TRANSITION_YEAR, "old")
        .when(version_year == TRANSITION_YEAR, "transitional")
        .when(version_year > TRANSITION_YEAR, "new")
    )


def expected_year() -> Column:
    """Return the start year of the 12 months ending in ``tax_period``, or null if not YYYYMM."""
    period = when(
        col("tax_period").rlike(r"\A\d{6}\z"), col("tax_period").try_cast("int")
    )
    return (period / 100).cast("int") - (period % 100 < 12).cast("int")


def matches_tax_period() -> Column:
    """Check whether ``tax_year`` is the expected year or the next. Never returns null."""
    year_offset = col("tax_year").cast("bigint") - expected_year()
    return coalesce(year_offset.isin(0, 1), lit(False))


def is_placeholder() -> Column:
    """Check whether a row is a placeholder for a missing or rejected document (all-zero EIN)."""
    return expr("trim(LEADING '0' FROM coalesce(ein, '')) = ''")


def is_unnamed() -> Column:
    """Check whether the organization name is missing (null or "0") or empty."""
    return expr("coalesce(organization_name, '') IN ('', '0')")


def cleaned_mission() -> Column:
    """Return the mission, replacing nulls and missing-value markers with an empty string."""
    mission = col("mission")
    return when(~mission.isin(*MISSING_MISSION_MARKERS), mission).otherwise("")


def mission_length() -> Column:
    """Return the number of characters in the cleaned mission."""
    return length(cleaned_mission())


def highest_pay() -> Column:
    """Return the highest officer salary."""
    return greatest(*OFFICER_COLUMNS)


def log_employees() -> Column:
    """Return ln(1 + employees), or null for a negative count."""
    return log1p("n_employees")


def cohorts() -> Column:
    """Return an array of the cohorts that a row belongs to: none, one or both."""
    names = [when(col(flag) == 1, cohort) for cohort, flag in COHORT_FLAGS.items()]
    return array_compact(array(*names))


def category() -> Column:
    """Return the organization's activity category, using the first matching rule."""
    return expr(f"""CASE WHEN {" + ".join(_CATEGORY_FLAGS)} > 1 THEN 'multicategory'
                 WHEN is_new_program = 1 THEN 'new_program'
                 WHEN is_grants_individuals = 1 OR is_grants_organizations = 1 THEN 'grants'
                 WHEN is_lobbying = 1 THEN 'lobbying'
                 WHEN is_hospital = 1 THEN 'hospital'
                 WHEN is_school = 1 THEN 'school'
                 ELSE 'uncategorized' END""")
