"""Jobs that extract fields from the XML filings and audit their layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import FIELDS, Field
from almoner.operators import extraction, layouts
from almoner.operators.panel import pack_components
from almoner.plans.inputs import Inputs
from almoner.sources.tables import read_extra_fields


def extract_filings(
    spark: SparkSession, data_dir: str, *, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Extract the catalog fields and the five highest officer salaries from every filing."""
    extracted = extraction.extract_values(Inputs(spark, data_dir).documents(), fields)
    return pack_components(extracted.drop("detail"), has_values="status = 'ok'")


def extract_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields defined in the ``extra_fields`` table, one row per document and field."""
    fields = read_extra_fields(spark, data_dir)
    return extraction.extract_long(Inputs(spark, data_dir).documents(), fields)


def schema_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per schema version and layout, including those without a usable version."""
    return layouts.count_versions(Inputs(spark, data_dir).documents())


def field_coverage(
    spark: SparkSession, data_dir: str, *, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Report how often each field is missing, empty or repeated per schema version.

    Missing fields are stored as zeros, so use this report to detect incorrect XML paths.
    """
    return layouts.measure_coverage(Inputs(spark, data_dir).documents(), fields)


def xml_path_census(
    spark: SparkSession, data_dir: str, *, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """List every leaf path per schema version, to reconcile layouts and find new fields."""
    return layouts.count_paths(Inputs(spark, data_dir).documents(), fields)
