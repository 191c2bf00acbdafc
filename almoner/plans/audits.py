"""Audit jobs that cross-check the index, the XML documents and the stored filings."""

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import AMOUNT_COLUMNS, PERCENTAGE_COLUMNS
from almoner.errors import CountMismatchError
from almoner.operators import quality, validation
from almoner.operators.joins import salted_join
from almoner.plans.index import numbered_entries
from almoner.plans.inputs import Inputs
from almoner.storage import materialize


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexed documents that are missing, and unindexed documents. Does not read the XML."""
    inputs = Inputs(spark, data_dir)
    return validation.find_gaps(inputs.published_entries(), inputs.table("filing_xml"))


def ein_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List otherwise valid filings whose EIN does not match their index entry."""
    inputs = Inputs(spark, data_dir)
    filings = validation.validated_filings(
        numbered_entries(inputs.index_files()),
        inputs.extracted_values(),
        keep_missing=False,
    )
    return filings.where("status = 'ein_mismatch'").select(
        "index_year", "index_pos", "file_name", "index_ein", "document_ein"
    )


def tax_period_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored filings whose tax year is inconsistent with their index entry's tax period."""
    inputs = Inputs(spark, data_dir)
    return validation.find_period_warnings(
        inputs.table("filings"), inputs.table("filing_index")
    )


def pending_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries left pending by an interrupted ingest, and whether each has a document."""
    inputs = Inputs(spark, data_dir)
    pending = validation.pending_entries(
        inputs.table("filing_index"), inputs.table("filings")
    )
    documents = inputs.table("filing_xml").selectExpr("file_name", "true AS is_present")
    return salted_join(materialize(pending), documents, "file_name", "left").selectExpr(
        "entry_id", "index_year", "url", "is_present IS NOT NULL AS has_document"
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Reconcile indexed and stored row counts per index year and break down any difference.

    If ``strict`` is set, raise ``CountMismatchError`` when the counts differ for any year.
    """
    inputs = Inputs(spark, data_dir)
    counts = validation.reconcile(inputs.table("filing_index"), inputs.table("filings"))
    if strict:
        mismatched_years = sorted(
            row.index_year for row in counts.where("NOT counts_match").collect()
        )
        if mismatched_years:
            raise CountMismatchError(
                f"index and store differ in the years {mismatched_years}"
            )
    return counts


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholders, superseded filings and missing names or missions per index year."""
    return quality.cleaning_stats_by_year(Inputs(spark, data_dir).table("filings"))


def founded_year_errors(
    spark: SparkSession, data_dir: str, *, latest_possible: int = 2020
) -> DataFrame:
    """List filings whose founding year is impossible or inconsistent within the organization."""
    panel = Inputs(spark, data_dir).panel("founded_year")
    return quality.find_suspect_founding_years(panel, latest_possible)


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List amended organization-years and the values that the latest filing changed."""
    return quality.compare_amendments(Inputs(spark, data_dir).table("filings"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric field per tax year to detect data entry errors and schema drift."""
    columns = (*AMOUNT_COLUMNS, *PERCENTAGE_COLUMNS)
    return quality.profile_numeric_columns(
        Inputs(spark, data_dir).panel(*columns), columns
    )


def organization_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organization counts per year and overall, without building the panel."""
    return quality.estimate_distinct_eins(Inputs(spark, data_dir).table("filings"))
