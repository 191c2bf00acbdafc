"""Jobs that import and export filings as CSV and compact small files."""

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import VALUE_TYPES, VALUE_COLUMNS
from almoner.errors import CountMismatchError
from almoner.operators.panel import LOAD_ORDER, pack_components
from almoner.plans.inputs import Inputs
from almoner.reporting import report
from almoner.sources import csv_files
from almoner.sources.tables import SCHEMAS, repartition_if_needed
from almoner.sources.yearly import YearlyTable, count_by_year
from almoner.storage import (
    is_same_path,
    materialize,
    resolve_output_dir,
    scratch_space,
    table_path,
)

ROWS_PER_FILE = 1_000_000

_RECORD_KEY = {"index_year": "int", "row_no": "bigint", "batch_id": "bigint"}
_BUNDLE_COLUMNS = _RECORD_KEY | {"is_valid": "boolean"} | VALUE_TYPES
_INVALID_COLUMNS = _RECORD_KEY | {"record": "string"}


def bundle_batches(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact each index year's small CSV batches into a few typed files in record order.

    The raw text of invalid records is written to the ``invalid_records`` table. The staged copy
    of the parsed batches is deleted only after every bundle's row count matches the record count
    of its batches. The source batches are never modified.
    """
    folder = resolve_output_dir(spark, output, "bundle_batches")
    return pack_components(
        write_bundles(Inputs(spark, data_dir), folder), has_values="is_valid"
    )


def write_bundles(inputs: Inputs, folder: str) -> DataFrame:
    """Write the ``bundles`` and ``invalid_records`` tables, then verify and return ``bundles``."""
    bundles_table = YearlyTable(
        inputs.spark, table_path(folder, "bundles"), _BUNDLE_COLUMNS
    )
    invalid_table = YearlyTable(
        inputs.spark, table_path(folder, "invalid_records"), _INVALID_COLUMNS
    )
    with scratch_space() as stage:
        batches = stage(_load_split_batches(inputs))
        counts_by_year = dict(batches.groupBy("index_year").sum("n").collect())
        records = stage(csv_files.read_batches(batches))
        sorted_records = _in_order(
            records.drop("record"), counts_by_year, "index_year", "row_no"
        )
        bundles_table.replace(sorted_records, covering=counts_by_year)
        invalid_table.replace(records.where("NOT is_valid"), covering=counts_by_year)
        _verify_row_counts(bundles_table.read(counts_by_year), counts_by_year)
    return bundles_table.read()


def union_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored filings and valid CSV batch records by column name, without cleaning."""
    inputs = Inputs(spark, data_dir)
    records = csv_files.read_batches(materialize(_load_split_batches(inputs)))
    return pack_components(union_with_batch_records(inputs.table("filings"), records))


def union_with_batch_records(filings: DataFrame, records: DataFrame) -> DataFrame:
    """Union filings and valid batch records, adding ``source`` and a per-source ``load_pos``."""
    stored_df = filings.selectExpr(
        "'stored' AS source", "index_year", "entry_id AS load_pos", *VALUE_COLUMNS
    )
    batch_df = records.where("is_valid").selectExpr(
        "'batch' AS source", "index_year", "row_no AS load_pos", *VALUE_COLUMNS
    )
    return stored_df.unionByName(batch_df)


def filings_csv_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the stored filings as CSV per index year, then read the export back and return it."""
    folder = f"{resolve_output_dir(spark, output, 'filings_csv_export')}/filings.csv"
    csv_files.export_filings(Inputs(spark, data_dir).table("filings"), folder)
    return pack_components(csv_files.read_export(spark, folder))


def filings_compact(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the stored filings into a few large files per index year, in load order.

    Resumed and streaming ingests leave many small files, which slow down later scans.
    """
    folder = resolve_output_dir(spark, output, "filings_compact")
    if is_same_path(spark, folder, data_dir):
        raise ValueError(
            "compaction makes a copy; choose an output other than the data folder"
        )
    compacted_table = YearlyTable(
        spark, table_path(folder, "filings"), SCHEMAS["filings"]
    )
    filings = Inputs(spark, data_dir).table("filings")
    counts_by_year = count_by_year(filings)
    # Use the file row index as a tiebreaker so duplicates of one entry can span partitions.
    indexed_filings = filings.selectExpr("*", "_metadata.row_index AS row_index")
    compacted_table.replace(
        _in_order(indexed_filings, counts_by_year, *LOAD_ORDER, "row_index")
    )
    _verify_row_counts(compacted_table.read(counts_by_year), counts_by_year)
    return pack_components(compacted_table.read())


def _load_split_batches(inputs: Inputs) -> DataFrame:
    return csv_files.split_batches(
        repartition_if_needed(inputs.table("csv_batches"), "batch_id")
    )


def _in_order(df: DataFrame, counts_by_year: dict[int, int], *order: str) -> DataFrame:
    """Range-partition and sort by ``order``, targeting ``ROWS_PER_FILE`` rows per partition."""
    n_files = sum(counts_by_year.values()) // ROWS_PER_FILE + 1
    return df.repartitionByRange(n_files, *order).sortWithinPartitions(*order)


def _verify_row_counts(df: DataFrame, expected: dict[int, int]) -> None:
    actual = count_by_year(df)
    if actual != {year: n for year, n in expected.items() if n}:
        raise CountMismatchError(
            f"expected {expected} rows per year, but stored {actual}"
        )
    report("confirmed rows", per_year=actual)
