"""Jobs that compact directories of raw files into the tables of a data directory.

Listing and opening millions of small files costs more than parsing them, so it is done only
once. Here ``data_dir`` is the raw file directory and ``output`` is the target data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.sources import folders
from almoner.storage import resolve_output_dir, save_table


def pack_xml_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    names: str | None = None
) -> DataFrame:
    """Compact individual XML returns, including malformed ones, into the ``filing_xml`` table.

    If the directory is too large for one task to list, set ``names`` to the path of a Parquet
    manifest with the ``file_name`` of each return, relative to the directory.
    """
    manifest = None if names is None else spark.read.parquet(names)
    return _write_packed_table(
        folders.read_xml_folder(spark, data_dir, manifest), output, "filing_xml"
    )


def pack_index_folder(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact yearly JSON indexes and their numbered supplements into the ``index_files`` table."""
    return _write_packed_table(
        folders.read_index_folder(spark, data_dir), output, "index_files"
    )


def pack_csv_folder(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact CSV files named YYYY/N.csv into the ``csv_batches`` table."""
    return _write_packed_table(
        folders.read_csv_folder(spark, data_dir), output, "csv_batches"
    )


def _write_packed_table(
    files_df: DataFrame, output: str | None, table_name: str
) -> DataFrame:
    output_dir = resolve_output_dir(files_df.sparkSession, output, "packed")
    return save_table(files_df.hint("rebalance"), output_dir, table_name)
