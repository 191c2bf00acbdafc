"""Schemas and readers for the tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import VALUE_TYPES, Field
from almoner.functions.literals import quoted
from almoner.storage import is_file, table_path

SCHEMAS = {
    "index_files": {"file_id": "bigint", "file_name": "string", "body": "string"},
    "filing_xml": {"file_name": "string", "body": "string"},
    "filing_index": {
        "entry_id": "bigint",
        "index_year": "int",
        "index_ein": "string",
        "tax_period": "string",
        "url": "string",
    },
    "filings": {"entry_id": "bigint", "index_year": "int"} | VALUE_TYPES,
    "csv_batches": {"batch_id": "bigint", "index_year": "int", "body": "string"},
    "class_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "category": "string",
        "ein": "string",
        "actual": "int",
        "pred": "double",
    },
    "staff_scores": {
        "score_id": "bigint",
        "model_name": "string",
        "ein": "string",
        "actual": "double",
        "pred": "double",
    },
    "start_words": {"request_id": "bigint", "word": "string"},
    "stop_words": {"word": "string"},
    "extra_fields": {
        "field_name": "string",
        "data_type": "string",
        "old_path": "string",
        "new_path": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from a Parquet file or directory."""
    return spark.read.schema(to_ddl(SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, picking up added files regardless of their age."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        path = table_path(data_dir, "{" + table_name + "}")
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .parquet(path)
    )


def fingerprint_table(df: DataFrame) -> str:
    """Return a content hash for change detection that is independent of row order."""
    checksum = "coalesce(sum(CAST(xxhash64(*) AS decimal(38, 0))), 0)"
    return df.selectExpr(f"md5(count(*) || ' ' || {checksum})").first()[0]


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by ``key`` if it has fewer partitions than there are cores.

    Useful when per-row work is expensive, such as parsing documents. Large tables already have
    enough input splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_extra_fields(spark: SparkSession, data_dir: str) -> list[Field]:
    """Collect the user-defined data dictionary fields, which are sent to every task as config."""
    rows = read_table(spark, data_dir, "extra_fields").collect()
    return [
        Field(row.field_name, row.data_type, row.old_path, row.new_path) for row in rows
    ]
