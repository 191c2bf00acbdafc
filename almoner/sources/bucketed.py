"""Parquet tables bucketed by key, so that joins and windows on that key need no shuffle.

Spark only sees bucketing metadata through its catalog. Each reader registers the files as an
external table in its own session catalog, so no persistent metastore is required.

The bucket count is fixed on first write to the session's ``spark.sql.shuffle.partitions``. All
rows for a key land in the same bucket, so pre-aggregate hot keys to avoid skew.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner import storage
from almoner.functions.literals import quoted
from almoner.session import shuffle_partitions
from almoner.sources.increments import Increments
from almoner.sources.tables import to_ddl

# Marker file that records the bucket count. Spark readers ignore names with a leading dot.
_BUCKET_SPEC_FILE = ".buckets"


@dataclass(frozen=True)
class BucketedTable:
    """A table bucketed by the first ``order`` column and sorted by all of them within each file."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    order: Sequence[str]

    @property
    def n_buckets(self) -> int:
        return next(iter(self._recorded()), shuffle_partitions(self.spark))

    def is_written(self) -> bool:
        return bool(self._recorded())

    def write(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Overwrite the table and read it back. Writes one file per bucket by default."""
        self.write_part(df, self.path, rows_per_file)
        return self.read()

    def write_part(
        self, df: DataFrame, output_dir: str, rows_per_file: int = 0
    ) -> None:
        """Write bucketed, sorted rows to the table's root or one of its partition directories."""
        table_name = f"almoner_{uuid.uuid4().hex}"
        n_buckets = self.n_buckets
        writer = self.align(df.selectExpr(*map(quoted, self.columns))).write
        writer = writer.bucketBy(n_buckets, self.order[0]).sortBy(*self.order)
        # The catalog would resolve a relative path against the warehouse directory.
        path = storage.qualify_path(self.spark, output_dir)
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=path,
            maxRecordsPerFile=rows_per_file,
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        storage.touch(self.spark, f"{self.path}/{_BUCKET_SPEC_FILE}={n_buckets}")

    def read(self) -> DataFrame:
        """Read the table, falling back to plain Parquet if it was written without bucketing."""
        if not self.is_written():
            return self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)
        return self.spark.table(self.declare())

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition to match the buckets, so a join with the table needs no further shuffle."""
        return df.repartition(self.n_buckets, self.order[0])

    def declare(self, partitioned_by: Mapping[str, str] | None = None) -> str:
        """Register the files as an external table in the session catalog and return its name."""
        partition_clause = (
            f"PARTITIONED BY ({to_ddl(partitioned_by)})" if partitioned_by else ""
        )
        location = re.sub(
            r"[\\']", r"\\\g<0>", storage.qualify_path(self.spark, self.path)
        )
        definition = f"""({to_ddl(self.columns)}) USING parquet {partition_clause}
            CLUSTERED BY ({self.order[0]}) SORTED BY ({", ".join(self.order)})
            INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
        table_name = f"almoner_{hashlib.sha256(definition.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {definition}")
        self.spark.catalog.refreshTable(table_name)
        return table_name

    def _recorded(self) -> list[int]:
        return storage.list_partition_values(self.spark, self.path, _BUCKET_SPEC_FILE)


@dataclass(frozen=True)
class BucketedIncrements(Increments):
    """Increments that share a bucket spec, so any subset can be read as one bucketed table."""

    order: Sequence[str]

    @property
    def table(self) -> BucketedTable:
        return BucketedTable(self.spark, self.path, self.columns, self.order)

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        if not (numbers := self.numbers() if numbers is None else list(numbers)):
            return super().read([])
        table_name = self.table.declare({"increment": "bigint"})
        partitions = " ".join(f"PARTITION (increment = {number})" for number in numbers)
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        return self.spark.table(table_name).where(col("increment").isin(numbers))

    def _write(self, df: DataFrame, output_dir: str) -> None:
        self.table.write_part(df, output_dir)
