"""Panel storage that upserts new filings without rewriting or shuffling existing data."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, expr, lit, max_by, xxhash64

from almoner import storage
from almoner.catalog import VALUE_TYPES, VALUE_COLUMNS
from almoner.operators.panel import (
    KEY,
    NULLABLE,
    merge_versioned,
    version_filings,
    version_column_types,
)
from almoner.sources.bucketed import BucketedIncrements

MERGES_PER_SNAPSHOT = 50


class PanelStore:
    """An append-only, merge-on-read panel table bucketed by EIN.

    Each write contains only the organization-years in its batch and never modifies committed
    files, so it is atomic for readers. Rows track the source filing of each value, so batches may
    arrive out of order or more than once. Stored data is never shuffled, either by merges or by
    operations across one organization's years.

    Write n is stored as increment 2n. Increment 2n + 1, if present, is a snapshot through write n.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = VALUE_COLUMNS,
        nullable: Collection[str] = NULLABLE,
    ) -> None:
        self._path = path
        self._values = [name for name in columns if name not in KEY]
        self._nullable = [name for name in self._values if name in nullable]
        schema = {name: VALUE_TYPES[name] for name in (*KEY, *self._values)}
        schema |= version_column_types(self._nullable) | {
            "was_stored": "boolean",
            "write_no": "bigint",
        }
        self._rows = BucketedIncrements(spark, f"{path}/rows", schema, KEY)

    def catch_up(self, filings: DataFrame) -> list[int]:
        """Merge index years that are new or whose entry IDs have changed, and return those years."""
        spark = filings.sparkSession
        entries = filings.select("index_year", "entry_id").distinct()
        checksums = entries.groupBy("index_year").agg(
            F.hex(bit_xor(xxhash64("entry_id")))
        )
        markers = {
            year: f"{self._path}/years/{year}_{checksum}"
            for year, checksum in checksums.collect()
        }
        pending_years = sorted(
            year
            for year, marker in markers.items()
            if not storage.exists(spark, marker)
        )
        if pending_years:
            self.merge(filings.where(col("index_year").isin(pending_years)))
        for year in pending_years:
            storage.touch(spark, markers[year])
        return pending_years

    def merge(self, filings: DataFrame) -> int:
        """Upsert a batch of filings as the next write and return its write number.

        ``was_stored`` flags rows whose key already existed. Only the stored key columns are read.
        """
        latest_increment = self._rows.newest()
        updates = self.rows_from(filings)
        write_no = 0 if latest_increment is None else latest_increment // 2 + 1
        if write_no:
            stored_by_ein = self._rows.read(self._current()).groupBy("ein")
            existing_keys = stored_by_ein.agg(
                collect_set("tax_year").alias("years")
            ).hint("merge")
            updates = self._rows.table.align(updates).join(existing_keys, "ein", "left")
        was_stored = (
            "coalesce(array_contains(years, tax_year), false)" if write_no else "false"
        )
        self.put(updates.withColumn("was_stored", expr(was_stored)), write_no)
        return write_no

    def rows_from(self, filings: DataFrame) -> DataFrame:
        """Aggregate filings to one row per key, so that no organization can skew a bucket."""
        null_was_stored = lit(None).cast("boolean").alias("was_stored")
        versioned = version_filings(filings, self._values, self._nullable)
        return merge_versioned(versioned, self._values, self._nullable, null_was_stored)

    def put(self, updates: DataFrame, write_no: int) -> None:
        """Commit the output of ``rows_from`` as ``write_no``. No-op if already committed."""
        self._rows.commit(
            2 * write_no, updates.withColumn("write_no", lit(write_no).cast("bigint"))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current panel, or its state just before write number ``before``.

        The ``write_no`` column identifies the last write that included each row.
        """
        increments = self._current(before)
        stored = self._rows.read(increments)
        if len(increments) < 2:
            return stored
        latest_metadata = [
            max_by(name, "write_no").alias(name) for name in ("was_stored", "write_no")
        ]
        return merge_versioned(stored, self._values, self._nullable, *latest_metadata)

    def written_by(self, write_no: int) -> DataFrame:
        """Return the rows committed by the given write."""
        return self._rows.read([2 * write_no])

    def replaced_by(self, write_no: int) -> DataFrame:
        """Return the previous version of the panel rows matched by the given write."""
        written_keys = self.written_by(write_no).selectExpr(
            "ein AS its_ein", "array(tax_year) AS years"
        )
        # An equi-join on any column besides the bucket key would make Spark shuffle both sides.
        join_condition = expr("ein = its_ein AND array_contains(years, tax_year)")
        return self.read(before=write_no).join(
            written_keys.hint("merge"), join_condition, "left_semi"
        )

    def compact(self, min_changes: int = 1) -> None:
        """Write a snapshot to keep reads cheap once ``min_changes`` writes follow the last one.

        Superseded increments are retained because a reader may still be using them.
        """
        increments = self._current()
        if len(increments) > max(min_changes, 1):
            self._rows.commit(increments[-1] + 1, self.read())

    def _current(self, before: int | None = None) -> list[int]:
        """Return the increment numbers from the latest snapshot onward."""
        increments = self._rows.numbers(None if before is None else 2 * before)
        latest_snapshot = max(
            (number for number in increments if number % 2), default=0
        )
        return [number for number in increments if number >= latest_snapshot]
