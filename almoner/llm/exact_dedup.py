"""Exact deduplication with separate handling of heavy hitters to avoid skew.

Misra-Gries sketches find candidate frequent digests, and an exact count verifies them. The row to
keep for each is broadcast, so its duplicates are resolved map-side. The remaining rows are
shuffled by digest, and none of their groups exceeds ``2 / counters`` of the table.

Texts must be identical to match, and the row with the largest ``doc_id`` is kept. A row with a
null id is kept only if none of its duplicates has an id. Exactly one of any identical rows is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
)

from almoner.llm.documents import doc_id, text, pack_row
from almoner.storage import materialize, working_copy

NUM_COUNTERS = 4096

_SKETCH_SCHEMA = pa.schema([("text_sha256", pa.string()), ("n", pa.int64())])


def find_exact_duplicates(
    documents: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row."""
    # Once materialized, these ids distinguish identical rows consistently across task retries.
    row_id = monotonically_increasing_id().alias("tiebreak")
    digests = materialize(documents.select(doc_id(), _text_digest(), row_id))
    marked = _mark(digests, find_heavy_hitters(digests, counters))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(documents: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping all columns. Duplicates of heavy hitters are never shuffled."""
    rows = documents.select(doc_id(), _text_digest(), *pack_row(documents))
    with working_copy(rows.drop("row")) as digests:
        heavy_hitters = find_heavy_hitters(digests, counters)
    return _mark(rows, heavy_hitters).where("kept").select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and the row to keep for up to ``counters`` frequent digests.

    ``keep_id`` and ``keep_tiebreak`` identify the row with the largest (``doc_id``, ``tiebreak``).
    The merged sketches undercount any digest by at most ``1 / counters`` of all rows, so a digest
    with twice that frequency is guaranteed to rank in the top ``counters``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = _SKETCH_SCHEMA.empty_table()
        for batch in batches:
            sketch = _update_sketch(sketch, batch["text_sha256"], counters)
        yield from sketch.to_batches()

    sketches = digests.select("text_sha256").mapInArrow(
        sketch_partition, "text_sha256 string, n long"
    )
    estimates = sketches.groupBy("text_sha256").agg(F.sum("n").alias("n"))
    candidates = estimates.orderBy(desc("n"), "text_sha256").limit(counters)
    keep_key = expr("struct(doc_id AS keep_id, tiebreak AS keep_tiebreak)")
    verified = (
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(keep_key).alias("winner"), count("*").alias("group_size"))
        .select("text_sha256", "group_size", "winner.*")
    )
    return materialize(verified.where("group_size > 1"))


def _text_digest() -> Column:
    return sha2(text(), 256).alias("text_sha256")


def _update_sketch(sketch: pa.Table, digests: pa.Array, counters: int) -> pa.Table:
    """Add a batch to a Misra-Gries sketch, then decrement until at most ``counters`` entries remain."""
    batch_counts = pa.table(
        [digests, np.ones(len(digests), np.int64)], schema=_SKETCH_SCHEMA
    )
    combined = pa.concat_tables([sketch, batch_counts])
    totals = combined.group_by("text_sha256", use_threads=False).aggregate(
        [("n", "sum")]
    )
    counts = totals["n_sum"].to_numpy()
    if len(counts) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return pa.table([totals["text_sha256"], counts], schema=_SKETCH_SCHEMA).filter(
        pc.field("n") > 0
    )


def _mark(rows: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    joined = rows.join(broadcast(heavy_hitters), "text_sha256", "left")
    is_kept = expr("doc_id <=> keep_id AND tiebreak <=> keep_tiebreak")
    is_heavy_duplicate = col("group_size").isNotNull() & ~is_kept
    heavy_duplicates = joined.where(is_heavy_duplicate).withColumn("kept", lit(False))

    rank_window = Window.partitionBy("text_sha256").orderBy(
        desc("doc_id"), desc("tiebreak")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = joined.where(~is_heavy_duplicate).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return shuffled.unionByName(heavy_duplicates)
