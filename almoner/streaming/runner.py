"""Helpers for running micro-batch streaming queries."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from almoner.session import default_settings

FILES_PER_BATCH = 1_000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_seconds: int | None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    ``process_batch`` must consume every row, since that is what updates the streaming state. State
    and progress are saved in ``checkpoint_dir``.

    Returns once all available input is processed. If ``poll_seconds`` is set, polls for new files
    at that interval instead, until the query is stopped.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with default_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Each Arrow batch is deduplicated before the shuffle so that hot keys do not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
