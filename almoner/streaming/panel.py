"""Incrementally update the panel and board-size histogram as filings and amendments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.catalog import VALUE_COLUMNS
from almoner.operators.histograms import count_bins
from almoner.operators.panel import pack_components
from almoner.operators.statistics import board_sizes
from almoner.sources.increments import Increments
from almoner.sources.panel_store import MERGES_PER_SNAPSHOT, PanelStore
from almoner.sources.tables import stream_table
from almoner.storage import resolve_output_dir
from almoner.streaming.runner import FILES_PER_BATCH, run_batches


def panel_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each micro-batch of filings into the stored panel.

    Conflicts are resolved by load order, not arrival order. The state store holds the current row
    for each organization-year, so a batch reads and writes only the affected rows.
    """
    output_dir = resolve_output_dir(spark, output, "panel_stream")
    panel = PanelStore(spark, f"{output_dir}/streamed_panel")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.put(batch_df, batch_id)
        panel.compact(MERGES_PER_SNAPSHOT)

    filings = stream_table(spark, data_dir, "filings", files_per_batch)
    run_batches(
        panel.rows_from(filings),
        upsert_batch,
        f"{output_dir}/progress/panel",
        poll_seconds,
    )
    return pack_components(panel.read().selectExpr(*VALUE_COLUMNS))


def board_histogram_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the board-size histogram, adjusting counts when a return is amended.

    The state store holds the latest board size for each organization-year. Each batch upserts the
    affected rows, retracts their previous sizes from the histogram and adds the new ones. Sizes
    are read from a bucketed store of just that value, which is never shuffled.
    """
    output_dir = resolve_output_dir(spark, output, "board_histogram_stream")
    board_store = PanelStore(spark, f"{output_dir}/boards", ["n_board"])
    histogram = Increments(
        spark, f"{output_dir}/board_histogram", {"board_size": "int", "n": "bigint"}
    )

    def count_by_size(df: DataFrame, sign: str = "+") -> DataFrame:
        return count_bins(df, [board_sizes()]).selectExpr(
            "bin AS board_size", f"{sign}n AS n"
        )

    def update_histogram(batch_df: DataFrame, batch_id: int) -> None:
        board_store.put(batch_df, batch_id)
        deltas = count_by_size(board_store.written_by(batch_id)).union(
            count_by_size(board_store.replaced_by(batch_id), "-")
        )
        grouped_by_size = (
            histogram.latest(before=batch_id).union(deltas).groupBy("board_size")
        )
        histogram.commit(batch_id, grouped_by_size.agg(F.sum("n").alias("n")))
        board_store.compact(MERGES_PER_SNAPSHOT)

    filings = stream_table(spark, data_dir, "filings", files_per_batch)
    run_batches(
        board_store.rows_from(filings),
        update_histogram,
        f"{output_dir}/progress/boards",
        poll_seconds,
    )
    return (
        histogram.latest() if histogram.numbers() else count_by_size(board_store.read())
    )
