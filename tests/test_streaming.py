"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from almoner import storage
from almoner.operators.panel import clean_filings
from almoner.plans.classification import load_or_train_classifier
from almoner.plans.inputs import Inputs
from almoner.session import default_settings, run_concurrently
from almoner.streaming import panel, scoring
from tests.support import (
    assert_same_rows,
    make_filing,
    load,
    run_reference_sql,
    stop_at,
    collect_sorted_tuples,
)


def expect_stream_stopped():
    return pytest.raises(StreamingQueryException, match="Stopped")


def shuffle_and_split_rows(data_dir, table_name, n_batches):
    rows = load(data_dir, table_name).to_pylist()
    random.Random(7).shuffle(rows)
    return [rows[i::n_batches] for i in range(n_batches)]


@pytest.mark.parametrize(
    ("job", "stopped_commit", "after"),
    [
        (panel.panel_stream, 1, True),
        (panel.panel_stream, 4, False),
        (panel.board_histogram_stream, 2, False),
        (panel.board_histogram_stream, 3, True),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, data, output, monkeypatch, job, stopped_commit, after
):
    monkeypatch.setattr(panel, "MERGES_PER_SNAPSHOT", 2)
    data.add("filing_index", load(odd_dir, "filing_index").to_pylist())
    *initial_batches, final_batch = shuffle_and_split_rows(odd_dir, "filings", 4)
    for batch in initial_batches:
        data.add("filings", batch)
    with stop_at(
        storage, "touch", stopped_commit, after=after
    ), expect_stream_stopped():
        job(spark, data.path, output=output, files_per_batch=1)

    data.add("filings", final_batch + initial_batches[0])
    expected = run_reference_sql(odd_dir, job.__name__)
    for _ in range(2):
        assert_same_rows(
            job(spark, data.path, output=output, files_per_batch=1), expected
        )


def test_stream_leaves_session_config_unchanged(spark, data):
    original_conf = spark.conf.getAll
    panel.panel_stream(spark, data.path)
    assert spark.conf.getAll == original_conf


def test_polling_stream_processes_new_files_until_stopped(spark, data, output):
    data.add("filings", [make_filing(1, n_board=5)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            panel.panel_stream, spark, data.path, output=output, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data.add("filings", [make_filing(2, n_board=9)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_tuples(future.result(), "n_board") == [(9,)]


def test_default_settings_persist_until_last_context_exits(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    first_context, second_context = (
        default_settings(spark, {conf_key: "1k"}) for _ in range(2)
    )
    with first_context:
        second_context.__enter__()
    assert spark.conf.get(conf_key, None) == "1k"
    run_concurrently(spark, lambda: second_context.__exit__(None, None, None))
    assert spark.conf.get(conf_key, None) is None


def test_streaming_scores_match_saved_model(spark, odd_dir, data, output):
    *initial_batches, final_batch = shuffle_and_split_rows(odd_dir, "filings", 3)
    for batch in initial_batches:
        data.add("filings", batch)
    model = load_or_train_classifier(Inputs(spark, data.path), "is_school", output)
    with stop_at(storage, "touch", call=2, after=True), expect_stream_stopped():
        scoring.score_stream(spark, data.path, output=output, files_per_batch=1)

    data.add("filings", final_batch + initial_batches[0])
    scored_df = clean_filings(Inputs(spark, odd_dir).table("filings")).withColumn(
        "pred", model.probability()
    )
    expected_df = scored_df.selectExpr(
        "entry_id", "ein", "tax_year", "is_school AS actual", "pred"
    )
    assert_same_rows(
        scoring.score_stream(spark, data.path, output=output), expected_df.distinct()
    )
