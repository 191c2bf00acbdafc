"""Tests for the physical plan properties that let jobs scale to a large cluster."""

import re
from functools import partial
from types import SimpleNamespace

import pytest

from almoner import storage
from almoner.operators import joins, quality
from almoner.operators.evaluation import least_certain
from almoner.operators.extraction import extract_values
from almoner.plans import audits, datasets, evaluation, exchange, exploration, text
from almoner.plans.inputs import Inputs
from tests.support import get_query_plan, settings, collect_sorted_tuples


def get_scanned_columns(spark, job, data_dir) -> set[str]:
    with settings(spark, maxMetadataStringLength="10000"):
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>", get_query_plan(job(spark, data_dir))
        )
    return {column.split(":")[0] for schema in schemas for column in schema.split(",")}


def test_histogram_prunes_unused_columns(spark, small_dir):
    scanned_columns = get_scanned_columns(
        spark, exploration.board_size_histogram, small_dir
    )
    assert scanned_columns == {"ein", "tax_year", "index_year", "entry_id", "n_board"}


def test_filings_are_partially_aggregated_before_single_shuffle(spark, small_dir):
    for job in (exploration.org_categories, datasets.random_year, text.encode_missions):
        _, before_shuffle = get_query_plan(job(spark, small_dir)).split("Exchange")
        assert re.search(r"partial_(max|min)_by", before_shuffle)


def test_top_k_limit_is_pushed_below_shuffle(spark, small_dir):
    scores_df = Inputs(spark, small_dir).table("class_scores")
    uncertain_df = least_certain(scores_df, ["model_name"], "score_id")
    assert "WindowGroupLimit" in get_query_plan(uncertain_df).split("Exchange")[1]


@pytest.mark.parametrize(
    ("job", "step", "times"),
    [
        (audits.document_gaps, "MapInArrow", 0),
        (exchange.union_filings, "regexp_extract_all(body", 0),
        (exchange.union_filings, "regexp_extract_all(concat(record", 1),
        (text.encode_missions, "from_json(", 0),
    ],
)
def test_expensive_operations_are_not_recomputed(spark, small_dir, job, step, times):
    assert get_query_plan(job(spark, small_dir)).count(step) == times


@pytest.mark.parametrize(
    ("n_keys", "n_others"), [(0, 0), (5_000, 1_000), (90_000, 10_000)]
)
def test_fixed_size_bloom_filter_handles_any_key_count(spark, n_keys, n_others):
    keys_df = spark.range(n_keys).selectExpr("int(id) AS id")
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        filtered_df = joins.possibly_among(
            spark.range(100_000), keys_df, "id", n_words=1_050
        )
        probe_side_plan, _ = get_query_plan(filtered_df).split("BroadcastExchange")
        ids = filtered_df.toArrow()["id"].to_pylist()
    assert "Exchange" not in probe_side_plan
    assert sorted(ids)[:n_keys] == list(range(n_keys))
    assert len(ids) <= n_keys + n_others


@pytest.mark.parametrize(
    ("module", "job"),
    [(quality, audits.amendment_changes), (evaluation, evaluation.worst_predictions)],
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, small_dir, monkeypatch, module, job
):
    expected = sorted(map(repr, job(spark, small_dir).collect()))
    monkeypatch.setattr(
        module, "possibly_among", partial(joins.possibly_among, n_words=1)
    )
    assert sorted(map(repr, job(spark, small_dir).collect())) == expected != []


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert storage.get_shared_dir(configured_session) == "hdfs:///work"
