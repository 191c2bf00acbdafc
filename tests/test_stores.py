"""Tests for bucketed stores and observed counts: no shuffle of stored data, and minimal scans."""

import re

import pytest
from pyspark.sql.functions import col

from almoner.operators.features import with_founding_year_mode, with_growth
from almoner.operators.tallies import ObservedCounts
from almoner.plans import datasets, features, panel
from almoner.plans.inputs import Inputs
from almoner.sources.bucketed import BucketedTable
from almoner.sources.panel_store import PanelStore
from almoner.storage import materialize
from tests.support import (
    make_filing,
    get_query_plan,
    settings,
    get_scan_shuffle_flags,
    collect_sorted_tuples,
)

ENTRY_COLUMNS = {"entry_id": "bigint", "file_name": "string"}


@pytest.fixture
def store(spark, odd_dir, output) -> PanelStore:
    panel_store = PanelStore(spark, f"{output}/panel")
    for part in (0, 1):
        panel_store.merge(
            Inputs(spark, odd_dir).table("filings").where(f"pmod(entry_id, 2) = {part}")
        )
    return panel_store


def names(spark, *file_names: object):
    return spark.createDataFrame([(name,) for name in file_names], "file_name string")


def test_upsert_scans_only_key_columns_and_shuffles_only_incoming_rows(
    spark, odd_dir, store, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        store, "put", lambda df, version: plans.append(get_query_plan(df))
    )
    with settings(spark, autoBroadcastJoinThreshold="-1", shuffle_partitions="50"):
        store.merge(Inputs(spark, odd_dir).table("filings"))
        plans.append(get_query_plan(store.replaced_by(1)))
    assert [get_scan_shuffle_flags(plan, "almoner_") for plan in plans] == [
        [False],
        [False, False],
    ]
    assert re.search(r"almoner_.*ReadSchema: struct<ein:string,tax_year:int>", plans[0])


def test_stored_organization_histories_require_no_shuffle(
    spark, odd_dir, output, store
):
    features.scaled_features(spark, odd_dir, output=output)
    for stored_df in (
        store.read(),
        features.load_or_build_scaled_features(Inputs(spark, odd_dir), output),
    ):
        assert "Exchange" not in get_query_plan(
            with_growth(with_founding_year_mode(stored_df))
        )
    assert "Exchange" not in get_query_plan(
        panel.organization_histories(spark, odd_dir, output=output)
    )


def test_table_preserves_bucketing_after_catalog_entry_is_dropped(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/it's here", {"id": "bigint"}, ["id"])
    table.write(spark.range(5))
    table.write(spark.range(100))
    spark.sql(f"DROP TABLE {table.declare()}")
    with settings(spark, shuffle_partitions="3", autoBroadcastJoinThreshold="-1"):
        joined_df = table.read().join(table.align(spark.range(90, 200)), "id")
        assert table.n_buckets == 8 and get_scan_shuffle_flags(
            get_query_plan(joined_df), "almoner_"
        ) == [False]
        assert collect_sorted_tuples(joined_df) == [(n,) for n in range(90, 100)]


def test_observed_counts_report_kept_and_removed_rows(spark):
    counts = ObservedCounts("numbers")
    df = spark.range(10).selectExpr("nullif(id, 9) AS n")
    filtered_df = materialize(counts.where(df, col("n") > 5))
    assert counts.report() == {"n_kept": 3, "n_removed": 7} and filtered_df.count() == 3


def test_counts_are_reported_when_range_filter_removes_all_rows(spark, data, reported):
    data.add("filings", [make_filing(1), make_filing(2, "7")])
    assert datasets.regression_dataset(spark, data.path).isEmpty()
    assert reported()["rows within the employee range"] == [
        {"n_kept": 0, "n_removed": 2}
    ]


@pytest.mark.parametrize(
    ("job", "counts"),
    [
        (panel.load_panel, {"n_before": 4, "n_after": 3, "n_unnamed": 0}),
        (datasets.regression_dataset, {"n_kept": 1, "n_removed": 2}),
        (datasets.longest_mission, {"n_kept": 0, "n_dropped": 2}),
    ],
)
def test_rows_and_counts_are_computed_in_single_scan(
    spark, data, monkeypatch, reported, job, counts
):
    rows = [
        make_filing(1),
        make_filing(2, n_employees=50),
        make_filing(3, tax_year=2011),
        make_filing(4, "7"),
    ]
    data.add("filings", rows)
    n_read = spark.sparkContext.accumulator(0)
    filings_df = Inputs(spark, data.path).table("filings")

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Inputs, "table", lambda *_: filings_df.mapInArrow(count_rows, filings_df.schema)
    )
    job(spark, data.path).collect()
    assert n_read.value == len(rows) and list(reported().values()) == [[counts]]
