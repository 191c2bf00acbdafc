"""Tests for ranking, sampling, dataset splits and oversampling."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from almoner.operators import ranking, sampling
from almoner.plans import datasets, exploration, language
from tests.support import records, run_reference_sql, collect_sorted_tuples


def make_organizations_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("string(id) AS ein", "id")


def test_running_totals_match_sequential_cumulative_sum(spark):
    rng = random.Random(3)
    ids = rng.sample(range(300), 200) + [-(2**63), 2**62, 2**62 + 1, 2**63 - 1]
    rows = [(rng.choice("aaab"), row_id, rng.randrange(4)) for row_id in ids]
    df = spark.createDataFrame(rows, "g string, id bigint, w bigint")
    totals_df = ranking.running_totals(
        df, ["w"], ["id"], ranking.quantile_range(df, "id"), ["g"], look_ahead=True
    )
    expected = []
    for group in "ab":
        _, ids, weights = zip(*sorted(row for row in rows if row[0] == group))
        steps = zip(ids, accumulate(weights, initial=0), [*weights[1:], None])
        expected += [(group, *step, sum(weights)) for step in steps]
    assert (
        collect_sorted_tuples(
            totals_df, "g", "id", "w_before", "following.w", "w_total"
        )
        == expected
    )


def test_quantile_ranges_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(20_000).select(F.pow(0.999, "id").alias("value"))
    range_counts = (
        skewed_df.groupBy(ranking.quantile_range(skewed_df, "value")).count().collect()
    )
    assert len(range_counts) >= 16
    assert max(row["count"] for row in range_counts) < 1.5 * 20_000 / len(range_counts)


@pytest.mark.parametrize(
    ("n", "sizes"), [(1, (1, 0, 0)), (11, (3, 1, 7)), (50, (10, 4, 36))]
)
def test_splits_have_exact_sizes(spark, n, sizes):
    split_df = sampling.assign_splits(make_organizations_df(spark, n), Fraction(1, 10))
    counts = Counter(row.split for row in split_df.collect())
    assert (counts["test"], counts["validation"], counts["train"]) == sizes


def test_samples_are_exact_size_uniform_and_independent_of_partitioning(spark):
    orgs_df = make_organizations_df(spark, 5_000)
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            sampling.sample_exact_sizes(df, [5, 1_000, 9_000], ["ein"], seed)
        )
        for df, seed in ((orgs_df, "a"), (orgs_df.repartition(3), "a"), (orgs_df, "b"))
    )
    assert baseline == repartitioned != reseeded
    assert Counter(size for size, *_ in set(baseline)) == {
        5: 5,
        1_000: 1_000,
        9_000: 5_000,
    }
    mean_id = sum(row_id for size, _, row_id in baseline if size == 1_000) / 1_000
    assert mean_id == pytest.approx(2_500, rel=0.08)


def test_mission_samples_use_randomly_selected_year(spark, odd_dir):
    missions = {
        row["ein"]: row["mission"] for row in run_reference_sql(odd_dir, "random_year")
    }
    rows = set(collect_sorted_tuples(datasets.mission_sample(spark, odd_dir)))
    assert Counter(size for size, *_ in rows) == {5: 5, 10: 10, 30_000: len(missions)}
    assert all(missions[ein] == mission for _, ein, mission in rows)


@pytest.mark.parametrize(
    ("job", "share"),
    [(exploration.pay_revenue_sample, 0.1), (exploration.assets_expense_sample, 0.01)],
)
def test_scatter_samples_match_panel_rows_and_sampling_fraction(
    spark, small_dir, job, share
):
    panel = defaultdict(dict)
    for row in run_reference_sql(small_dir, "panel") + run_reference_sql(
        small_dir, "org_categories"
    ):
        panel[row["ein"], row["tax_year"]] |= row
    sample = records(job(spark, small_dir))
    assert abs(len(sample) - share * len(panel)) <= 4 * math.sqrt(share * len(panel))
    for row in sample:
        source_row = panel.pop((row["ein"], row["tax_year"]))
        assert row == pytest.approx({name: source_row[name] for name in row})


@pytest.mark.parametrize(
    ("n_positive", "per_class"), [(2, 28), (29, 29), (15, 15), (0, None)]
)
def test_oversampling_balances_only_train_split(
    spark, monkeypatch, n_positive, per_class
):
    monkeypatch.setattr(sampling, "_COPIES_PER_BLOCK", 4)
    examples_df = make_organizations_df(spark, 40).selectExpr(
        "ein",
        "IF(id < 30, 'train', 'test') AS split",
        f"int(id < {n_positive} OR id = 39) AS y",
    )
    rows = collect_sorted_tuples(sampling.oversample(examples_df, "y"))
    assert rows == collect_sorted_tuples(
        sampling.oversample(examples_df.repartition(3), "y")
    )
    train_counts = Counter(label for _, split, label, _ in rows if split == "train")
    assert train_counts == ({0: per_class, 1: per_class} if per_class else {0: 30})
    assert sum(split == "test" for _, split, *_ in rows) == 10
    copies_by_ein = defaultdict(list)
    for ein, *_, copy_no in rows:
        copies_by_ein[ein].append(copy_no)
    assert len(copies_by_ein) == 40
    assert all(
        copy_nos == list(range(len(copy_nos))) for copy_nos in copies_by_ein.values()
    )


def test_oversampled_rows_are_randomly_ordered(spark, small_dir):
    rows = datasets.oversample_training(spark, small_dir).collect()
    labels = [row.is_school for row in rows if row.split == "train"]
    assert sum(labels) * 2 == len(labels)
    assert 30 <= sum(labels[:100]) <= 70
    splits = {
        row["ein"]: row["split"]
        for row in run_reference_sql(small_dir, "train_test_split")
    }
    assert {row.ein: row.split for row in rows} == splits


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_batches_are_full_and_targets_are_shifted_inputs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sampled_years = {
        row["ein"]: row["tax_year"]
        for row in run_reference_sql(data_dir, "random_year")
    }
    encoded = run_reference_sql(data_dir, "encode_missions")
    ids_by_ein = {
        row["ein"]: row["ids"]
        for row in encoded
        if row["tax_year"] == sampled_years[row["ein"]]
    }
    rows = language.training_batches(spark, data_dir).collect()
    positions = sorted(row.batch_id * 64 + row.slot for row in rows)
    assert positions == list(range(len(ids_by_ein) // 64 * 64))
    for row in rows:
        sequence = ids_by_ein.pop(row.ein)
        assert (row.input_ids, row.target_ids) == (sequence[:-1], sequence[1:])
