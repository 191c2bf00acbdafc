"""Tests for histogram bin edges, feature scaling and error bounds of approximate statistics."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from almoner.functions.scaling import clipped_ratio, signed_log
from almoner.operators import evaluation, quality, statistics, word_use
from almoner.operators.histograms import count_bins
from almoner.operators.labels import with_percentages
from almoner.plans import audits, datasets, exploration, features, text
from tests.support import make_filing, records, run_reference_sql, collect_sorted_tuples


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_logarithmic_bins_are_exact_for_every_salary(spark):
    salaries_df = spark.range(-1, 1_000_000).withColumnRenamed("id", "highest_comp")
    expected = Counter((pay**5).bit_length() - 51 for pay in range(1, 1_000_000))
    histogram_df = count_bins(salaries_df, [statistics.log_top_salary_histogram()])
    assert collect_sorted_tuples(histogram_df, "bin", "n") == [
        (index, expected[index]) for index in range(49)
    ]


def test_ratios_are_clipped_and_never_null(spark):
    cases = [
        (1, 4, 0.25),
        (9, 4, 1.0),
        (-9, 4, -1.0),
        (5, 0, 1.0),
        (-5, 0, -1.0),
        (0, 0, 0.0),
    ]
    cases += [(None, 4, 0.0), (4, None, 0.0)]
    df = spark.createDataFrame(cases, "part bigint, whole bigint, wanted double")
    assert df.where(~clipped_ratio("part", "whole").eqNullSafe(col("wanted"))).isEmpty()


def test_signed_log_handles_min_bigint(spark):
    df = spark.createDataFrame([(0,), (99,), (-(2**63),)], "x bigint").select(
        signed_log("x")
    )
    assert [value for (value,) in collect_sorted_tuples(df)] == pytest.approx(
        [-63 * math.log(2), 0, 4.60517]
    )


def test_tied_founding_years_are_averaged_and_ratios_use_unscaled_amounts(
    spark, data, output
):
    years_by_ein = {
        "1": (1990, 1990, 1995, 1995, 0),
        "2": (0, 2999),
        "3": (1600,),
        "4": (2030,),
    }
    amounts = {"program_revenue": 1, "total_revenue": 4}
    data.add(
        "filings",
        [
            make_filing(int(ein) * 10 + n, ein, 2010 + n, founded_year=year, **amounts)
            for ein, founding_years in years_by_ein.items()
            for n, year in enumerate(founding_years)
        ],
    )
    features.scaled_features(spark, data.path, output=output)
    scaled_df = features.scaled_features(spark, data.path, output=output, ratios=True)
    assert scaled_df.count() == 9
    assert set(
        collect_sorted_tuples(scaled_df, "ein", "founded_year", "program_revenue_ratio")
    ) == {
        ("1", -0.075, 0.25),
        ("2", 0.0, 0.25),
        ("3", -4.0, 0.25),
        ("4", 0.3, 0.25),
    }


def test_percentages_round_half_to_even(spark):
    counts_df = spark.createDataFrame(
        [(799, 1), (19_997, 3)], "n_negative bigint, n_positive bigint"
    )
    assert collect_sorted_tuples(
        with_percentages(counts_df), "pct_negative", "pct_positive"
    ) == [
        (99.88, 0.12),
        (99.98, 0.02),
    ]


def test_constant_column_across_partitions_has_null_r2_trend_and_correlation(spark):
    df = spark.range(1_000, numPartitions=23).selectExpr(
        "'a' AS model", "0.1D AS actual", "double(id + 1) AS pred", "7 AS pay"
    )
    assert evaluation.regression_errors(df, ["model"]).first().r2 is None
    assert collect_sorted_tuples(
        statistics.fit_log_log_trends(df, "pay", ["pred"])
    ) == [("pred", 1_000, None, None, None)]
    assert (
        statistics.correlate(df, {"x": "actual"}, {"y": "pred"}).first().correlation
        is None
    )


def test_standardized_features_match_numpy(spark, data_dir):
    result = records(datasets.standardized_features(spark, data_dir).orderBy("ein"))
    source = sorted(
        run_reference_sql(data_dir, "regression_dataset"), key=lambda row: row["ein"]
    )
    feature_cols = list(result[0])[2:]
    z_scores, values = (
        np.array([np.hstack([row[name] for name in feature_cols]) for row in rows])
        for rows in (result, source)
    )
    fit_values = values[[row["split"] != "test" for row in source]]
    stddevs = np.where(np.ptp(fit_values, axis=0) > 0, fit_values.std(axis=0), np.inf)
    assert z_scores.shape[1] == 73
    np.testing.assert_allclose(
        z_scores, (values - fit_values.mean(axis=0)) / stddevs, atol=1e-9
    )


def test_dropped_rows_are_reported(spark, data, reported):
    employee_counts = {"1": 6, "2": 7, "3": 1095, "4": 1096, "5": 50}
    data.add(
        "filings",
        [
            make_filing(n, ein, n_employees=n, mission="x" * (36 + int(ein)))
            for ein, n in employee_counts.items()
        ],
    )
    assert collect_sorted_tuples(
        datasets.regression_dataset(spark, data.path), "ein"
    ) == [("2",), ("3",), ("5",)]
    assert collect_sorted_tuples(datasets.longest_mission(spark, data.path), "ein") == [
        ("4",),
        ("5",),
    ]
    metrics = reported()
    assert metrics["rows within the employee range"] == [{"n_kept": 3, "n_removed": 2}]
    assert metrics["organizations with an informative mission"] == [
        {"n_kept": 2, "n_dropped": 3}
    ]


def test_approx_pay_percentiles_are_within_rank_error_bound(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql(data_dir, "panel"):
        for cohort in ("all", "school", "hospital"):
            if row["highest_comp"] > 0 and row.get(f"is_{cohort}", 1):
                groups[cohort, row["tax_year"]].append(row["highest_comp"])
    rows = collect_sorted_tuples(exploration.pay_quantiles_approx(spark, data_dir))
    assert len(rows) == 5 * len(groups)
    for cohort, year, pct, n, pay in rows:
        values = groups[cohort, year]
        assert n == len(values)
        assert pay in values
        assert sum(value < pay for value in values) <= (pct + 0.5) / 100 * n + 1
        assert sum(value <= pay for value in values) >= (pct - 0.5) / 100 * n - 1


def test_approx_organization_counts_are_exact_at_low_cardinality(spark, data_dir):
    groups = defaultdict(list)
    for row in run_reference_sql(data_dir, "real_filings"):
        for view in ("index_year", "tax_year", "all"):
            groups[view, row.get(view, 0)].append(row["ein"])
    expected = [
        (*key, len(eins), len(set(eins))) for key, eins in sorted(groups.items())
    ]
    assert (
        collect_sorted_tuples(audits.organization_counts_approx(spark, data_dir))
        == expected
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(spark):
    filings_df = spark.range(1, 300_001).selectExpr(
        "string(id) AS ein", "int(id % 2) AS index_year", "int(id % 3) AS tax_year"
    )
    counts, counts_with_duplicates = (
        collect_sorted_tuples(quality.estimate_distinct_eins(df).drop("n_filings"))
        for df in (filings_df, filings_df.union(filings_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert [n for *_, n in counts] == pytest.approx(
        [3e5, 15e4, 15e4, 1e5, 1e5, 1e5], rel=0.03
    )


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    frequent_words = {word for word, n in exact_counts.items() if n >= total / 1000}
    assert frequent_words <= {token for token, *_ in rows}
    for token, estimate, n_total in rows:
        assert n_total == total
        assert exact_counts[token] >= total / 2000
        assert abs(estimate - exact_counts[token]) <= total / 5000


def test_frequent_words_in_panel_are_within_error_bounds(spark, data_dir):
    missions = run_reference_sql(data_dir, "mission_tokens")
    counts = Counter(word for row in missions for word in row["tokens"])
    assert_frequency_estimates(
        collect_sorted_tuples(text.frequent_words_approx(spark, data_dir)), counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    texts_df = spark.range(400_000).selectExpr(
        "concat('rare', id, ' w', floor(sqrt(id % 100000))) AS mission"
    )
    counts = Counter(f"w{math.isqrt(i % 100_000)}" for i in range(400_000))
    counts.update(f"rare{i}" for i in range(400_000))
    assert_frequency_estimates(
        collect_sorted_tuples(word_use.frequent_words(texts_df, 0.001, 0.0002)), counts
    )
