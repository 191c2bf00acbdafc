"""Test counts, ratios and metrics on small synthetic datasets against hand-computed results."""

import numpy as np
import pytest
from pytest import approx

from almoner.plans import evaluation, exploration, features, text
from tests.support import (
    DataFolder,
    compute_roc_auc,
    make_index_entry,
    make_filing,
    make_index_file,
    load,
    collect_sorted_tuples,
)

# Year over year, 1 + net_assets grows by factors of 2, 4 and 8 while travel accounts for 25%,
# 50% and 75% of total expenses. Revenue is ten times the square of the highest salary.
YEARLY_VALUES = {
    "tax_year": [2011, 2012, 2013, 2014],
    "net_assets": [0, 1, 7, 63],
    "total_expense": [4, 4, 4, 0],
    "travel_expense": [1, 2, 3, -5],
    "legal_expense": [3, 2, 1, 0],
    "it_expense": [9, 9, 9, 9],
    "officer_0": [1_023, 1_024, 65_536, 1_000_000],
    "officer_1": [0, 256, 0, 0],
    "total_revenue": [10 * pay**2 for pay in (1_023, 1_024, 65_536, 1_000_000)],
    "current_endowment": [0, 70, -1, 0],
    "is_school": [1, 1, 0, 0],
    "is_hospital": [0, 1, 0, 0],
    "mission": [
        "Art, ART and art!",
        "",
        "",
        "We bring art to the youth of our town, all year",
    ],
}
FILINGS = [
    make_filing(i, "1", **dict(zip(YEARLY_VALUES, row)))
    for i, row in enumerate(zip(*YEARLY_VALUES.values()))
]
FILINGS += [
    make_filing(9, "2", 2011, mission="and", current_endowment=5, is_lobbying=1)
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("figures"))
    data.add("filings", FILINGS)
    index_entries = [
        make_index_entry("1.xml"),
        make_index_entry("1.xml"),
        make_index_entry("2.xml", form="990EZ"),
        {"EIN": "1"},
    ]
    data.add(
        "index_files",
        [make_index_file(1, 2015, *index_entries), make_index_file(2, 2016)],
    )
    score_rows = [(0.0, 1.0), (2.0, 2.0), (4.0, 1.0), (9.0, None), (9.0, float("inf"))]
    data.add("staff_scores", [(i, "m", "1", *row) for i, row in enumerate(score_rows)])
    score_rows = [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (0, 0.95), (1, None)]
    data.add(
        "class_scores",
        [(i, "m", "is_school", "1", *row) for i, row in enumerate(score_rows)],
    )
    return lambda job, *columns: collect_sorted_tuples(job(spark, data.path), *columns)


def test_log_histogram_bins_include_their_lower_edge(run):
    bins = run(exploration.log_compensation_histogram)
    assert len(bins) == 49 and [row for row in bins if row[-1]] == [
        (0, 10.0, 1),
        (30, 16.0, 1),
    ]


def test_cohorts_overlap_but_categories_do_not(run):
    assert run(exploration.cohort_counts) == [("hospital", 1), ("school", 2)]
    expected_counts = {
        "lobbying": 1,
        "multicategory": 1,
        "school": 1,
        "uncategorized": 2,
    }
    assert dict(run(exploration.category_counts)) == expected_counts


def test_pay_endowment_points_and_pay_size_trend(run):
    assert run(exploration.pay_endowment_points) == [
        ("1", 2012, 1_024, 70),
        ("2", 2011, 0, 5),
    ]
    assert run(exploration.pay_size_trend) == [
        ("current_endowment", 1, None, None, None),
        ("total_revenue", 4, approx(2), approx(1), approx(1)),
    ]


def test_ratios_are_clipped_and_use_numerator_sign_for_zero_denominator(run):
    ratio_columns = [
        f"{field}_ratio"
        for field in ("travel_expense", "legal_expense", "it_expense", "officer_1")
    ]
    assert run(features.financial_ratios, "ein", "tax_year", *ratio_columns) == [
        ("1", 2011, 0.25, 0.75, 1, 0),
        ("1", 2012, 0.5, 0.5, 1, 0.25),
        ("1", 2013, 0.75, 0.25, 1, 0),
        ("1", 2014, -1, 0, 1, 0),
        ("2", 2011, 0, 0, 0, 0),
    ]


def test_spending_linear_in_growth_is_perfectly_correlated(run):
    rows = run(features.spending_growth_correlation)
    correlations = {
        field: corr
        for field, measure, _, corr in rows
        if measure == "net_assets" and corr is not None
    }
    assert correlations == {"travel_expense": approx(1), "legal_expense": approx(-1)}
    assert len(rows) == 76 and {row[2] for row in rows} == {3}


def test_single_mission_is_held_out_and_decodes_to_unknown_tokens(run):
    assert run(text.decode_missions) == [("1", " ".join(["[UNK]"] * 11), 11)]


def test_decoded_missions_are_normalized_and_truncated(spark, data):
    data.add(
        "filings",
        [
            make_filing(i, str(i), mission="Non-profit, KIDS! " * 60)
            for i in range(1, 4)
        ],
    )
    decoded = set(
        collect_sorted_tuples(
            text.decode_missions(spark, data.path), "decoded", "n_unknown"
        )
    )
    assert decoded == {(" ".join(["nonprofit kids"] * 50), 0)}


def test_word_popularity_is_document_frequency_over_truncated_missions(spark, data):
    missions = ["Art, ART and art!", "art", "", "and " * 50 + "art"]
    data.add(
        "filings",
        [
            make_filing(i, str(i), mission=mission)
            for i, mission in enumerate(missions, 1)
        ],
    )
    assert collect_sorted_tuples(text.word_popularity(spark, data.path)) == [
        (2014, "and", 2, 4, 0.5),
        (2014, "art", 2, 4, 0.5),
    ]


def test_regression_metrics(run):
    ((model, n_rows, *metrics),) = run(evaluation.regression_metrics)
    assert (model, n_rows) == ("m", 3) and metrics == approx(
        [10 / 3, 4 / 3, 37.5, 1 - 10 / 8]
    )


def test_roc_auc_counts_ties_as_half(run):
    assert run(evaluation.roc_auc) == [("m", "is_school", 2, 3, approx(3.5 / 6))]


def test_approximate_roc_auc_is_within_error_bound(spark, large_dir):
    scores = load(large_dir, "class_scores").to_pandas()
    groups = scores[scores.pred.between(0, 1)].groupby(["model_name", "category"])
    estimates = evaluation.roc_auc_approx(spark, large_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.model_name, row.category))
        positive_scores, negative_scores = (
            group.pred[group.actual == label].to_numpy() for label in (1, 0)
        )
        assert (row.n_positive, row.n_negative) == (
            len(positive_scores),
            len(negative_scores),
        )
        if len(positive_scores) and len(negative_scores):
            near_tie_fraction = (
                np.abs(positive_scores[:, None] - negative_scores) <= 1 / 199
            ).mean()
            assert abs(row.auc - compute_roc_auc(group)) <= near_tie_fraction / 2 + 1e-9
        else:
            assert row.auc is None
