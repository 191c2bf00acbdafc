"""Test jobs on small synthetic datasets against hand-computed results."""

import hashlib
from math import log

import pytest
from pytest import approx

from almoner.plans import (
    audits,
    datasets,
    evaluation,
    exploration,
    features,
    language,
    text,
)
from tests.support import (
    DataFolder,
    make_index_entry,
    make_filing,
    make_index_file,
    collect_sorted_tuples,
)

LONG_MISSION = "Youth first: we teach the youth of our town, 365 days"

# A school with is_school set in only one of four years, a hospital with an amended return and a
# missing year, and a filing with a placeholder EIN.
FILINGS = [
    make_filing(
        1,
        "1",
        2011,
        founded_year=1990,
        is_school=1,
        officer_0=20_000,
        mission=LONG_MISSION,
    ),
    make_filing(
        2,
        "1",
        2012,
        founded_year=1990,
        officer_3=24_999,
        n_employees=9,
        mission="youthful",
    ),
    make_filing(
        3,
        "1",
        2013,
        founded_year=1991,
        officer_0=195_000,
        n_employees=-9,
        mission="N/A",
    ),
    make_filing(
        4,
        "1",
        2014,
        founded_year=2050,
        officer_0=195_001,
        n_employees=-9,
        is_new_program=1,
    ),
    make_filing(
        5,
        "2",
        2012,
        is_hospital=1,
        is_lobbying=1,
        officer_0=990_001,
        mission="WOMEN, women!",
    ),
    make_filing(
        6,
        "2",
        2014,
        founded_year=1990,
        n_board=3,
        is_hospital=1,
        organization_name=None,
    ),
    make_filing(
        7, "2", 2014, founded_year=1990, n_board=5, is_hospital=1, index_year=2016
    ),
    make_filing(8, "000", 2014),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data = DataFolder(tmp_path_factory.mktemp("worked"))
    data.add("filings", [*FILINGS, FILINGS[0]])
    tax_periods = {
        1: "201112",
        2: "201206",
        3: "201206",
        4: None,
        8: "bad",
        9: None,
        10: None,
    }
    data.add(
        "filing_index",
        [
            (entry_id, 2015, None, period, f"x/{entry_id}.xml")
            for entry_id, period in tax_periods.items()
        ],
    )
    data.add("filing_xml", [("9.xml", ""), ("1.xml", "")])
    data.add(
        "index_files",
        [
            make_index_file(
                1,
                2016,
                make_index_entry("1.xml"),
                make_index_entry("2.xml"),
                make_index_entry("9.xml", form="990EZ"),
            ),
            make_index_file(2, 2015, make_index_entry("2.xml")),
        ],
    )
    score_rows = [
        ("1", 1, 0.9),
        ("1", 1, 0.5),
        ("2", 0, 0.7),
        ("3", 0, 0.2),
        ("2", 0, None),
    ]
    data.add(
        "class_scores",
        [(i, "m", "is_school", *row) for i, row in enumerate(score_rows)],
    )
    return data.path


def test_document_gaps(spark, folder):
    gaps_df = audits.document_gaps(spark, folder)
    assert collect_sorted_tuples(gaps_df) == [
        ("2.xml", "no_document", 2, 2015),
        ("9.xml", "not_listed", 0, None),
    ]


def test_tax_period_warnings(spark, folder):
    warnings_df = audits.tax_period_warnings(spark, folder)
    warnings = collect_sorted_tuples(warnings_df, "entry_id", "expected_year", "reason")
    assert warnings == [(3, 2011, "year_mismatch"), (4, None, "bad_period")]


def test_pending_filings(spark, folder):
    pending_df = audits.pending_filings(spark, folder)
    assert collect_sorted_tuples(pending_df, "entry_id", "has_document") == [
        (9, True),
        (10, False),
    ]


def test_cleaning_report(spark, folder):
    report_df = audits.cleaning_report(spark, folder)
    assert collect_sorted_tuples(report_df) == [
        (2015, 8, 1, 2, 5, 1, 1),
        (2016, 1, 0, 0, 1, 0, 0),
    ]


def test_founded_year_errors(spark, folder):
    assert collect_sorted_tuples(audits.founded_year_errors(spark, folder)) == [
        ("1", 2013, 1991, 1990.0, "conflict"),
        ("1", 2014, 2050, 1990.0, "future"),
    ]


def test_amendment_changes(spark, folder):
    changes_df = audits.amendment_changes(spark, folder)
    assert collect_sorted_tuples(changes_df) == [
        ("2", 2014, 2, 2015, 2016, ["n_board", "organization_name"])
    ]


def test_numeric_profile(spark, folder):
    profile_df = audits.numeric_profile(spark, folder).where("tax_year = 2014")
    assert profile_df.count() == 54
    employees_df = profile_df.where("field_name = 'n_employees'")
    assert collect_sorted_tuples(employees_df) == [
        (2014, "n_employees", 2, 1, 1, -9.0, 0.0, -4.5)
    ]


def test_median_founding_year_includes_zeros(spark, folder):
    medians_df = exploration.founded_year_median(spark, folder)
    assert collect_sorted_tuples(medians_df) == [("1", 4, 1990.5), ("2", 2, 995)]


def test_founded_year_histogram_rounds_half_years_up(spark, folder):
    assert collect_sorted_tuples(
        exploration.founded_year_histogram(spark, folder).where("n > 0")
    ) == [(1991, 1)]


def test_last_pay_bin_includes_its_upper_edge(spark, folder):
    bins_df = exploration.compensation_histogram(spark, folder).where("n > 0")
    assert collect_sorted_tuples(bins_df) == [(0, 20_000, 2), (34, 190_000, 1)]
    cohort_bins_df = exploration.cohort_pay_histogram(spark, folder).where("n > 0")
    assert collect_sorted_tuples(cohort_bins_df) == [
        ("hospital", 98, 980_001, 1),
        ("school", 1, 10_001, 1),
    ]


def test_org_categories(spark, folder):
    assert collect_sorted_tuples(exploration.org_categories(spark, folder)) == [
        ("1", 2011, 20_000, 0, "school"),
        ("1", 2012, 24_999, approx(log(10)), "uncategorized"),
        ("1", 2013, 195_000, None, "uncategorized"),
        ("1", 2014, 195_001, None, "new_program"),
        ("2", 2012, 990_001, 0, "multicategory"),
        ("2", 2014, 0, 0, "hospital"),
    ]


def test_explore_statistics(spark, folder):
    stats_df = exploration.explore_statistics(spark, folder)
    assert collect_sorted_tuples(
        stats_df.where("n > 0 AND statistic IN ('board_size', 'cohort', 'pay')")
    ) == [
        ("board_size", "0", 5),
        ("board_size", "5", 1),
        ("cohort", "hospital", 2),
        ("cohort", "school", 1),
        ("pay", "0", 2),
        ("pay", "34", 1),
    ]


def test_top_compensation_skips_the_highest(spark, folder):
    ranked = collect_sorted_tuples(
        exploration.top_compensation(spark, folder), "pay_rank", "highest_comp"
    )
    assert ranked == [(2, 195_001), (3, 195_000), (4, 24_999), (5, 20_000), (6, 0)]


def test_growth_labels_require_consecutive_years(spark, folder):
    growth = collect_sorted_tuples(
        features.growth_labels(spark, folder), "ein", "tax_year", "n_employees_growth"
    )
    assert growth == [
        ("1", 2011, approx(log(10))),
        ("1", 2012, approx(-log(100))),
        ("1", 2013, 0),
    ]


def test_random_year_selects_the_smallest_hash(spark, folder):
    expected = [
        (
            ein,
            min(
                years,
                key=lambda year: hashlib.md5(f"year:{ein}:{year}".encode()).hexdigest(),
            ),
        )
        for ein, years in (("1", range(2011, 2015)), ("2", (2012, 2014)))
    ]
    assert (
        collect_sorted_tuples(datasets.random_year(spark, folder), "ein", "tax_year")
        == expected
    )


def test_word_trends_count_whole_words_once_per_mission(spark, folder):
    trends_df = text.word_trends(spark, folder).where("tax_year BETWEEN 2010 AND 2012")
    shares = collect_sorted_tuples(trends_df, "tax_year", "youth", "women")
    assert shares == [(2010, None, None), (2011, 1, 0), (2012, 0, 0.5)]


def test_label_disagreement_for_flag_set_in_one_of_four_years(spark, folder):
    disagreements_df = evaluation.label_disagreement(spark, folder).where("p_error > 0")
    assert collect_sorted_tuples(disagreements_df) == [
        ("1", "is_new_program", 0, 4, 3, 0.25),
        ("1", "is_school", 1, 4, 1, 0.75),
    ]


def test_classification_metrics_treat_score_at_threshold_as_negative(spark, folder):
    expected_log_loss = -log(0.9 * 0.5 * 0.3 * 0.8) / 4
    metrics = collect_sorted_tuples(evaluation.classification_metrics(spark, folder))
    assert metrics == [
        ("m", "is_school", 1, 1, 1, 1, 0.5, 0.5, 0.5, approx(expected_log_loss))
    ]


def test_worst_and_ambiguous_predictions(spark, folder):
    worst_df = evaluation.worst_predictions(spark, folder)
    worst_rows = collect_sorted_tuples(worst_df, "score_id", "review_rank", "p_error")
    assert worst_rows == [(0, 2, 0.75), (1, 1, 0.75), (2, 1, 0), (3, 2, None)]
    ambiguous_df = evaluation.ambiguous_predictions(spark, folder)
    assert collect_sorted_tuples(
        ambiguous_df, "review_rank", "score_id", "mission"
    ) == [
        (1, 1, LONG_MISSION),
        (2, 2, "WOMEN, women!"),
        (3, 3, None),
        (4, 0, LONG_MISSION),
    ]


@pytest.fixture(scope="module")
def eleven(tmp_path_factory) -> str:
    """Create a dataset of 11 organizations in split-hash order: 3 test, 1 validation, 7 train."""
    eins = sorted(
        "abcdefghijk", key=lambda ein: hashlib.md5(f"split:{ein}".encode()).hexdigest()
    )
    missions = ["the rare 7"] * 3 + ["the arts the"] * 8
    data = DataFolder(tmp_path_factory.mktemp("eleven"))
    data.add(
        "filings",
        [
            make_filing(i, ein, mission=mission.ljust(40, "!"), is_school=int(i < 6))
            for i, (ein, mission) in enumerate(zip(eins, missions))
        ],
    )
    data.add("stop_words", [("The,",), (None,)])
    return data.path


def test_class_weights_use_only_training_rows(spark, eleven):
    weights_df = datasets.class_weights(spark, eleven).where(
        "category IN ('is_gaming', 'is_school')"
    )
    assert collect_sorted_tuples(weights_df) == [
        ("is_gaming", 7, 0, 1, None, None),
        ("is_school", 5, 2, 1.4, 3.5, approx(log(0.4))),
    ]


def test_token_features_treat_test_only_words_as_out_of_vocabulary(spark, eleven):
    share_counts_df = (
        text.token_features(spark, eleven).groupBy("token_id", "token_share").count()
    )
    assert collect_sorted_tuples(share_counts_df) == [
        *[(0, 0.97, 11), (1, 0.02, 3)],
        *[(2, 0.01, 3), (2, 0.02, 8), (3, 0.01, 8)],
    ]


def test_word_cloud_excludes_stop_words_and_numbers(spark, eleven):
    assert collect_sorted_tuples(text.word_cloud_weights(spark, eleven)) == [
        ("arts", 8, 1),
        ("rare", 3, 0.375),
    ]


def test_next_word_metrics(spark, eleven):
    """After "the", "arts" and end-of-sequence are equally likely; end-of-sequence wins the tie."""
    assert collect_sorted_tuples(language.next_word_metrics(spark, eleven)) == [
        ("test", 9, 9, None, 0),
        ("train", 24, 0, approx(2 / 3 * log(2)), approx(2 / 3)),
    ]
