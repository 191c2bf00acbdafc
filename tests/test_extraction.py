"""Tests for XML extraction and the schema layout audits."""

import re
from collections import Counter, defaultdict

import pytest

from almoner import catalog
from almoner.catalog import FIELDS, OFFICER_PAY, OFFICER_COLUMNS, Field, get_layout
from almoner.operators.extraction import extract_values
from almoner.plans import documents
from almoner.sources.tables import read_table
from tests import brute_force
from tests.support import (
    DataFolder,
    assert_same_rows,
    make_board_xml,
    make_filing_xml,
    load,
    records,
    collect_sorted_tuples,
)

BOARD_PATH = "ReturnData/IRS990/VotingMembersGoverningBodyCnt"


def make_officers_xml(*amounts: object) -> str:
    group_tag = "Form990PartVIISectionAGrp"
    pay_tag = "ReportableCompFromOrgAmt"
    return "".join(
        f"<{group_tag}><{pay_tag}>{amount}</{pay_tag}></{group_tag}>"
        for amount in amounts
    )


def mission(text: str) -> str:
    return f"<ActivityOrMissionDesc>{text}</ActivityOrMissionDesc>"


def make_xml_with_percentage(text: str) -> str:
    element = f"<BoardDesignatedBalanceEOYPct>{text}</BoardDesignatedBalanceEOYPct>"
    return make_filing_xml().replace(
        "</IRS990>", f"</IRS990><IRS990ScheduleD>{element}</IRS990ScheduleD>"
    )


def make_xml_with_all_names(version: str) -> str:
    names = (
        "<Name><BusinessNameLine1>old</BusinessNameLine1></Name><BusinessName>"
        "<BusinessNameLine1>transitional</BusinessNameLine1>"
        "<BusinessNameLine1Txt>new</BusinessNameLine1Txt></BusinessName>"
    )
    return make_filing_xml(version=version).replace("</Filer>", f"{names}</Filer>")


# Synthetic documents, many deliberately corrupted, each paired with its expected extracted values.
CASES = {
    "empty": ("", {"status": "malformed"}),
    "cut_off": (
        make_filing_xml(make_board_xml(7))[:-12],
        {"status": "malformed", "version_year": None},
    ),
    "text_after_root": (make_filing_xml() + "junk", {"status": "malformed"}),
    "two_roots": (make_filing_xml() * 2, {"status": "malformed"}),
    "byte_order_mark": ("\N{BOM}" + make_filing_xml(make_board_xml(7)), {"n_board": 7}),
    "other_encoding": (
        '<?xml version="1.0" encoding="ISO-8859-1"?>' + make_filing_xml(mission("é")),
        {"mission": "é"},
    ),
    "error_page": ("<Fault>Busy</Fault>", {"status": "no_version"}),
    "long_version": (make_filing_xml(version="20145v1"), {"status": "no_version"}),
    "bare_version": (make_filing_xml(version="2016"), {"version_year": 2016}),
    "old_layout": (
        make_xml_with_all_names("2012v2.1"),
        {"organization_name": "old", "tax_year": 0},
    ),
    "transitional_layout": (
        make_xml_with_all_names("2013v3.0"),
        {"organization_name": "transitional"},
    ),
    "new_layout": (make_xml_with_all_names("2014v1.0"), {"organization_name": "new"}),
    "absent": (
        make_filing_xml(),
        {"mission": "0", "n_board": 0, "percent_board_endowment": 0.0},
    ),
    "repeated": (
        make_filing_xml(make_board_xml(5) + make_board_xml("later junk")),
        {"n_board": 5},
    ),
    "first_group_lacks_leaf": (
        make_filing_xml("<TravelGrp/><TravelGrp><TotalAmt>3</TotalAmt></TravelGrp>"),
        {"travel_expense": 3},
    ),
    "other_case": (make_filing_xml(make_board_xml(5).lower()), {"n_board": 0}),
    "other_path": (
        make_filing_xml(f"<Other>{make_board_xml(5)}</Other>"),
        {"n_board": 0},
    ),
    "other_namespace": (
        make_filing_xml('<EmployeeCnt xmlns="urn:x">5</EmployeeCnt>'),
        {"n_employees": 0},
    ),
    "prefixed_root": (
        make_filing_xml(make_board_xml(7), ein="123")
        .replace("<Return ", '<e:Return xmlns:e="urn:x" ')
        .replace("</Return>", "</e:Return>"),
        {"status": "ok", "ein": "123", "n_board": 7},
    ),
    "all_prefixed": (
        re.sub("<(/?)", r"<\1e:", make_filing_xml(make_board_xml(7))).replace(
            "xmlns", "xmlns:e"
        ),
        {"status": "ok", "ein": "0", "n_board": 0},
    ),
    "control_character": (
        make_filing_xml(make_board_xml("&#127;7")),
        {"status": "bad_number"},
    ),
    "padded_number": (make_filing_xml(make_board_xml("\n +007 ")), {"n_board": 7}),
    "empty_number": (
        make_filing_xml(make_board_xml("")),
        {"status": "bad_number", "ein": None},
    ),
    "decimal_count": (make_filing_xml(make_board_xml("7.0")), {"status": "bad_number"}),
    "overflow": (make_filing_xml(make_board_xml(2**63)), {"status": "bad_number"}),
    "year_overflow": (
        make_filing_xml(f"<FormationYr>{2**31}</FormationYr>"),
        {"status": "bad_number"},
    ),
    "empty_text": (make_filing_xml(mission("")), {"mission": None}),
    "blank_text": (make_filing_xml(mission(" ")), {"mission": " "}),
    "markup": (
        make_filing_xml(mission(" &amp;<![CDATA[<b>]]>&#233;<!-- c -->d")),
        {"mission": " &<b>éd"},
    ),
    "capital_flag": (
        make_filing_xml("<SchoolOperatingInd>TRUE</SchoolOperatingInd>"),
        {"is_school": 0},
    ),
    "ticked_flag": (
        make_filing_xml('<SchoolOperatingInd a="b">1</SchoolOperatingInd>'),
        {"is_school": 1},
    ),
    "empty_percentage": (
        make_xml_with_percentage(""),
        {"status": "ok", "percent_board_endowment": None},
    ),
    "short_percentage": (
        make_xml_with_percentage(" .5e0 "),
        {"percent_board_endowment": 0.5},
    ),
    "blank_percentage": (make_xml_with_percentage(" "), {"status": "bad_number"}),
    "infinite_percentage": (
        make_xml_with_percentage("1e999"),
        {"status": "bad_number"},
    ),
    "suffixed_percentage": (make_xml_with_percentage("1d"), {"status": "bad_number"}),
    "officers": (
        make_filing_xml(make_officers_xml(5, 40, 40, 9, 100, 1)),
        dict(zip(OFFICER_COLUMNS, (100, 40, 40, 9, 5))),
    ),
    "negative_pay": (
        make_filing_xml(make_officers_xml(-5)),
        {"officer_0": -5, "officer_1": 0},
    ),
    "last_officer_unpaid": (
        make_filing_xml(make_officers_xml(*range(9), "unpaid")),
        {"status": "bad_number"},
    ),
    "empty_pay": (make_filing_xml(make_officers_xml("")), {"status": "bad_number"}),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("cases"))
    data.add("filing_xml", [(name, body) for name, (body, _) in CASES.items()])
    data.add(
        "extra_fields",
        [
            (f"a `{data_type}'", data_type, None, BOARD_PATH)
            for data_type in ("str", "int", "float", "bool")
        ]
        + [
            ("group", "int", "ReturnHeader/Filer", "ReturnHeader"),
            ("nowhere", "str", None, None),
        ],
    )
    return data.path


@pytest.fixture(params=["small_dir", "cases_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_catalog_has_documented_column_counts_and_rejects_unknown_types():
    columns = (
        FIELDS,
        catalog.VALUE_COLUMNS,
        catalog.FLAG_COLUMNS,
        catalog.AMOUNT_COLUMNS,
        catalog.COMPONENT_COLUMNS,
    )
    assert list(map(len, columns)) == [73, 78, 14, 51, 37]
    with pytest.raises(ValueError, match="unknown kind"):
        Field("when", "date", None, None)


def test_extracts_expected_values_from_edge_cases(spark, cases_dir):
    extracted_df = extract_values(read_table(spark, cases_dir, "filing_xml"))
    rows = {row["file_name"]: row for row in records(extracted_df)}
    actual = {
        name: {key: rows[name][key] for key in expected}
        for name, (_, expected) in CASES.items()
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


def test_extraction_matches_brute_force(spark, data_dir):
    expected = []
    for row in load(data_dir, "filing_xml").to_pylist():
        values = {"file_name": row["file_name"]} | brute_force.extract(row["body"])
        expected.append(brute_force.packed(values, values["status"] == "ok"))
    assert_same_rows(documents.extract_filings(spark, data_dir), expected)


def test_custom_fields_determine_columns_and_status(spark, cases_dir):
    fields = [Field("board as text", "str", None, BOARD_PATH)]
    result_df = documents.extract_filings(spark, cases_dir, fields=fields)
    assert result_df.columns == [
        "file_name",
        "status",
        "version_year",
        "board as text",
        *OFFICER_COLUMNS,
    ]
    assert result_df.where("file_name = 'decimal_count'").first()[1:4] == (
        "ok",
        2014,
        "7.0",
    )


def test_missing_values_can_stay_null_and_errors_include_detail(spark, cases_dir):
    extracted_df = extract_values(
        read_table(spark, cases_dir, "filing_xml"), fill_absent=False
    )
    rows = {row.file_name: row for row in extracted_df.collect()}
    absent = rows["absent"]
    assert absent.status == "ok"
    assert {absent.n_board, absent.mission, absent.is_school, absent.officer_0} == {
        None
    }
    assert rows["overflow"].detail == "unfit value for n_board"
    assert "junk after document element" in rows["two_roots"].detail


def test_extra_fields_match_brute_force(spark, data_dir):
    def try_parse_number(text, sql_type):
        try:
            return brute_force.to_number("0" if text is None else text, sql_type)
        except ValueError:
            return None

    expected = []
    fields = load(data_dir, "extra_fields").to_pylist()
    for name, year, root in brute_force.load_valid_documents(data_dir):
        for field in fields:
            path = field["old_path" if year < 2013 else "new_path"]
            data_type = field["data_type"]
            text = [*brute_force.find_texts(root, path), None][0]
            int_value = {
                "int": try_parse_number(text, "bigint"),
                "bool": int(text in ("1", "true")),
            }.get(data_type)
            float_value = (
                try_parse_number(text, "double") if data_type == "float" else None
            )
            expected.append(
                {"file_name": name, "field_name": field["field_name"], "raw_text": text}
                | {"int_value": int_value, "float_value": float_value}
            )
    assert_same_rows(documents.extract_extra_fields(spark, data_dir), expected)


def test_version_counts_match_brute_force(spark, data_dir):
    parsed = map(brute_force.parse, load(data_dir, "filing_xml")["body"].to_pylist())
    counts = Counter(
        (get_layout(year), year) if year else (error, 0) for error, year, _ in parsed
    )
    expected = sorted((*key, n) for key, n in counts.items())
    assert (
        collect_sorted_tuples(documents.schema_version_counts(spark, data_dir))
        == expected
    )


def test_field_coverage_matches_brute_force(spark, data_dir):
    coverage = defaultdict(list)
    for _, year, root in brute_force.load_valid_documents(data_dir):
        for field in FIELDS:
            texts = brute_force.find_texts(root, field.path(get_layout(year)))
            coverage[year, field.name].append(
                (1, not texts, texts[:1] == [""], len(texts) > 1)
            )
    expected = sorted(
        (*key, *map(sum, zip(*indicators))) for key, indicators in coverage.items()
    )
    assert collect_sorted_tuples(documents.field_coverage(spark, data_dir)) == expected


def test_xml_path_counts_match_brute_force(spark, data_dir):
    path_counts = defaultdict(list)
    for _, year, root in brute_force.load_valid_documents(data_dir):
        for path, n in Counter(brute_force.get_leaf_paths(root)).items():
            path_counts[year, path].append(n)
    expected = []
    for (year, path), counts in sorted(path_counts.items()):
        extracted_paths = [
            field.path(get_layout(year)) for field in (*FIELDS, OFFICER_PAY)
        ]
        expected.append((year, path, len(counts), sum(counts), path in extracted_paths))
    assert collect_sorted_tuples(documents.xml_path_census(spark, data_dir)) == expected
