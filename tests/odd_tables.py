"""Synthetic edge-case tables that are far dirtier and more skewed than real data."""

import random

from almoner.catalog import (
    AMOUNT_COLUMNS,
    FLAG_COLUMNS,
    OFFICER_COLUMNS,
    PERCENTAGE_COLUMNS,
)
from tests.support import (
    PLACEHOLDER_VALUES,
    DataFolder,
    make_board_xml,
    make_filing_xml,
    make_index_entry,
    make_filing,
    make_index_file,
)

_WORDS = (
    *(
        "Youth",
        "youth,",
        "CHILDREN",
        "women's",
        "elderly",
        "non-profit",
        "the",
        "and",
        "2019",
    ),
    *(
        "École",
        "école",
        "İstanbul",
        "ſtraße",
        "no\N{NO-BREAK SPACE}break",
        "😀",
        "\uffee",
    ),
    *("a\tb", "c\r\nd", "--", '"quoted"', "back\\slash", "families", "adults"),
)
_MISSIONS = (
    None,
    "",
    "0",
    "N/A",
    "None",
    " N/A",
    "...",
    "x" * 39,
    "😀" * 39,
    "y" * 40,
    "!" * 45,
)
_AMOUNTS = (0, 0, 1, -1, 7, -250, 10**6, 3 * 10**17)
_PAY_AMOUNTS = (
    0,
    -5,
    1,
    1023,
    1024,
    19_999,
    20_000,
    65_536,
    195_000,
    195_001,
    990_001,
    990_002,
    10**12,
)
_FOUNDED_YEARS = (
    0,
    -3,
    1599,
    1600,
    1849,
    1850,
    1990,
    1991,
    2018,
    2019,
    2021,
    2030,
    2031,
)
_PERIODS = (
    "201412",
    "201406",
    "201099",
    "201100",
    "2014",
    "201412\n",
    "２０１４１２",
    "",
    None,
)
_PREDICTIONS = (None, float("nan"), -0.1, 1.5, 0.0, -0.0, 0.25, 0.5, 0.5, 0.75, 1.0)


def _make_edge_case_filing(entry_id: int, rng: random.Random) -> dict:
    choice = rng.choice
    if rng.random() < 0.05:
        return (
            make_filing(entry_id)
            | PLACEHOLDER_VALUES
            | {"ein": choice(("0", "000", ""))}
        )
    text = " ".join(rng.choices(_WORDS, k=choice((3, 20, 49, 50, 51, 130))))
    return make_filing(
        entry_id,
        (
            "000000007"
            if rng.random() < 1 / 3
            else f"{rng.randrange(1, 60):0{choice((8, 9))}}"
        ),
        choice((2010, 2011, 2012, 2014, 2018)),
        index_year=choice((2013, 2015, 2015, 2019)),
        organization_name=choice((None, "", "0", "Ünïon", "River School")),
        mission=choice(_MISSIONS) if rng.random() < 0.4 else text,
        founded_year=choice(_FOUNDED_YEARS),
        **{name: choice((0, 0, 1)) for name in FLAG_COLUMNS if name != "is_liquidated"},
        **{name: choice((None, None, 0.0, 0.25)) for name in PERCENTAGE_COLUMNS},
        **{
            name: choice(_PAY_AMOUNTS if name in OFFICER_COLUMNS[:2] else (0, -5))
            for name in OFFICER_COLUMNS
        },
        **{name: choice(_AMOUNTS) for name in AMOUNT_COLUMNS}
        | {
            "n_board": choice((-1, 0, 7, 40, 41)),
            "n_employees": choice((-2, -1, 0, 6, 7, 50, 1095, 1096)),
            "member_expense": 0,
        },
    )


def add_edge_case_rows(data: DataFolder) -> None:
    rng = random.Random(990)
    choice = rng.choice

    filings = [
        _make_edge_case_filing(entry_id, rng)
        for entry_id in rng.sample(range(-500, 500), 400)
    ]
    stored_filings = filings[20:] + filings[30:40] + [filings[50]] * 200
    rng.shuffle(stored_filings)
    for part in range(3):
        data.add("filings", stored_filings[part::3])
    urls = (
        None,
        "",
        "1.xml",
        "https://x.example/",
        "https://x.example/a/2.xml",
        "x/9.xml",
    )
    index_rows = [
        dict(
            row,
            index_ein=choice((None, row["ein"])),
            tax_period=choice(_PERIODS),
            url=choice(urls),
        )
        for row in filings[:-20]
    ]
    index_rows[25]["index_year"] = 2002
    data.add("filing_index", [*index_rows, (10**15, 2001, None, None, None)])

    data.add(
        "filing_xml",
        [
            ("1.xml", make_filing_xml(make_board_xml(7))),
            ("2.xml", ""),
            ("3.xml", make_filing_xml()),
        ],
    )
    data.add(
        "index_files",
        [
            make_index_file(
                9,
                2021,
                make_index_entry("1.xml"),
                make_index_entry("8.xml"),
                make_index_entry("1.xml", form="990 "),
            ),
            make_index_file(
                -4, 2021, {"FormType": "990"}, {"formtype": "990"}, {"FormType": None}
            ),
            make_index_file(
                2,
                2015,
                make_index_entry("2.xml"),
                make_index_entry("8.xml"),
                make_index_entry("8.xml", form="990EZ"),
            ),
            (
                3,
                "index_2021.json",
                ' [{"FormType": "990", "URL": "1.xml", "Other": {"EIN": "1"}}]',
            ),
            (
                4,
                "index_2021.json",
                '{"N": 1, "Filings2021": [{"FormType": "990", "URL": "x/"}]}',
            ),
            (5, "index_2020.json", '{"Filings2019": [{"FormType": "990"}]}'),
            (6, "index_2020.json", '[{"FormType": "990"}, {"FormT'),
            (7, "index_2020.json", '[{"FormType": "990"}] and more'),
            (8, "index_2020.json\n", '[{"FormType": "990"}]'),
            (10, "index_2020.json", '{"FormType": "990"}'),
            (11, "index_2020.json", "[{'FormType': '990'}]"),
            (12, "index_2018.json", "[]"),
        ],
    )

    groups = (
        ("a", "is_school"),
        ("a", "is_school"),
        ("a", "no_flag"),
        ("b", "is_hospital"),
    )
    scores = [
        (
            n,
            *choice(groups),
            choice(filings)["ein"],
            choice((0, 1)),
            choice((*_PREDICTIONS, rng.random())),
        )
        for n in range(400)
    ]
    single_row_groups = [
        (400, "c", "is_school", "999", 0, 0.3),
        (401, "d", "is_school", "999", 1, None),
    ]
    data.add("class_scores", scores + single_row_groups)
    data.add(
        "staff_scores",
        [
            (
                n,
                "a",
                "1",
                choice((0.0, 1.5, 3.0)),
                choice((*_PREDICTIONS, float("inf"))),
            )
            for n in range(50)
        ]
        + [(n, "constant", "1", 0.1, rng.random()) for n in range(50, 60)]
        + [(60, "zero", "1", 0.0, 1.0), (61, "unusable", "1", 1.0, None)],
    )
    data.add(
        "start_words",
        enumerate((None, "", "youth", "youth", "Youth", " the", "[UNK]", "😀")),
    )
    data.add("stop_words", [(None,), ("The",), ("the",), ("AND women's",), ("!",)])
