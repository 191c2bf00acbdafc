"""Test line deduplication against a brute-force reference that tracks every run of lines seen."""

import math
import random
from collections import Counter

import pytest

from almoner.llm import queries
from almoner.llm.line_dedup import LineDedupRules, remove_repeated_lines
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_table_rows,
    table,
    split_words,
)
from tests.support import records

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force(rows: list[tuple], min_run: int = 3) -> list[tuple]:
    def get_stripped_lines(text: str | None) -> list[str]:
        return [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]

    def is_removable_alone(line: str) -> bool:
        n_words = sum(any(map(str.isalpha, word)) for word in split_words(line))
        return n_words >= 8 or (n_words >= 3 and line_counts[line] >= 10)

    seen, results = set(), {}
    line_counts = Counter(line for _, text in rows for line in get_stripped_lines(text))
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        non_blank = [
            (n, line) for n, line in enumerate(get_stripped_lines(text)) if line
        ]
        units = [("run", i, min_run) for i in range(len(non_blank) - min_run + 1)]
        units += [
            ("line", i, 1)
            for i, (_, line) in enumerate(non_blank)
            if is_removable_alone(line)
        ]
        duplicate_positions = set()
        for kind, start, width in [*units, ("document", 0, len(non_blank))]:
            unit = kind, *(line for _, line in non_blank[start : start + width])
            if unit in seen:
                duplicate_positions.update(range(start, start + width))
            seen.add(unit)
        removed_indexes = {non_blank[position][0] for position in duplicate_positions}
        for position in duplicate_positions:
            if position + 1 in duplicate_positions:
                removed_indexes.update(
                    range(non_blank[position][0], non_blank[position + 1][0])
                )
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indexes
        )
        results[doc_id, text] = (doc_id, cleaned_text, len(lines), len(removed_indexes))
    return [results[row] for row in rows]


@pytest.mark.parametrize("min_run", [1, 3, 6])
def test_dense_duplicates_and_edge_case_rows(spark, min_run):
    rng = random.Random(min_run)
    lines = [
        "",
        " \t",
        "a",
        " a\r",
        *(f"line {n}" for n in range(40 // min_run**2 + 2)),
    ]
    ids = [*range(60), None]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in ids]
    rows += [*rows[:3], (70, None), (71, ""), (72, "\n\n\n"), (73, "same\n" * 20)]
    cleaned_df = remove_repeated_lines(table(spark, rows), LineDedupRules(min_run))
    assert to_multiset(cleaned_df, *COLUMNS) == to_multiset(brute_force(rows, min_run))


def test_removes_duplicate_long_lines_boilerplate_and_short_docs_but_keeps_incidental_repeats(
    spark,
):
    long_line = generate_text("copied", 432)
    notice = "All rights reserved."
    code = "if (a) {\n  go();\n}\nif (b) {\n  stop();\n}\n"
    code += "".join(f"{n}\n}}\n" for n in range(9))
    form = "".join(f"Question {n}?\nYes\n" for n in range(12))
    cases = [
        *[
            (text, text)
            for text in (long_line, "one\ntwo", f"a\n{notice}\nb", code, form)
        ],
        (long_line, ""),
        ("one\n\ntwo", ""),
        *[(f"c{n}\n{notice}\nd", f"c{n}\nd") for n in range(9)],
        (f"Said just twice\n{long_line}\none\ntwo", "Said just twice\none\ntwo"),
        ("Said just twice\nYes", "Said just twice\nYes"),
    ]
    texts, expected = zip(*cases)
    cleaned_df = remove_repeated_lines(table(spark, list(enumerate(texts))))
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(enumerate(expected))


def test_query_extends_sparse_fingerprint_matches_in_both_directions(
    spark, tmp_path, reported
):
    runs = ["\n".join(f"item {n}.{line}" for line in range(3)) for n in range(20)]
    texts = [*runs, *(f"top {n}\n{run}\nend {n}" for n, run in enumerate(runs))]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [*runs, *(f"top {n}\nend {n}" for n in range(20))]
    cleaned_df = queries.line_dedup(spark, str(tmp_path))
    assert to_multiset(cleaned_df, "doc_id", "text") == to_multiset(enumerate(expected))
    # Each original has one fingerprint, on any of its three lines. Each duplicate has at most three.
    (counts,) = reported()["line fingerprints"]
    assert counts["n_others"] == 0 and counts["n_of_runs"] <= 20 * 4 < 20 * 8


def test_exactly_one_text_keeps_shared_run_when_ids_are_duplicated(spark):
    rows = [(doc_id, f"{doc_id}\nb\nc\n{end}") for doc_id in (1, None) for end in "xyz"]
    cleaned_df = remove_repeated_lines(table(spark, rows))
    ids_with_run = [
        row["doc_id"]
        for row in records(cleaned_df)
        if row["text"].startswith(("1", "None"))
    ]
    assert Counter(ids_with_run) == {1: 1, None: 1}


def test_detects_duplicate_run_whose_lines_first_occur_elsewhere(spark):
    texts = ["a\nx\nb\ny\nc\nz\nd", "a\nb\nc\nd", "top\n\na\nb\n\nc\nd\n\nend", "a\nb"]
    cleaned_df = remove_repeated_lines(table(spark, list(enumerate(texts))))
    first, second, third, fourth = records(cleaned_df.orderBy("doc_id"))
    assert first["removed"] == second["removed"] == fourth["removed"] == []
    assert (third["text"], third["removed"]) == (
        "top\n\n\nend",
        [{"start": 2, "end": 7}],
    )


@pytest.mark.parametrize("min_run", [1, 3])
def test_very_long_documents(spark, min_run):
    first = "\n".join(f"line {n}" for n in range(60_000))
    second = "\n".join(f"line {n}" if n % 5 else "other" for n in range(60_000))
    rows = [(1, first), (2, second)]
    cleaned_df = remove_repeated_lines(table(spark, rows), LineDedupRules(min_run))
    assert to_multiset(cleaned_df, *COLUMNS) == to_multiset(brute_force(rows, min_run))


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert any(row[3] for row in expected)
    assert to_multiset(queries.line_dedup(spark, small_dir), *COLUMNS) == to_multiset(
        expected
    )


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
