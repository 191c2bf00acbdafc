"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import math
import random

import pytest

from almoner.llm import queries
from almoner.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    to_multiset,
    get_executed_plan,
    generate_text,
    table,
    split_words,
)
from tests.support import records


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_rank_by_window, result = {}, []
    for rank, doc_id, words in sorted(ranked_rows, key=lambda row: row[0]):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_rank_by_window.setdefault(
                    tuple(words[start : start + window]), rank
                )
                < rank
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return result


def run_substring_dedup(spark, rows: list[tuple], window: int) -> list[tuple]:
    return [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
        )
        for row in records(remove_repeated_passages(table(spark, rows), window))
    ]


@pytest.mark.parametrize("window", [1, 9])
def test_dense_overlaps_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    doc_ids = [*range(-5, 150), 3, 3, 70, None, None]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for doc_id in doc_ids
    ]
    rows += rows[20:23]
    assert to_multiset(run_substring_dedup(spark, rows, window)) == to_multiset(
        brute_force(rows, window)
    )


def test_query_hashes_remaining_words(spark, tmp_path):
    passage = generate_text("passage", 55)
    rows = [
        (n, f" {generate_text(n, 9)}\r\n{passage}\t\t{generate_text(-n, n)} ")
        for n in range(4)
    ]
    rows += [rows[2], (7, None), (8, passage)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_rows = brute_force(rows, 50)
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in deduped_rows
    ]
    assert to_multiset(queries.substring_dedup(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_injected_duplicate_passages_and_edge_cases(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 150_000)
    rows = [
        (n, f"{generate_text(n, n % 40)}\n{passage}\t{generate_text(-n, 30)}")
        for n in range(1, 200)
    ]
    rows += [
        (200, " ".join(passage.split()[:49])),
        (201, "\r\n".join(passage.split()[5:55])),
        (202, passage.upper()),
        (203, f"{generate_text('own', 70)} {generate_text('own', 70)}"),
        *[(204, None), (205, ""), (206, " \n ")],
        *[
            (207, long_text),
            (208, f"new {long_text} end"),
            (209, "spam " * 60_000),
            (210, "spam " * 60_000),
        ],
    ]
    assert to_multiset(run_substring_dedup(spark, rows, 50)) == to_multiset(
        brute_force(rows, 50)
    )


def test_removes_same_words_from_duplicate_rows_as_from_single_row(spark):
    rows = []
    for n, length in enumerate([50, 51, 52, 60, 75, 90, 130, 600, 1100] * 3):
        passage = generate_text(("passage", n), length)
        rows += [
            (
                n,
                f"{generate_text(('before', n), 20)} {passage} {generate_text(('after', n), 200)}",
            )
        ]
        rows += [(100 + n, f"opening {passage} closing")] * (1 + n // 9)
    assert to_multiset(run_substring_dedup(spark, rows, 50)) == to_multiset(
        brute_force(rows, 50)
    )


def test_fully_removes_duplicate_of_over_a_million_words(spark):
    long_text = " ".join(map(str, range(1_100_000)))
    deduped_df = remove_repeated_passages(
        table(spark, [(1, long_text), (2, f"reprint {long_text}")])
    )
    expected = [(1, 1_100_000, 0), (2, 1_100_001, 1_100_000)]
    assert to_multiset(deduped_df, "doc_id", "n_words", "n_removed") == to_multiset(
        expected
    )


def test_preserves_whitespace_around_removed_spans(spark):
    rows = [(1, "b c d"), (2, " ä\n b  c d\te\r\nb c d")]
    deduped_df = remove_repeated_passages(table(spark, rows), 3)
    _, second_row = records(deduped_df.orderBy("doc_id"))
    assert second_row["text"] == " ä\n e\r\n"
    assert second_row["removed"] == [{"start": 1, "end": 4}, {"start": 5, "end": 8}]


def test_texts_are_shuffled_once(spark, small_dir):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert get_executed_plan(deduped_df).count("text:string") == 1


def test_empty_table(spark):
    assert run_substring_dedup(spark, [], 50) == []
