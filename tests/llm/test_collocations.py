"""Test collocations against brute-force n-gram counts. All text here is synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import collocations, queries, suffix_trees
from almoner.llm.collocations import top_n_per_language, find_collocations
from tests.llm.support import to_multiset, generate_text, read_table_rows, table

TEXTS_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(
    rows, max_words=5, min_count=100, percent=100, top_n=2000
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        counts = counts_by_lang["und" if lang is None else lang]
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            counts[()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(words[i : i + size] for i in range(len(words) - size + 1))

    results = []
    for lang, counts in counts_by_lang.items():
        candidates = [
            ngram for ngram in counts if len(ngram) > 1 and counts[ngram] >= min_count
        ]
        subsumed = {
            longer[start:end]
            for longer in candidates
            for end in range(len(longer) + 1)
            for start in range(end)
            if end - start < len(longer)
            and 100 * counts[longer] >= percent * counts[longer[start:end]]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            splits = [
                (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
            ]
            left, right = min(
                splits,
                key=lambda split: 1000
                * counts[ngram]
                * counts[()]
                // (split[0] * split[1]),
            )
            score = 1000 * counts[ngram] * counts[()] // (left * right)
            scored.append(
                (" ".join(ngram), counts[ngram], left, right, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_n], 1)]
    return results


def generate_text_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "The", "a", "É", "é", "New York", "x y", "\U0001f600", "￿", "so-so"]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r", "\v", "?!"]

    def make_text() -> str:
        sampled_words = rng.choices(
            words, [9, 3, 3, 1, 1, 2, 1, 1, 1, 1], k=rng.randint(0, 80)
        )
        return "".join(word + rng.choice(separators) for word in sampled_words)

    return [
        (rng.choice(["en", "en", "und", None, ""]), make_text()) for _ in range(n_rows)
    ]


def test_query_matches_brute_force(spark, small_dir):
    result_df = queries.phrase_collocations(spark, small_dir)
    expected = brute_force(read_table_rows(small_dir, "documents", "lang", "text"))
    assert expected and to_multiset(result_df) == to_multiset(expected)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result_df.drop("lang", "phrase").dtypes} == {"bigint"}


@pytest.mark.parametrize(
    ("budget", "percent", "n_best"), [(10**6, 100, 2000), (40, 60, 25)]
)
def test_edge_case_rows_match_brute_force_for_any_budget(
    spark, budget, percent, n_best
):
    rows = generate_text_rows(150) + [
        ("en", None),
        (None, ""),
        ("fr", "..."),
        ("de", "eins"),
    ]
    rows += [("la", "veni vidi vici et cetera ad infinitum")] * 60 + [
        ("zz", "ha " * 300)
    ]
    result_df = find_collocations(
        table(spark, rows, TEXTS_SCHEMA), 5, 3, percent, budget
    )
    assert to_multiset(top_n_per_language(result_df, n_best)) == to_multiset(
        brute_force(rows, 5, 3, percent, n_best)
    )


def test_very_long_texts_and_words(spark):
    rows = [
        ("en", generate_text("long", 150_000)),
        ("en", f"{'w' * 100_000} end. " * 20),
    ]
    result_df = top_n_per_language(
        find_collocations(table(spark, rows, TEXTS_SCHEMA), 3, 20)
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, 3, 20))


def test_group_sizes_stay_near_budget_with_skewed_word_frequencies(spark):
    words = generate_text("skewed", 20_000).split()
    content = " ".join(
        f"the {first} {second}" for first, second in zip(words[::2], words[1::2])
    ).encode()
    texts = pa.table({"lang": [b"en"], "text": [content]})
    plan = suffix_trees.partition_prefixes(spark.createDataFrame(texts), 5, 1_000)
    (suffixes,) = suffix_trees._read_suffixes(texts.to_batches(), 5)
    sizes = np.bincount(plan.group_of(suffixes.prefixes(plan.divided)[0]))
    assert len(plan.divided) == 1 and sizes.sum() == 30_000
    assert sizes[plan.n_hashed_groups :].max() <= 1_000 and sizes.max() < 1_500


def test_scores_are_exact_beyond_64_bits(spark):
    a = 10**13 + 1
    n = 9 * 10**15 + 7
    left = 3 * 10**13 + 1
    right = 10**13 + 3
    counts_df = spark.createDataFrame(
        [(a, n, left, right)], "a long, n long, l long, r long"
    )
    assert counts_df.selectExpr(collocations._SCORE_SQL).first()[0] == 1000 * a * n // (
        left * right
    )


def test_empty_table(spark):
    assert top_n_per_language(
        find_collocations(table(spark, [], TEXTS_SCHEMA))
    ).isEmpty()
