"""Test ranked search against brute-force scoring of every pair. All texts are synthetic."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import queries, search
from almoner.llm.dual_tree import TopKResults, build_item_tree
from almoner.llm.search import rank_documents
from tests.llm.support import to_multiset, generate_text, read_table_rows, table

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_MAP),
    )


def brute_force(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    term_freqs = [(doc_id, Counter(extract_terms(text))) for doc_id, text in documents]
    n_docs = sum(bool(tf) for _, tf in term_freqs)
    n_tokens = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    doc_stats = [
        (doc_id, tf, 75 + 25 * tf.total() * n_docs // n_tokens)
        for doc_id, tf in term_freqs
        if tf
    ]

    results = []
    for item_id, text in set(items):
        terms = extract_terms(text)
        scores = [
            (
                doc_id,
                sum(
                    idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
                    for t in matched_terms
                ),
            )
            for doc_id, tf, length_norm in doc_stats
            if (matched_terms := [term for term in terms if term in tf])
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1) if hit[1]
        ]
    return results


def test_query_matches_brute_force(spark, small_dir):
    documents = read_table_rows(small_dir, "documents", "doc_id", "text")
    items = read_table_rows(small_dir, "benchmark", "item_id", "text")
    ranked_df = queries.ranked_search(spark, small_dir)
    assert to_multiset(ranked_df) == to_multiset(brute_force(documents, items, 20))
    assert ", ".join(map(" ".join, ranked_df.dtypes)) == search._RESULT_SCHEMA


@pytest.mark.parametrize("bytes_per_block", [10**6, 150])
def test_edge_cases_and_ties_regardless_of_block_size(
    spark, monkeypatch, bytes_per_block
):
    monkeypatch.setattr(search, "_CELLS_PER_TREE", 700)
    documents = [(n, generate_text(n, n % 40)) for n in range(150)]
    documents += [
        (n, "Tied_TEXT, naïve É") for n in (None, 900, -4, 207, 207, 300, 301, 302)
    ]
    documents += [(400, None), (401, "?!"), (None, "lonely"), (5, "naÏve é x")]
    documents += [(402, generate_text("long", 60_000) + " needle")]
    items = [(n, generate_text(n + 20, 9)) for n in range(8)]
    items += [
        (20, "tied text"),
        (20, "tied text"),
        (20, "NAÏVE é"),
        (None, "lonely lonely needle"),
    ]
    items += [
        (21, None),
        (22, "..."),
        (23, "absent"),
        (24, generate_text("long", 3_000)),
    ]
    ranked_df = rank_documents(
        table(spark, documents),
        table(spark, items, ITEMS_SCHEMA),
        5,
        bytes_per_block=bytes_per_block,
    )
    assert to_multiset(ranked_df) == to_multiset(brute_force(documents, items, 5))


def test_term_in_every_document_returns_no_results(spark):
    documents = table(spark, [(n, "same") for n in range(600)])
    assert rank_documents(
        documents, table(spark, [(1, "same")], ITEMS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])],
)
def test_empty_tables(spark, documents, items):
    ranked_df = rank_documents(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert (
        ranked_df.columns == ["item_id", "rank", "doc_id", "score"]
        and ranked_df.isEmpty()
    )


def test_bounds_prune_most_pairs_and_preserve_top_k():
    rng = np.random.default_rng(0)
    density = np.linspace(0.6, 0, 1001) ** 4
    documents = (rng.random((200, 1001)) < density) * rng.integers(1, 4, (200, 1001))
    items = [(rng.choice(200, 12, False), rng.integers(1, 9, 12)) for _ in range(37)]
    ranks = rng.permutation(1001)
    top_k = TopKResults(build_item_tree(items), 3)
    for batch in np.array_split(np.arange(1001), 9):
        top_k.challenge(documents[:, batch], ranks[batch])
    for item, (terms, weights) in enumerate(items):
        expected = sorted(zip(-(weights @ documents[terms]), ranks))[:3]
        assert list(zip(-top_k.scores[item], top_k.ranks[item])) == expected
    assert top_k.n_scored < 37 * 1001 / 3
