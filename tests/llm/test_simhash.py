"""Test SimHash clustering against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from almoner.llm import queries, simhash
from almoner.llm.components import connected_components
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_table_rows,
    table,
    split_words,
)
from tests.support import records


def compute_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << n for n, votes in enumerate(bits.sum(axis=0)) if 2 * votes > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> set[frozenset]:
    unsigned = np.array(
        [fingerprint % 2**64 for fingerprint in fingerprints], np.uint64
    )
    index_pairs = np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance
    )
    return {
        frozenset((fingerprints[a], fingerprints[b]))
        for a, b in index_pairs
        if fingerprints[a] != fingerprints[b]
    }


def find_connected_components(nodes, edges) -> dict[int, set]:
    components = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def brute_force(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = [fingerprint for _, fingerprint in hashed_rows]
    clusters = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    rows_with_id = sorted(row for row in hashed_rows if row[0] is not None)
    return [
        (
            doc_id,
            fingerprint,
            next(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in clusters[fingerprint]
                ),
                None,
            ),
        )
        for doc_id, fingerprint in hashed_rows
    ]


def make_edge_case_rows() -> list[tuple]:
    text = generate_text("base", 1500)
    rows = [(n, f"{text} {generate_text(n, n % 9)}") for n in range(10, 60)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE"),
        (6, "É b"),
        (7, "é b"),
    ]
    rows += [
        (8, "twice is once"),
        (8, "twice is once"),
        (None, "no id here"),
        (None, text),
    ]
    return [*rows, (9, generate_text("long", 200_000))]


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    ]
    assert to_multiset(queries.simhash_near_dedup(spark, small_dir)) == to_multiset(
        expected
    )


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    documents = table(spark, make_edge_case_rows())
    expected = brute_force(make_edge_case_rows())
    actual = to_multiset(simhash.find_near_duplicates(documents)).elements()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == to_multiset(expected)
    deduped_df = simhash.drop_near_copies(documents)
    assert deduped_df.columns == documents.columns
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        {(cluster_id,) for _, _, cluster_id in expected}
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 4), (4, 16), (1, 4)]
)
def test_splitting_oversized_buckets_preserves_all_edges(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), set()
    for bits in (range(64), range(32), range(20, 44), range(50, 64)):
        centre = rng.getrandbits(64)
        for _ in range(300):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    signed = [
        fingerprint - 2**64 * (fingerprint >= 2**63) for fingerprint in fingerprints
    ]
    df = spark.createDataFrame(pa.table({"fingerprint": signed}))
    adjacency_rows = records(simhash.find_hamming_edges(df, distance, bucket_size))
    actual = {
        frozenset((row["node"], neighbour))
        for row in adjacency_rows
        for neighbour in row["neighbours"]
    }
    assert actual == find_near_duplicate_pairs(signed, distance)


def test_connected_components_of_chains_and_hubs_across_tasks(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(400)] + [(-1, -n) for n in range(2, 400)]
    edges += [tuple(rng.sample(range(1000, 1500), 2)) for _ in range(300)]
    adjacency_lists = pa.table(
        {"node": [a for a, _ in edges], "neighbours": [[b] for _, b in edges]}
    )
    components_df = connected_components(
        spark.createDataFrame(adjacency_lists).repartition(5), edges_per_task=150
    )
    nodes_by_component = {}
    for row in records(components_df):
        nodes_by_component.setdefault(row["component"], set()).add(row["node"])
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, expected.values())
    )


def test_empty_table(spark):
    assert simhash.drop_near_copies(table(spark, [])).collect() == []
