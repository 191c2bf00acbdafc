"""Test exact deduplication against a Python group-by, with and without heavy hitters."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from almoner.llm import queries
from almoner.llm.exact_dedup import (
    drop_copies,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.support import to_multiset, get_executed_plan, generate_text, table

ROWS = [
    *((n, "hot") for n in range(0, 300, 3)),
    *((n, f"text {n % 130}") for n in range(300) if n % 3),
    *[(297, "hot"), (None, "hot"), (400, None), (401, ""), (402, "Hot"), (403, "hot ")],
    *[(None, "no id"), (None, "no id"), (404, "twice"), (404, "twice")],
    *[(405, generate_text("long", 200_000)), (406, generate_text("long", 200_000))],
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda x: -1 if x is None else x, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (member_id, ids[0], len(ids), n == 0, digest)
            for n, member_id in enumerate(ids)
        ]
    return result


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_result_is_independent_of_heavy_hitter_split(spark, counters):
    assert to_multiset(
        find_exact_duplicates(table(spark, ROWS), counters)
    ) == to_multiset(brute_force(ROWS))


def test_query_groups_duplicates_in_parquet_table(spark, tmp_path):
    table(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.exact_dedup(spark, str(tmp_path))) == to_multiset(
        brute_force(ROWS)
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    documents_df = table(spark, ROWS)
    deduplicated_df = drop_copies(documents_df, counters=8)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset(
        (row[0],) for row in brute_force(ROWS) if row[3]
    )
    assert "Union" not in get_executed_plan(deduplicated_df)


def test_finds_heavy_hitter_among_many_rare_digests(spark):
    digest = expr("IF(id % 3 = 0, 'hot', string(id)) AS text_sha256")
    digests_df = spark.range(90_000, numPartitions=3).select(
        col("id").alias("doc_id"), digest
    )
    heavy_hitters_df = find_heavy_hitters(
        digests_df.withColumn("tiebreak", lit(0)), counters=8
    )
    assert to_multiset(
        heavy_hitters_df, "text_sha256", "keep_id", "group_size"
    ) == to_multiset([("hot", 89_997, 30_000)])


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavy_hitter_with_duplicate_ids_keeps_one_row(spark, doc_id):
    rows = [(doc_id, "hot")] * 3_000 + [(n, f"text {n}") for n in range(50)]
    assert to_multiset(
        find_exact_duplicates(table(spark, rows), counters=8)
    ) == to_multiset(brute_force(rows))
    deduplicated_df = drop_copies(table(spark, rows), counters=8)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(set(rows))
    assert "1, Partial" in get_executed_plan(deduplicated_df)


def test_empty_table(spark):
    assert (
        find_exact_duplicates(table(spark, [])).collect()
        == drop_copies(table(spark, [])).collect()
        == []
    )
