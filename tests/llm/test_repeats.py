"""Test data skew: when duplicates of one row are half of a table, no task may get most of them."""

from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    replace,
    spark_partition_id,
    when,
)

from almoner.llm import mixing, pii, warc
from almoner.llm.line_dedup import remove_repeated_lines
from almoner.llm.repeats import MAX_ROWS_PER_KEY, salt_duplicates
from almoner.llm.simhash import drop_near_copies
from almoner.llm.substring_dedup import remove_repeated_passages
from almoner.session import default_settings
from tests.llm.support import to_multiset

N_REPEATS = 12_000
REPEATED_ID = 1

# The email address is synthetic.
SHARED_TEXT = "one line\nanother line\nme@mail.example"
REPEATED_TEXT = f"{SHARED_TEXT}\nend"


@pytest.fixture
def documents(spark) -> Iterator[DataFrame]:
    """Yield a skewed table in which every other row has the same ID and text.

    Document 0 contains most of that text. Each remaining document is one unique word.
    """
    row_id = col("id")
    is_duplicate = row_id % 2 == 1
    unique_text = when(row_id == 0, SHARED_TEXT).otherwise(
        concat(lit("w"), F.hex(row_id))
    )
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, conf_overrides):
        yield spark.range(0, 2 * N_REPEATS, numPartitions=16).select(
            when(is_duplicate, REPEATED_ID).otherwise(row_id).alias("doc_id"),
            when(is_duplicate, REPEATED_TEXT).otherwise(unique_text).alias("text"),
            lit("web").alias("source"),
        )


def get_distributed_result(df: DataFrame, *columns: str) -> tuple:
    """Return the values all duplicates share, asserting no row loss and no dominant partition."""
    rows = to_multiset(
        df.withColumn("task", spark_partition_id()), "doc_id", "task", *columns
    )
    duplicates = [row[1:] for row in rows.elements() if row[0] == REPEATED_ID]
    assert rows.total() == 2 * N_REPEATS and len(duplicates) == N_REPEATS
    assert max(Counter(row[0] for row in duplicates).values()) <= N_REPEATS / 2
    (shared_values,) = {row[1:] for row in duplicates}
    return shared_values


def test_only_frequent_rows_are_salted_regardless_of_partitioning(spark):
    rows = (
        [(1, "often")] * 2500 + [(1, "same tag")] + [(2, "seldom")] * MAX_ROWS_PER_KEY
    )
    expected = [(1, "often", n or None) for n in range(2500)] + [
        (*row, None) for row in rows[2500:]
    ]
    df = spark.createDataFrame(rows, "tag bigint, text string")
    for n_partitions in (1, 5):
        assert to_multiset(
            salt_duplicates(df.repartition(n_partitions))
        ) == to_multiset(expected)


def test_substring_dedup(documents):
    deduped_df = remove_repeated_passages(documents, window=3)
    assert get_distributed_result(deduped_df, "text", "n_removed") == ("end", 5)


def test_line_dedup(documents):
    assert get_distributed_result(
        remove_repeated_lines(documents), "text", "n_removed"
    ) == ("end", 3)


def test_pii_detection(spark, documents):
    seeds = spark.createDataFrame(
        [("EMP-00001", "badge")], "instance string, kind string"
    )
    with_badge_df = documents.withColumn(
        "text", replace("text", lit("end"), lit("EMP-00001"))
    )
    detected_df = pii.detect_pii(with_badge_df, seeds)
    kinds_df = detected_df.withColumn("kinds", array_join("spans.kind", " "))
    assert get_distributed_result(kinds_df, "kinds") == ("email badge",)


def test_mixing(documents):
    mixed_df = mixing.plan_mix(documents, lit(1)).documents(documents)
    assert get_distributed_result(mixed_df, "text") == (REPEATED_TEXT,)


def test_warc_round_trip(documents, output):
    pages = documents.selectExpr(
        "doc_id AS page_id", "source AS url", "repeat('<p>', 50) AS html"
    )
    records_df = warc.read_records(warc.write_archives(pages, output), output)
    renamed_df = records_df.withColumnRenamed("page_id", "doc_id")
    assert get_distributed_result(renamed_df, "record_type", "refers_to") == (
        "revisit",
        0,
    )


def test_near_dedup_keeps_one_duplicate(documents):
    assert to_multiset(drop_near_copies(documents), "doc_id")[REPEATED_ID,] == 1
