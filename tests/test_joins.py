"""Tests for salted joins on skewed data with identical rows."""

from pyspark.sql.functions import spark_partition_id

from almoner.operators.joins import salted_join
from almoner.session import default_settings


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        "id div 16000 AS key", "1 AS part"
    )
    lookup_df = spark.createDataFrame(
        [(0, 1, "right"), (0, 2, "wrong")], ["key", "part", "name"]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, "key", "left", also_on=["part"])
        partition_counts = (
            joined_df.groupBy("name", spark_partition_id()).count().collect()
        )
    assert {row["name"] for row in partition_counts} == {"right"}
    assert sum(row["count"] for row in partition_counts) == 16_000
    assert max(row["count"] for row in partition_counts) <= 8_000
