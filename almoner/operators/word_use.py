"""Word frequencies in mission statements and their trends over time."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from almoner.functions.literals import nested_lit
from almoner.functions.text import leading_words, words
from almoner.operators.vocabulary import FIRST_WORD_ID, PADDING_ID, Encoder

# A frequent-items sketch that tracks k items has an error of at most (factor / k) * total count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 64


def count_mentions(panel: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the missions containing each vocabulary word per tax year, along with the yearly total.

    Every mission is also counted once under the padding id, which yields the totals in the
    same pass. Each window partition has only one row per id.
    """
    distinct_ids = array_union(encoder.word_ids(), array(lit(PADDING_ID)))
    return (
        panel.select("tax_year", explode(distinct_ids).alias("token_id"))
        .groupBy("tax_year", "token_id")
        .agg(count("*").alias("n_missions"))
        .withColumn("n_total", F.max("n_missions").over(Window.partitionBy("tax_year")))
    )


def compute_popularity(panel: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute the fraction of missions containing each vocabulary word that occurs in a tax year."""
    return (
        count_mentions(panel, encoder)
        .where(col("token_id") >= FIRST_WORD_ID)
        .select(
            "tax_year",
            encoder.decode(array("token_id")).alias("token"),
            "n_missions",
            "n_total",
            expr("n_missions / n_total AS popularity"),
        )
    )


def compare_years(
    panel: DataFrame, encoder: Encoder, start_year: int, end_year: int, token_ids: range
) -> DataFrame:
    """Rank the words in ``token_ids`` by relative change in popularity, largest decline first."""
    mentions = count_mentions(
        panel.where(col("tax_year").isin(start_year, end_year)), encoder
    )
    requested_ids = panel.sparkSession.range(
        token_ids.start, min(token_ids.stop, encoder.n_ids), numPartitions=1
    ).selectExpr("int(id) AS token_id")

    # The aggregation leaves one row per vocabulary id, so unpartitioned windows are safe.
    counts = (
        mentions.unionByName(requested_ids, allowMissingColumns=True)
        .groupBy("token_id")
        .agg(
            expr(f"sum(IF(tax_year = {start_year}, n_missions, 0)) AS n_before"),
            expr(f"sum(IF(tax_year = {end_year}, n_missions, 0)) AS n_after"),
        )
        .withColumns(
            {
                "earlier": expr("try_divide(n_before, max(n_before) OVER ())"),
                "later": expr("try_divide(n_after, max(n_after) OVER ())"),
            }
        )
    )
    # The yearly totals do not affect the ordering. 25 decimal places distinguish any two unequal
    # count ratios, whereas floating-point error in doubles would also separate equal ones.
    ratio_sql = (
        "try_divide(CAST(n_after AS decimal(24, 12)), CAST(n_before AS decimal(12, 0)))"
    )
    exact_ratio = expr(f"IF(later IS NOT NULL, {ratio_sql}, NULL)")
    rank_window = Window.orderBy(exact_ratio.asc_nulls_last(), "token_id")
    return counts.where(
        col("token_id").between(token_ids.start, token_ids.stop - 1)
    ).select(
        "token_id",
        encoder.decode(array("token_id")).alias("token"),
        col("earlier").alias(f"popularity_{start_year}"),
        col("later").alias(f"popularity_{end_year}"),
        expr("try_divide(later - earlier, earlier) AS relative_change"),
        row_number().over(rank_window).alias("change_rank"),
    )


def compute_term_trends(
    panel: DataFrame, terms: Sequence[str], years: range, length: int
) -> DataFrame:
    """Compute the fraction of missions containing each term: one row per year, one column per term."""
    all_years = panel.sparkSession.range(years.start, years.stop, numPartitions=1)
    matched_terms = panel.where(
        col("tax_year").between(years.start, years.stop - 1)
    ).select(
        "tax_year",
        array_intersect(
            leading_words("mission", length), nested_lit(terms, "array<string>")
        ).alias("terms"),
    )
    shares = [
        avg(array_contains("terms", term).cast("int")).alias(term) for term in terms
    ]
    return (
        matched_terms.unionByName(
            all_years.selectExpr("int(id) AS tax_year"), allowMissingColumns=True
        )
        .groupBy("tax_year")
        .agg(*shares)
    )


def frequent_words(texts: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Estimate counts for every word that makes up at least ``min_share`` of all occurrences.

    Counts are accurate to within ``max_error`` as a fraction of all occurrences, and slightly rarer
    words may be included. Each task keeps a fixed-size sketch, so the long tail of rare words is
    never shuffled. Sketches are merged in two stages.
    """
    max_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    threshold = min_share - max_error
    top_k = min(max_tracked, math.ceil(1 / (threshold - max_error)))
    merge_group = spark_partition_id() % _SKETCH_MERGE_GROUPS
    return (
        texts.select(merge_group.alias("group"), "mission")
        .select("group", explode(words("mission")).alias("token"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(token, {max_tracked}) AS top"),
            count("*").alias("n"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(top, {max_tracked}) AS top"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(top, {top_k})) AS (token, n_estimate)",
            "n_total",
        )
        .where(col("n_estimate") >= col("n_total") * threshold)
    )
