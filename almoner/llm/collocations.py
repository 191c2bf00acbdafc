"""Find collocations: phrases whose words co-occur far more often than expected by chance.

Each language is treated as a separate corpus, and a null ``lang`` becomes "und". Phrase counts
come from ``suffix_trees``. Null text is treated as an empty string, and duplicate rows are
counted. Ids and other columns are ignored, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from almoner.llm.suffix_trees import SUFFIXES_PER_GROUP, count_phrases
from almoner.operators.joins import salted_join
from almoner.session import shuffle_partitions
from almoner.storage import materialize, scratch_space

MAX_WORDS = 5
MIN_COUNT = 100
DEFAULT_TOP_N = 2_000

# The final ranking for a language merges the top phrases from at most this many salt buckets.
_MAX_SALT_BUCKETS = 256

# Decimals keep the products exact beyond 64 bits.
_SCORE_SQL = (
    "(CAST(a AS decimal(38, 0)) * n * 1000) div (CAST(l AS decimal(38, 0)) * r)"
)


def find_collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    subsumption_percent: int = 100,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    ``a`` is the phrase count and ``n`` the language's total word count. Each split of the phrase
    has two parts with counts ``l`` and ``r``, and ``score`` = floor(1000 * a * n / (l * r)). The
    lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer
    frequent phrase containing it accounts for at least ``subsumption_percent`` of its occurrences.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase needs at least two words and one occurrence")
    with scratch_space() as persist:
        counts = persist(
            count_phrases(documents, max_words, min_count, suffixes_per_group)
        )
        splits = persist(_get_split_counts(counts))
        min_score_split = F.min(
            struct(expr(_SCORE_SQL).alias("score"), "k", "l", "r")
        ).alias("cut")
        scored = splits.groupBy("lang", "phrase", "a", "n").agg(min_score_split)
        subphrases = splits.selectExpr(
            "lang", "a", "stack(2, head, l, rest, r) AS (phrase, count)"
        )
        subsumed = subphrases.where(
            100 * col("a") >= subsumption_percent * col("count")
        )
        join_keys = ["lang", "phrase"]
        collocations = scored.join(
            subsumed.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return materialize(
            collocations.select(*join_keys, "a", "cut.l", "cut.r", "n", "cut.score")
        )


def top_n_per_language(
    collocations: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``top_n`` phrases per language, with their ``rank``.

    Phrases are ordered by descending score, descending count, then byte order. The top phrases
    are first selected within each salt bucket, so no single task has to sort an entire language.
    """

    def top_n_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(window))
        return ranked.where(col("rank") <= top_n)

    n_buckets = min(shuffle_partitions(collocations.sparkSession), _MAX_SALT_BUCKETS)
    salt = pmod(xxhash64("phrase"), lit(n_buckets))
    candidates = top_n_per_group(
        collocations.withColumn("share", salt), "lang", "share"
    )
    return top_n_per_group(candidates, "lang").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


def _get_split_counts(counts: DataFrame) -> DataFrame:
    """Split each phrase at every word offset ``k`` into ``head`` and ``rest``, and join all counts."""
    phrases = counts.where("contains(phrase, ' ')").withColumn(
        "words", split("phrase", " ")
    )
    splits = phrases.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    ).selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "k",
        "substring_index(phrase, ' ', k) AS head",
        "substring_index(phrase, ' ', k - size(words)) AS rest",
    )
    joined = splits
    for part_col, count_col in (("head", "l"), ("rest", "r")):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        joined = salted_join(
            joined, part_counts, part_col, "inner", keys=splits, also_on=["lang"]
        )
    corpus_sizes = counts.where("phrase = ''").selectExpr("lang", "count AS n")
    return salted_join(joined, corpus_sizes, "lang", "inner", keys=splits)
