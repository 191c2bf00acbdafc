"""Compute the terms and weights for a word cloud. Rendering is left to a charting tool."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from almoner.functions.text import words
from almoner.storage import materialize

# A bigram counts as a phrase when its log-likelihood ratio exceeds this threshold.
PHRASE_THRESHOLD = 30.0

# A word is letters and digits with inner apostrophes or hyphens. Other non-whitespace characters
# are tokens too, so that bigrams never span punctuation.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:['-][\p{L}\p{M}\p{N}]++)*+|[^\s\p{Z}]"


def compute_word_weights(
    texts: DataFrame, stop_words: DataFrame, n_terms: int
) -> DataFrame:
    """Return weights for the most frequent normalized words, excluding stop words and numbers."""
    stop_tokens = stop_words.select(explode(words("word")).alias("word"))
    counts = (
        texts.select(explode(words("mission")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    filtered_counts = counts.where(col("word").rlike(r"\D")).join(
        stop_tokens, "word", "left_anti"
    )
    return _top_weighted_terms(filtered_counts, "word", n_terms)


def compute_phrase_weights(
    texts: DataFrame,
    stop_words: DataFrame,
    n_terms: int,
    threshold: float = PHRASE_THRESHOLD,
) -> DataFrame:
    """Return weights for the top words and two-word phrases, each in its most frequent spelling.

    A plural ending in -s is merged into its singular if that also occurs. A bigram is a phrase when
    its words co-occur far more often than expected by chance (Dunning, 1993), and its count is
    then subtracted from the counts of both words.

    The texts are scanned once. All later steps operate on counts of distinct terms.
    """
    spellings = materialize(_count_spellings(texts, stop_words))
    terms = materialize(_merge_variants(spellings))
    unigrams = terms.where("NOT contains(key, ' ')")
    n_words = unigrams.agg(F.sum("n")).first()[0] or 0

    phrases = (
        terms.where("contains(key, ' ')")
        .select("*", posexplode(split("key", " ")).alias("side", "word"))
        .join(
            unigrams.selectExpr(
                "explode(forms) AS word", "key AS member", "n AS n_word"
            ),
            "word",
        )
        .groupBy("key", "term", "n")
        .agg(
            expr("array(min_by(member, side), max_by(member, side)) AS members"),
            expr("min_by(n_word, side) AS n_first"),
            expr("max_by(n_word, side) AS n_second"),
        )
        .where(
            _collocation_score(col("n"), col("n_first"), col("n_second"), n_words)
            > threshold
        )
    )
    # Emit a positive count for each phrase and a negative count for both of its words.
    count_deltas = phrases.selectExpr(
        """stack(3, key, term, n, members[0], string(NULL), -n, members[1], string(NULL), -n)
           AS (key, term, n)"""
    )
    adjusted_counts = (
        unigrams.select("key", "term", "n")
        .unionByName(count_deltas)
        .groupBy("key")
        .agg(F.max("term").alias("term"), F.sum("n").alias("n"))
        .where("n > 0")
        .selectExpr("term", "IF(contains(key, ' '), 2, 1) AS n_words", "n")
    )
    return _top_weighted_terms(adjusted_counts, "term", n_terms)


def _tokens(column: str) -> Column:
    """Tokenize text into words and punctuation, preserving case and stripping possessives."""
    cleaned = regexp_replace(replace(col(column), lit("’"), lit("'")), r"\b'[sS]\b", "")
    return regexp_extract_all(cleaned, lit(_TOKEN_PATTERN), 0)


def _count_spellings(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count case-sensitive unigrams and bigrams that contain no stop word."""
    stop_tokens = stop_words.select(explode(_tokens("word")).alias("word")).selectExpr(
        "lower(word) AS stop_word"
    )
    word_tokens = transform(
        _tokens("mission"), lambda token: when(token.rlike(r"\p{L}"), token)
    )
    bigrams = (
        texts.select(word_tokens.alias("words"))
        .selectExpr(
            "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (first, second)"
        )
        .where("first IS NOT NULL")
        .groupBy("first", "second")
        .agg(F.count("*").alias("n"))
        .join(stop_tokens, expr("lower(first) = stop_word"), "left_anti")
        .join(
            stop_tokens.distinct(),
            expr("lower(nvl(second, first)) = stop_word"),
            "left",
        )
    )
    bigram_sql = "IF(stop_word IS NULL, first || ' ' || second, NULL)"
    return (
        bigrams.selectExpr(f"explode(array(first, {bigram_sql})) AS term", "n")
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )


def _merge_variants(spellings: DataFrame) -> DataFrame:
    """Merge case variants, then plurals, under a lowercase ``key``.

    ``forms`` lists the one or two lowercase forms that were merged.
    """
    most_frequent = F.min(struct((-col("n")).alias("rarity"), "term")).alias(
        "commonest"
    )
    forms = spellings.groupBy(lower("term").alias("form")).agg(
        most_frequent, F.sum("n").alias("n")
    )
    # A singular and its plural share a stem. A plural with no matching singular keeps its own key.
    stem = regexp_replace("form", r"(?<=[^s ])s\z", "")
    return forms.groupBy(stem.alias("stem")).agg(
        expr("min(form) AS key"),
        expr("array_distinct(array(min(form), max(form))) AS forms"),
        expr("min(commonest).term AS term"),
        expr("sum(n) AS n"),
    )


def _collocation_score(
    n_both: Column, n_first: Column, n_second: Column, n_total: int
) -> Column:
    """Return a bigram's 2x2 contingency log-likelihood ratio, or 0 unless positively associated."""

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(coalesce(count * log(count), lit(0.0)) for count in counts)

    n_neither = n_total - n_first - n_second + n_both
    cells = sum_x_log_x(n_both, n_first - n_both, n_second - n_both, n_neither)
    marginals = sum_x_log_x(n_first, n_total - n_first, n_second, n_total - n_second)
    ratio = 2 * (cells - marginals + sum_x_log_x(lit(n_total)))
    return when(n_both / n_first > n_second / max(n_total, 1), ratio).otherwise(0.0)


def _top_weighted_terms(counts: DataFrame, term_column: str, n_terms: int) -> DataFrame:
    """Return the ``n_terms`` most frequent terms, with weights normalized by the highest count."""
    top_terms = counts.orderBy(desc("n"), term_column).limit(n_terms)
    return top_terms.withColumn(
        "weight", col("n") / F.max("n").over(Window.partitionBy())
    )
