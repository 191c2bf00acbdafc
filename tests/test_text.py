"""Tests for tokenization, vocabulary encoding and word clouds."""

import pytest
from pyspark.sql.functions import lit, transform

from almoner.functions.text import words
from almoner.operators.vocabulary import Encoder
from almoner.operators.word_cloud import compute_phrase_weights
from almoner.plans import text
from tests.support import make_filing, load, collect_sorted_tuples


def make_missions_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "mission string")


@pytest.mark.parametrize(
    ("mission", "tokens"),
    [
        ("Non-profit, KIDS' camp!", ["nonprofit", "kids", "camp"]),
        ("ÉCOLE\x0b\x0c\r\n2\N{NO-BREAK SPACE}A", ["École", "2\N{NO-BREAK SPACE}a"]),
        (" -- ", []),
        (None, []),
    ],
)
def test_words_normalizes_and_tokenizes(spark, mission, tokens):
    assert (
        make_missions_df(spark, mission).select(words("mission")).first()[0] == tokens
    )


def test_encoder_pads_truncates_and_decodes(spark):
    corpus_df = make_missions_df(spark, "a a b", "a b c", "", "b a b a a")
    encoder = Encoder.fit(corpus_df, n_ids=4, length=4)
    assert encoder.tokens == ("a", "b")
    assert collect_sorted_tuples(
        corpus_df.select(encoder.encode(), encoder.decode(encoder.encode()))
    ) == [
        ([0, 0, 0, 0], ""),
        ([2, 2, 3, 0], "a a b"),
        ([2, 3, 1, 0], "a b [UNK]"),
        ([3, 2, 3, 2], "b a b a"),
    ]


def test_vocabulary_counts_words_beyond_the_sequence_length(spark):
    assert Encoder.fit(
        make_missions_df(spark, "a b b b"), n_ids=3, length=1
    ).tokens == ("b",)


def test_edge_case_tokens_map_to_correct_ids(spark):
    encoder = Encoder(("😀", "\0", "null", "é", "\x7f"), length=1)
    token_ids = transform(lit(list(encoder.tokens)), encoder.id_of)
    assert spark.range(1).select(token_ids).first()[0] == [2, 3, 4, 5, 6]


def test_popularity_is_null_for_a_year_without_rows(spark, data):
    common_words = " ".join("cdefghij")
    data.add(
        "filings",
        [
            make_filing(1, "1", 2010, mission=f"a {common_words}"),
            make_filing(2, "2", 2011, mission=f"b {common_words}"),
        ],
    )
    assert collect_sorted_tuples(text.popularity_change(spark, data.path)) == [
        (10, "b", 0.0, None, None, 1),
        (11, "a", 1.0, None, None, 2),
    ]


def test_word_cloud_merges_plurals_and_keeps_bigrams_and_most_common_spelling(spark):
    corpus_df = make_missions_df(
        spark,
        *["The Red Cross"] * 20,
        *[
            "red cross, YMCA's camp",
            "YMCA. camps of class",
            "ymca camps in 2019",
            "a red, cross",
        ],
        *(f"with the filler{i} of filler{i}b" for i in range(100)),
        *(None, "", "…"),
    )
    stop_words_df = make_missions_df(spark, "THE", "of a", None, "in", "with").toDF(
        "word"
    )
    assert collect_sorted_tuples(
        compute_phrase_weights(corpus_df, stop_words_df, n_terms=6)
    ) == [
        ("Cross", 1, 1, 1 / 21),
        ("Red", 1, 1, 1 / 21),
        ("Red Cross", 2, 21, 1.0),
        ("YMCA", 1, 3, 3 / 21),
        ("camps", 1, 3, 3 / 21),
        ("class", 1, 1, 1 / 21),
    ]


def test_word_cloud_phrases_on_small_dataset(spark, small_dir):
    rows = text.word_cloud_phrases(spark, small_dir).collect()
    terms = {row.term.lower() for row in rows}
    raw_stop_words = load(small_dir, "stop_words")["word"].drop_null().to_pylist()
    stop_words = set(map(str.lower, raw_stop_words))
    assert len(terms) == 200
    assert {row.n_words for row in rows} == {1, 2}
    assert not {word for term in terms for word in term.split()} & stop_words
    assert not terms & {term + "s" for term in terms}
    assert max(row.weight for row in rows) == 1
