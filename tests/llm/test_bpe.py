"""Test byte-pair encoding against tiktoken and check that round trips are lossless."""

import hashlib
import random
import struct
import sys
from dataclasses import replace

import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from almoner.llm import bpe, queries
from tests.llm.support import to_multiset, generate_text, read_table_rows, table
from tests.support import records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\ttab\r\n end  ",
    "it's we'll I'M 'quoted'",
    "<|endoftext|>",
    "naïve 東京 🙂🙂   \x1c\x85 é \x00 ١٢٣",
    "a" * 255,
    " " + "a" * 256,
    "-" * 50_000,
    "".join(random.Random(1).choices("acgt", k=20_000)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


def build_tokenizer(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {row["bytes"]: row["token"] for row in vocabulary.tokens.to_pylist()}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_documents_match_tiktoken_and_round_trip(spark, small_dir, vocabulary):
    encode = build_tokenizer(vocabulary).encode_ordinary
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        expected
    )


def test_encode_then_decode_preserves_edge_case_and_long_texts(spark, vocabulary):
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 400_000)]))
    rows += [(None, "no id"), (1, "twice"), (1, "twice")]
    encoded_df = bpe.encode(table(spark, rows), vocabulary)
    encode = build_tokenizer(vocabulary).encode_ordinary
    actual = to_multiset(
        (row["doc_id"], tuple(row["token_ids"])) for row in records(encoded_df)
    )
    assert actual == to_multiset(
        (doc_id, tuple(encode(text or ""))) for doc_id, text in rows
    )
    decoded = to_multiset(bpe.decode(encoded_df, vocabulary))
    assert decoded == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark, vocabulary):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    letters = regex.findall(r"[\p{L}\p{N}]", all_chars)[::37]
    rows = list(enumerate(f"{letter}'s 1{letter}'t" for letter in letters))
    actual = records(bpe.encode(table(spark, rows), vocabulary).orderBy("doc_id"))
    encode = build_tokenizer(vocabulary).encode_ordinary
    assert [row["token_ids"] for row in actual] == [encode(text) for _, text in rows]


def test_merges_leftmost_lowest_rank_pair_first_with_shuffled_ranks(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 20)
    monkeypatch.setattr(bpe, "_BYTES_AT_ONCE", 2_000)
    rng = random.Random(7)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(50)})
    rng.shuffle(tokens)
    shuffled_vocab = bpe.Vocabulary.from_ranks(
        BYTE_RANKS | {token: 256 + n for n, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("ab", k=n)) for n in [*range(1, 40), 300, 900] * 6]
    actual = records(
        bpe.encode(table(spark, list(enumerate(texts))), shuffled_vocab).orderBy(
            "doc_id"
        )
    )
    expected = map(build_tokenizer(shuffled_vocab).encode_ordinary, texts)
    assert [row["token_ids"] for row in actual] == list(expected)


def test_long_words_match_tiktoken_without_heap_fallback(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "_contract_by_heap", None)
    texts = ["-" * 700, "".join(random.Random(1).choices("acgt", k=900))]
    query_only_vocab = replace(vocabulary, longest_queried_word=None)
    actual = records(
        bpe.encode(table(spark, list(enumerate(texts))), query_only_vocab).orderBy(
            "doc_id"
        )
    )
    assert [row["token_ids"] for row in actual] == build_tokenizer(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    byte_vocab = bpe.Vocabulary.from_ranks(BYTE_RANKS)
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(104, 105)), (3, array(999)) t(doc_id, token_ids)"
    )
    assert to_multiset(
        bpe.decode(ids_df.where("doc_id < 3"), byte_vocab)
    ) == to_multiset([(1, b""), (2, b"hi")])
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(ids_df, byte_vocab).collect()


def test_empty_table(spark, vocabulary):
    assert bpe.round_trip(table(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})
