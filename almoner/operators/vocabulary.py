"""Build a frequency-ranked vocabulary and encode texts as fixed-length sequences of token ids."""

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    concat,
    crc32,
    desc,
    explode,
    expr,
    lit,
    transform,
)

from almoner.functions.literals import nested_lit
from almoner.functions.text import leading_words, words
from almoner.operators.ranking import top_rows

PADDING_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2
UNKNOWN_TOKEN = "[UNK]"

_WORDS_PER_SLOT = 8


def rank_words(texts: DataFrame, n_ids: int, column: str = "mission") -> DataFrame:
    """Return the most frequent words in the untruncated texts, with ``token_id`` and count ``n``.

    Two of the ``n_ids`` are reserved. Ties in frequency are broken by descending code point
    order.
    """
    counts = (
        texts.select(explode(words(column)).alias("token")).groupBy("token").count()
    )
    ranked = top_rows(
        counts, n_ids - FIRST_WORD_ID, [desc("count"), desc("token")], "rank"
    )
    return ranked.selectExpr(
        f"rank + {FIRST_WORD_ID - 1} AS token_id", "token", "count AS n"
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as ``length`` token ids and decodes them, using native column expressions.

    The vocabulary size is bounded by a parameter rather than by the data, so the vocabulary can be
    inlined in the query plan. Encoding needs no join or shuffle and also works in streaming queries.
    """

    tokens: tuple[str, ...]
    length: int

    @classmethod
    def fit(
        cls, texts: DataFrame, n_ids: int, length: int, column: str = "mission"
    ) -> "Encoder":
        ranked = sorted(rank_words(texts, n_ids, column).collect())
        return cls(tuple(row.token for row in ranked), length)

    @property
    def n_ids(self) -> int:
        return FIRST_WORD_ID + len(self.tokens)

    def id_of(self, word: Column) -> Column:
        """Look up a word's id by exact match, falling back to ``UNKNOWN_ID``."""
        # Map lookups in Spark are linear scans, so hash the words into many small buckets.
        buckets = [{} for _ in range(0, self.n_ids, _WORDS_PER_SLOT)]
        for token_id, token in enumerate(self.tokens, FIRST_WORD_ID):
            buckets[zlib.crc32(token.encode()) % len(buckets)][token] = token_id
        bucket = nested_lit(buckets, "array<map<string, int>>")[
            (crc32(word) % len(buckets)).cast("int")
        ]
        return coalesce(bucket[word], lit(UNKNOWN_ID))

    def word_ids(self, text: Column | str = "mission") -> Column:
        """Return a text's token ids, truncated to ``length`` and without padding."""
        return transform(leading_words(text, self.length), self.id_of)

    def encode(self, text: Column | str = "mission") -> Column:
        """Encode a text as exactly ``length`` token ids, padded on the right."""
        padding = array_repeat(lit(PADDING_ID), self.length)
        return F.slice(concat(self.word_ids(text), padding), 1, self.length)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, dropping padding."""
        id_to_token = nested_lit([None, UNKNOWN_TOKEN, *self.tokens], "array<string>")
        return array_join(transform(ids, lambda token_id: id_to_token[token_id]), " ")


def term_frequencies(encoded: DataFrame, key: str = "ein") -> DataFrame:
    """Return one row per text and distinct ``token_id``, with its relative frequency in ``ids``."""
    distinct_tokens = encoded.selectExpr(
        key, "ids", "explode_outer(array_distinct(ids)) AS token_id"
    )
    count_sql = "size(ids) - size(array_remove(ids, token_id))"
    return distinct_tokens.selectExpr(
        key, "token_id", f"({count_sql}) / size(ids) AS token_share"
    )


def with_next_ids(encoded: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``input_ids`` and next-token ``target_ids``, shifted by one position."""
    shifted = {
        "input_ids": expr("slice(ids, 1, size(ids) - 1)"),
        "target_ids": expr("slice(ids, 2, size(ids) - 1)"),
    }
    return encoded.withColumns(shifted).drop("ids")
