"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries in each partition.

A regex pre-tokenizes text into words. Each uncached word is exploded to one row per byte, and a
recursive query joins those rows with the merge table and merges the word's leftmost lowest-rank
pair until none remains. Decoding joins ids with the vocabulary and aggregates them in order.

There are no special tokens. Rows are processed independently with no shuffle, so duplicate rows
and missing document ids need no special handling. Null text encodes to no tokens, and null
``token_ids`` decode to empty bytes.
"""

import base64
import hashlib
import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from pyspark.sql.types import StructType

from almoner.llm.documents import split_batches, utf8
from almoner.llm.splitting import PreTokenizer, build_pre_tokenizer

# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, digits,
# other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_AT_ONCE = 512 << 10
_TOKENS_PER_BATCH = 256 << 10
_REMEMBERED_WORDS = 400_000

# The query runs one iteration per merge, so its cost is quadratic in word length. By default,
# longer words (such as a line of a thousand dashes) use an equivalent heap-based implementation.
MAX_SQL_WORD_LENGTH = 256

# Each row holds a token and the next token. A merge drops the row of the pair's left token,
# writes the merged token to the row of the right one, and shifts later positions down by one.
_MERGE_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, position, token, following, false AS settled FROM spelled
    UNION ALL
    SELECT word,
           position - coalesce(position > chosen, false)::INTEGER,
           if(position = chosen + 1, rank, token),
           if(position = chosen - 1, rank, following),
           rank IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, min(rank) AS rank, arg_min(position, (rank::BIGINT << 32) + position) AS chosen
        FROM tokens JOIN merges USING (token, following)
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM chosen
)
SELECT list(token ORDER BY position) FROM tokens WHERE settled GROUP BY word ORDER BY word
"""

_DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS n_known
FROM encoded JOIN vocabulary USING (token)
GROUP BY text
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules. Their size does not depend on the corpus.

    Words of up to ``longest_queried_word`` bytes are merged in SQL; None means no limit. This
    setting does not affect the resulting token ids.
    """

    tokens: pa.Table
    merges: pa.Table
    splitter: PreTokenizer
    longest_queried_word: int | None = MAX_SQL_WORD_LENGTH

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary with ranks as ids. Any two tokens that concatenate to a token may merge."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        tokens = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        merge_table = pa.table(columns, ["token", "following", "rank"])
        return cls(tokens, merge_table, build_pre_tokenizer(pattern))

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        fields = Path(path).read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return cls.from_ranks(ranks, pattern)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode ``text`` into ``token_ids``, passing through the ``keep`` columns."""
    texts = documents.select(*keep, utf8())
    return _map_with_codec(
        texts,
        vocabulary,
        "token_ids array<int>",
        lambda codec, arr: [codec.encode(arr)],
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes, alongside the ``keep`` columns. Unknown ids fail."""
    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
    return _map_with_codec(
        df.select(*keep, ids),
        vocabulary,
        "decoded binary",
        lambda codec, arr: [codec.decode(arr)],
    )


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Encode and decode in one pass, returning ``n_tokens``, ``ids_sha256`` and ``decoded``.

    The digest is computed over the ids as little-endian 32-bit integers. ``token_ids`` is
    appended if ``with_ids`` is true.
    """

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        ids_per_text = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        digests = pa.array(
            [hashlib.sha256(text_ids).hexdigest() for text_ids in ids_per_text]
        )
        results = [ids.value_lengths().cast(pa.int64()), digests, codec.decode(ids)]
        return [*results, ids] if with_ids else results

    output_ddl = "n_tokens bigint, ids_sha256 string, decoded binary"
    if with_ids:
        output_ddl += ", token_ids array<int>"
    return _map_with_codec(
        documents.select(*keep, utf8()), vocabulary, output_ddl, encode_and_decode
    )


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, output_ddl: str, func: Callable
) -> DataFrame:
    """Replace the last column with the ``output_ddl`` columns returned by ``func(codec, column)``."""
    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(output_ddl).fields]
    )
    input_col = df.columns[-1]
    output_cols = schema.names
    batch_size = _TOKENS_PER_BATCH if input_col == "token_ids" else _BYTES_AT_ONCE

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
            codec = _Codec(connection, vocabulary)
            for batch in split_batches(batches, input_col, batch_size):
                yield pa.record_batch(
                    [*batch.columns[:-1], *func(codec, batch[input_col])], output_cols
                )
        # The Python worker is reused for other tasks and would otherwise retain this task's memory.
        del codec
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


class _Codec:
    """Encodes and decodes Arrow arrays on one DuckDB connection, caching token ids per word."""

    def __init__(
        self, connection: duckdb.DuckDBPyConnection, vocabulary: Vocabulary
    ) -> None:
        self._database = connection
        self._tokens = vocabulary.tokens
        self._splitter = vocabulary.splitter
        self._longest_queried = vocabulary.longest_queried_word or math.inf
        self._ranks = dict(
            zip(*self._tokens.select(["bytes", "token"]).to_pydict().values())
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        connection.from_arrow(vocabulary.merges).create("merges")
        connection.from_arrow(self._tokens).select("token, hex(bytes) AS hex").create(
            "vocabulary"
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._splitter.split(texts.cast(pa.binary()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten()
        text_indices = np.arange(len(ids), dtype=np.int32)
        encoded = {
            "text": np.repeat(text_indices, ids.value_lengths()),
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        decoded = self._query(_DECODE_SQL, encoded=pa.table(encoded))
        if decoded["n_known"].to_numpy().sum() < len(tokens):
            raise ValueError("some token ids are not in the vocabulary")
        ordered_bytes = decoded["bytes"].take(
            pc.index_in(text_indices, decoded["text"])
        )
        return ordered_bytes.cast(pa.binary()).fill_null(b"").combine_chunks()

    def _forget(self) -> None:
        """Reset the cache to the single-token words, which are never split."""
        self._words = self._tokens["bytes"].combine_chunks()
        offsets = np.arange(len(self._words) + 1, dtype=np.int32)
        self._ids = pa.ListArray.from_arrays(
            offsets, self._tokens["token"].combine_chunks()
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > len(self._tokens) + _REMEMBERED_WORDS:
            self._forget()
        is_requested = pc.is_in(self._words, words)
        cached_words = self._words.filter(is_requested)
        cached_ids = self._ids.filter(is_requested)

        new_words = words.filter(pc.invert(pc.is_in(words, cached_words)))
        is_long = pc.greater(pc.binary_length(new_words), self._longest_queried)
        short_words = new_words.filter(pc.invert(is_long))
        long_words = new_words.filter(is_long)
        long_ids = [
            _contract_by_heap(word, self._ranks) for word in long_words.to_pylist()
        ]
        new_ids = [self._contract(short_words), pa.array(long_ids, _TOKEN_IDS_TYPE)]

        self._words = pa.concat_arrays([self._words, short_words, long_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        indices = pc.index_in(
            words, pa.concat_arrays([cached_words, short_words, long_words])
        )
        return pa.concat_arrays([cached_ids, *new_ids]).take(indices)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        tokens = self._byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        byte_rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "position": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        return (
            self._query(_MERGE_SQL, spelled=pa.table(byte_rows))[0]
            .cast(_TOKEN_IDS_TYPE)
            .combine_chunks()
        )

    def _query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()


def _contract_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until none remains, in O(n log n) time."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(start: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            if start in start_by_end:
                push_candidate(start_by_end[start], end)
            if end in end_by_start:
                push_candidate(start, end_by_start[end])
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
