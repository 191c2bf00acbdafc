"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

A word is removed if it lies in a window of consecutive words that also occurs in a document with
a smaller id. Windows are matched against the original input, not the deduplicated text.

1. Every window has an anchor (minimizer), the lowest hash of its word n-grams. Consecutive windows
   with the same anchor form a run, and only runs with a repeated anchor remain candidates.
2. Digests confirm which of these runs are exact duplicates, and then which individual windows are.
3. Documents are hash-partitioned into shards of a few megabytes. The confirmed passages are
   extracted from the earlier documents and sent to the shards that need them, once per shard.
4. Each shard compiles its passages into a word-level automaton and streams all its documents
   through it. Only exact matches found by the automaton are removed.

Automaton size therefore scales with the shard rather than the corpus, and texts are shuffled once.

Rows with equal or null ids do not count as earlier than each other, so duplicate rows get the same
result; heavily duplicated rows are salted across shards. Repeats within one document are kept
unless they also occur in an earlier document. A null text has no words, other columns are ignored,
and an empty input gives an empty result.
"""

import math
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm.documents import ROW_KEY, doc_id, row_key_columns, utf8
from almoner.llm.occurrences import add_earlier_occurrence
from almoner.llm.repeats import salt_duplicates
from almoner.operators.joins import salted_join
from almoner.session import shuffle_partitions
from almoner.storage import materialize, working_copy

WINDOW_WORDS = 50
SHARD_BYTES = 2 << 20

_MIN_SHARDS_PER_TASK = 4

# Estimated row size excluding the text, so that a shard of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 32

# Longer passages are split into overlapping patterns. An automaton is built and freed
# recursively, so a pattern of a million words would overflow the stack.
_WINDOWS_PER_PATTERN = 512
_SHARDS_PER_REQUEST = 4096

_WINDOW_RUN_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "tag": pa.int64(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
        "anchor": pa.int64(),
        "digest": pa.int64(),
    }
)
_WINDOW_SCHEMA = _WINDOW_RUN_SCHEMA.append(pa.field("starts", pa.list_(pa.int32())))
_PASSAGE_SCHEMA = pa.schema(
    {"shards": pa.list_(pa.int32()), "rank": pa.int64(), "words": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, ``removed`` per row.

    ``removed`` lists ranges of word positions, end exclusive. Each word is removed together with
    its trailing whitespace; the rest of the text is unchanged.
    """
    rows = documents.select(doc_id(), *row_key_columns(), utf8())
    with working_copy(rows.select("tag", octet_length("text").alias("size"))) as sizes:
        n_bytes = (
            sizes.agg(F.sum("size") + count("*") * _ROW_OVERHEAD_BYTES).first()[0] or 0
        )
        texts = salt_duplicates(rows, sizes).withColumn("tag", xxhash64("tag", "copy"))
    texts = texts.drop("copy")
    n_tasks = shuffle_partitions(documents.sparkSession)
    n_shards = max(math.ceil(n_bytes / shard_bytes), _MIN_SHARDS_PER_TASK * n_tasks)
    shard = pmod("tag", lit(n_shards)).cast("int")

    def apply_per_shard(
        func: Callable, orders: DataFrame, output_schema: pa.Schema
    ) -> DataFrame:
        cogrouped = (
            texts.withColumn("shard", shard)
            .groupBy("shard")
            .cogroup(orders.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, window),
            from_arrow_schema(output_schema),
        )

    runs = _find_repeated_window_runs(texts, window)
    unresolved_runs = runs.where("earlier IS NULL AND has_variants").withColumn(
        "shard", shard
    )
    windows = apply_per_shard(
        _expand_windows, unresolved_runs.drop("earlier"), _WINDOW_SCHEMA
    )
    windows = add_earlier_occurrence(windows, ["anchor", "digest"], ["rank"])
    windows = windows.withColumn("start", explode("starts")).drop("starts")
    duplicates = (
        runs.drop("has_variants").unionByName(windows).where("earlier IS NOT NULL")
    )
    passages = apply_per_shard(
        _extract_passages, _build_passage_requests(duplicates, shard), _PASSAGE_SCHEMA
    )
    passages_by_shard = passages.select(
        explode("shards").alias("shard"), "rank", "words"
    )
    deduplicated = apply_per_shard(_search_shard, passages_by_shard, _RESULT_SCHEMA)
    return deduplicated.withColumn("text", col("text").cast("string"))


def _find_repeated_window_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return runs whose anchor occurs in several documents, with an ``earlier`` duplicate if any.

    ``has_variants`` is true if the anchor also occurs in runs with a different digest, which may
    still share individual windows with this one.
    """

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs_per_row = [
                _compute_window_runs(text.as_py(), window) for text in batch["text"]
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [row_runs.shape[1] for row_runs in runs_per_row]
            )
            columns = [
                *batch.select(ROW_KEY).take(row_indices).columns,
                *np.hstack(runs_per_row),
            ]
            yield pa.record_batch(columns, schema=_WINDOW_RUN_SCHEMA)

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    with working_copy(
        texts.mapInArrow(compute_runs, from_arrow_schema(_WINDOW_RUN_SCHEMA))
    ) as runs:
        anchors = runs.groupBy("anchor").agg(
            has_multiple_values("rank").alias("recurs"),
            has_multiple_values("digest").alias("has_variants"),
        )
        candidates = salted_join(
            runs, anchors.where("recurs").drop("recurs"), "anchor", "inner"
        )
        return materialize(
            add_earlier_occurrence(candidates, ["anchor", "digest"], ["rank"])
        )


def _build_passage_requests(duplicates: DataFrame, shard: Column) -> DataFrame:
    """Merge contiguous duplicates, and request each pattern once for its target ``shards``."""
    aligned = duplicates.select(
        struct(*ROW_KEY).alias("later"),
        shard.alias("for_shard"),
        (col("start") - col("earlier.start")).alias("shift"),
        "earlier.*",
        (col("earlier.start") + col("n_windows")).alias("end"),
    )
    alignment_keys = ["later", "for_shard", *ROW_KEY, "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start")
    follows_gap = lag("end", default=-1).over(window_spec) < col("start")
    flagged = aligned.withColumn("head", when(follows_gap, col("start")))
    forward_filled = flagged.withColumn("start", F.max("head").over(window_spec))
    passages = forward_filled.groupBy(*alignment_keys, "start").agg(
        F.max("end").alias("end")
    )
    shard_group = expr(f"for_shard div {_SHARDS_PER_REQUEST} AS nearby")
    grouped = _split_into_patterns(passages).groupBy(
        *ROW_KEY, "start", "end", shard_group
    )
    requests = grouped.agg(collect_set("for_shard").alias("shards")).drop("nearby")
    return requests.withColumn("shard", shard)


def _split_into_patterns(passages: DataFrame) -> DataFrame:
    """Split passages at fixed document offsets, so that overlapping passages share patterns."""
    size = _WINDOWS_PER_PATTERN
    split_points = expr(f"explode(sequence(start - start % {size}, end - 1, {size}))")
    return passages.withColumn("cut", split_points).selectExpr(
        "for_shard",
        *ROW_KEY,
        "greatest(start, cut) AS start",
        f"least(end, cut + {size}) AS end",
    )


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) + right


def _compute_window_runs(text: bytes, window: int) -> np.ndarray:
    """Return a 4 x n array with the start, window count, anchor and digest of each run."""
    hashes = _hash_words(text)
    if len(hashes) < window:
        return np.empty((4, 0), np.int64)
    ngram_size = math.ceil(window / 3)
    anchors = _sliding_reduce(
        _sliding_reduce(hashes, ngram_size, _combine_hashes),
        window - ngram_size + 1,
        np.minimum,
    )
    starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
    ends = [*starts[1:], len(anchors)]
    digests = [
        xxhash.xxh3_64_intdigest(hashes[start : end + window - 1])
        for start, end in zip(starts, ends)
    ]
    fields = [starts, np.subtract(ends, starts), anchors[starts], digests]
    return np.array(fields, np.uint64).view(np.int64)


def _iter_requested_texts(
    shard: pa.Table, orders: pa.Table
) -> Iterator[tuple[bytes, list[dict]]]:
    requests_by_key = {}
    for request in orders.to_pylist():
        requests_by_key.setdefault((request["rank"], request["tag"]), []).append(
            request
        )
    for row_index, key in enumerate(
        zip(shard["rank"].to_pylist(), shard["tag"].to_pylist())
    ):
        if key in requests_by_key:
            yield shard["text"][row_index].as_py(), requests_by_key.pop(key)


def _expand_windows(shard: pa.Table, stretches: pa.Table, window: int) -> pa.Table:
    """Expand the given runs into each document's distinct windows, with all their ``starts``."""
    chunks = [np.empty((0, len(_WINDOW_RUN_SCHEMA)), np.int64)]
    for content, runs in _iter_requested_texts(shard, stretches):
        digests = (
            _sliding_reduce(_hash_words(content), window, _combine_hashes)
            .view(np.int64)
            .tolist()
        )
        windows = [
            (run["rank"], run["tag"], start, 1, run["anchor"], digests[start])
            for run in runs
            for start in range(run["start"], run["start"] + run["n_windows"])
        ]
        chunks.append(np.array(windows, np.int64))
    all_windows = pa.table(list(np.vstack(chunks).T), schema=_WINDOW_RUN_SCHEMA)
    grouped = all_windows.group_by(
        all_windows.drop_columns("start").column_names, use_threads=False
    )
    aggregated = grouped.aggregate([("start", "min"), ("start", "list")])
    renamed = aggregated.rename_columns({"start_min": "start", "start_list": "starts"})
    return renamed.select(_WINDOW_SCHEMA.names)


def _extract_passages(shard: pa.Table, orders: pa.Table, window: int) -> pa.Table:
    passages = []
    for content, requests in _iter_requested_texts(shard, orders):
        words = content.split()
        for request in requests:
            passage = b" ".join(words[request["start"] : request["end"] + window - 1])
            passages.append(
                {"shards": request["shards"], "rank": request["rank"], "words": passage}
            )
    return pa.Table.from_pylist(passages, _PASSAGE_SCHEMA)


class _PassageAutomaton:
    """Word-level Aho-Corasick matcher that stores the lowest document rank of each passage."""

    def __init__(self, passages: pa.Table) -> None:
        self._symbols: dict[bytes, int] = {}
        self._automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        distinct = passages.group_by("words", use_threads=False).aggregate(
            [("rank", "min")]
        )
        for passage, rank in zip(
            distinct["words"].to_pylist(), distinct["rank_min"].to_pylist()
        ):
            words = passage.split()
            pattern = [
                self._symbols.setdefault(word, len(self._symbols) + 1) for word in words
            ]
            self._automaton.add_word(tuple(pattern), (len(words), rank))
        self._automaton.make_automaton()

    def covered(self, words: list[bytes], rank: int) -> np.ndarray:
        """Return a mask of the words covered by a passage of a document ranked before ``rank``."""
        mask = np.zeros(len(words), bool)
        if self._symbols and words:
            symbols = tuple(map(self._symbols.get, words, repeat(0)))
            for last_index, (length, min_rank) in self._automaton.iter(symbols):
                if min_rank < rank:
                    mask[last_index + 1 - length : last_index + 1] = True
        return mask


def _search_shard(shard: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    automaton = _PassageAutomaton(passages)
    rows = shard.to_pylist()
    for row in rows:
        words = row["text"].split()
        row |= {"n_words": len(words), "n_removed": 0, "removed": []}
        if (
            len(words) >= window
            and (covered := automaton.covered(words, row["rank"])).any()
        ):
            boundaries = np.flatnonzero(
                np.diff(covered, prepend=False, append=False)
            ).tolist()
            row["n_removed"], row["removed"] = covered.sum(), list(
                zip(boundaries[::2], boundaries[1::2])
            )
            row["text"] = _remove_word_ranges(row["text"], boundaries)
    return pa.Table.from_pylist(rows, _RESULT_SCHEMA)


def _remove_word_ranges(content: bytes, boundaries: list[int]) -> bytes:
    """Remove the word ranges given as alternating starts and ends in ``boundaries``."""
    byte_values = np.frombuffer(b" " + content, np.uint8)
    is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_offsets = np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(content)
    )
    kept_bounds = [0, *word_offsets[boundaries].tolist(), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(kept_bounds[::2], kept_bounds[1::2])
    )
