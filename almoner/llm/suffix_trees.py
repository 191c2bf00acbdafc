"""Count frequent phrases in a corpus with a partitioned, word-level suffix tree.

The tree is partitioned vertically, as in the ERA algorithm (Mansour et al., 2011). A prefix whose
suffix count exceeds the memory budget is split on its next word until all prefixes fit, and the
prefixes are bin-packed into groups within that budget. A single shuffle sends each group its
suffixes, truncated to the tree depth. Each group builds its subtrees independently, and a phrase's
count is the sum of the leaf counts under its node. Only the nodes of split prefixes span multiple
groups, and their partial counts are summed.

Partitioning uses prefix hashes, but trees are built from the actual words, so counts are exact.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from almoner.llm.documents import split_batches, utf8
from almoner.reporting import report
from almoner.session import shuffle_partitions
from almoner.storage import working_copy

UNKNOWN_LANGUAGE = "und"

# A task needs about 150 bytes of memory per suffix in the group it is processing.
SUFFIXES_PER_GROUP = 1_000_000

# Prefixes above this fraction of the budget are tracked and bin-packed; the rest are hash-partitioned.
# The tracked list is broadcast to every task, so its size is capped. The cap only affects balance.
_TRACKED_BUDGET_FRACTION = 1 / 16
_MAX_TRACKED_PER_DEPTH = 1_000_000

_MIN_SUFFIXES_PER_TASK = 10_000
_BYTES_AT_ONCE = 4 << 20

_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_PHRASE_DELIMITERS),
)

# The 64-bit FNV prime.
_HASH_PRIME = 0x100000001B3


@dataclass(frozen=True)
class PrefixPartitioning:
    """Maps each prefix to the group that builds its subtree. Both prefix hash arrays are sorted."""

    divided: np.ndarray
    listed: np.ndarray
    listed_groups: np.ndarray
    n_hashed_groups: int

    def group_of(self, prefixes: np.ndarray) -> np.ndarray:
        groups = prefixes % self.n_hashed_groups
        is_tracked = _isin_sorted(prefixes, self.listed)
        groups[is_tracked] = self.listed_groups[
            np.searchsorted(self.listed, prefixes[is_tracked])
        ]
        return groups


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    budget: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns ``lang``, ``phrase`` and ``count``. Text is ASCII-lowercased and split into segments at
    punctuation and line breaks. A phrase is a run of consecutive words in one segment, joined by
    spaces. Overlapping occurrences are counted. The empty phrase (the root) holds the total word
    count. ``budget`` is the number of suffixes per group.
    """
    spark = documents.sparkSession
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(language.cast("binary").alias("lang"), utf8())
    # Broadcast a dict, since unpickling an instance would require the package on the executors.
    plan = spark.sparkContext.broadcast(
        vars(partition_prefixes(texts, max_words, budget))
    )

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _read_suffixes(batches, max_words):
            yield _serialize_suffix_groups(suffixes, PrefixPartitioning(**plan.value))

    def build_group_subtrees(suffix_blocks: pa.Table) -> pa.Table:
        divided = plan.value["divided"]
        return pa.concat_tables(
            level
            for language, lang_blocks in _group_by_language(suffix_blocks)
            for level in _build_subtrees(
                language, lang_blocks, divided, max_words, min_count
            )
        )

    suffix_blocks = texts.mapInArrow(
        partition_suffixes, "group int, lang binary, words binary, counts binary"
    )
    groups = suffix_blocks.repartitionById(shuffle_partitions(spark), "group").groupBy(
        "group"
    )
    nodes = groups.applyInArrow(
        build_group_subtrees, "lang binary, phrase binary, count bigint"
    )
    return (
        nodes.selectExpr(
            "string(lang) AS lang", "ltrim(string(phrase)) AS phrase", "count"
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
    )


def partition_prefixes(
    texts: DataFrame, max_words: int, budget: int
) -> PrefixPartitioning:
    """Split prefixes until all fit the budget, with one scan per depth, and assign them to groups.

    The budget is reduced for a small corpus so that every task gets a group. A full-depth prefix
    may exceed the budget because its suffixes are identical and are combined map-side.
    """
    spark = texts.sparkSession
    divided = np.array([], np.int64)
    tracked_sizes = {}
    n_suffixes = 0
    for depth in range(1, max_words + 1):
        divided_bc = spark.sparkContext.broadcast(divided)
        partial_sizes = texts.mapInArrow(
            partial(_count_prefixes, divided=divided_bc, depth=depth),
            "prefix bigint, n bigint",
        )
        with working_copy(
            partial_sizes.groupBy("prefix").agg(F.sum("n").alias("n"))
        ) as sizes:
            if depth == 1:
                n_suffixes = sizes.agg(F.sum("n")).first()[0] or 0
                suffixes_per_task = n_suffixes // shuffle_partitions(spark)
                budget = min(budget, max(suffixes_per_task, _MIN_SUFFIXES_PER_TASK))
            large_prefixes = sizes.where(
                col("n") > budget * _TRACKED_BUDGET_FRACTION
            ).orderBy(desc("n"), "prefix")
            prefixes, counts = map(
                np.asarray, large_prefixes.limit(_MAX_TRACKED_PER_DEPTH).toArrow()
            )
        fits = (counts <= budget) | (depth == max_words)
        tracked_sizes |= dict(zip(prefixes[fits].tolist(), counts[fits].tolist()))
        divided = np.union1d(divided, prefixes[~fits])
        if fits.all():
            break

    n_hashed = max(math.ceil((n_suffixes - sum(tracked_sizes.values())) / budget), 1)
    groups = _bin_pack(tracked_sizes, budget)
    n_groups = n_hashed + len(set(groups.values()))
    report(
        "suffix tree", n_suffixes=n_suffixes, n_divided=len(divided), n_groups=n_groups
    )
    prefixes, group_ids = np.array(sorted(groups.items()), np.int64).reshape(-1, 2).T
    return PrefixPartitioning(divided, prefixes.copy(), n_hashed + group_ids, n_hashed)


def _bin_pack(sizes: dict[int, int], budget: int) -> dict[int, int]:
    """Map prefixes to group ids. Each group takes the largest prefix left, then the smallest that fit."""
    pending = sorted(sizes, key=sizes.get)
    groups = {}
    smallest_idx = 0
    group_id = 0
    while smallest_idx < len(pending):
        largest = pending.pop()
        groups[largest], capacity = group_id, budget - sizes[largest]
        while smallest_idx < len(pending) and sizes[pending[smallest_idx]] <= capacity:
            groups[pending[smallest_idx]] = group_id
            capacity -= sizes[pending[smallest_idx]]
            smallest_idx += 1
        group_id += 1
    return groups


@dataclass(frozen=True)
class _SuffixBatch:
    """Suffixes as rows of ``ids`` into ``words``, padded with the empty word past the segment end."""

    language: bytes
    words: pa.BinaryArray
    ids: np.ndarray

    def prefixes(self, divided: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest unsplit prefix hash, and the row indices that reach full depth."""
        word_hashes = _hash_words(self.words)
        prefixes = _extend_prefix_hashes(
            _hash_words(pa.array([self.language])), word_hashes[self.ids[:, 0]]
        )
        active_rows = np.arange(len(prefixes))
        for position in range(1, self.ids.shape[1]):
            active_rows = active_rows[_isin_sorted(prefixes[active_rows], divided)]
            prefixes[active_rows] = _extend_prefix_hashes(
                prefixes[active_rows], word_hashes[self.ids[active_rows, position]]
            )
        return prefixes, active_rows


def _hash_words(words: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words)).view(np.int64)


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return prefix_hashes * _HASH_PRIME + word_hashes


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _group_by_language[T: (pa.Table, pa.RecordBatch)](
    rows: T,
) -> Iterator[tuple[bytes, T]]:
    for language in rows["lang"].unique():
        yield language.as_py(), rows.filter(pc.equal(rows["lang"], language))


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[_SuffixBatch]:
    """Tokenize the texts and yield batches with one suffix per word, truncated to ``depth`` words."""
    for chunk in split_batches(batches, "text", _BYTES_AT_ONCE):
        for language, lang_rows in _group_by_language(chunk):
            content = b"\n".join(lang_rows["text"].to_pylist()).translate(
                _NORMALIZATION_TABLE
            )
            segments = pc.split_pattern(
                pc.split_pattern(pa.array([content]), "\n").values, " "
            )
            is_word = pc.not_equal(segments.values, b"")
            encoded = segments.values.filter(is_word).dictionary_encode()
            if not len(encoded):
                continue
            segment_ids = pc.list_parent_indices(segments).filter(is_word).to_numpy()
            ids = np.full((len(encoded), depth), len(encoded.dictionary), np.int32)
            for position in range(min(depth, len(encoded))):
                n = len(encoded) - position
                in_same_segment = segment_ids[position:] == segment_ids[:n]
                np.copyto(
                    ids[:n, position],
                    encoded.indices.to_numpy()[position:],
                    where=in_same_segment,
                )
            yield _SuffixBatch(
                language, pa.concat_arrays([encoded.dictionary, pa.array([b""])]), ids
            )


def _count_prefixes(
    batches: Iterator[pa.RecordBatch], divided: Broadcast, depth: int
) -> Iterator[pa.RecordBatch]:
    for suffixes in _read_suffixes(batches, depth):
        prefixes, full_depth_rows = suffixes.prefixes(divided.value)
        yield pa.record_batch(
            pc.value_counts(prefixes[full_depth_rows]).flatten(), ["prefix", "n"]
        )


def _serialize_suffix_groups(
    suffixes: _SuffixBatch, partitioning: PrefixPartitioning
) -> pa.RecordBatch:
    """Return one row per group with its distinct suffixes and their counts, both compressed.

    Every word, including the empty padding word, is terminated by a space, so all suffixes have
    the same number of delimiters.
    """
    n, depth = suffixes.ids.shape
    rows = pa.Array.from_buffers(
        pa.binary(4 * depth), n, [None, pa.py_buffer(suffixes.ids)]
    )
    distinct, counts = rows.value_counts().flatten()
    ids = np.frombuffer(distinct.buffers()[1], np.int32, len(distinct) * depth).reshape(
        -1, depth
    )
    prefixes, _ = _SuffixBatch(suffixes.language, suffixes.words, ids).prefixes(
        partitioning.divided
    )
    groups = partitioning.group_of(prefixes)

    order = np.argsort(groups << 32 | ids[:, 0])
    groups, counts = groups[order], counts.to_numpy()[order]
    decoded_words = pc.binary_join_element_wise(suffixes.words, b"", b" ").take(
        ids[order].ravel()
    )
    _, offsets, content = decoded_words.buffers()
    suffix_offsets = np.frombuffer(offsets, np.int32)[::depth]
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    bounds = list(zip(group_starts, [*group_starts[1:], len(groups)]))
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "group": np.int32(groups[group_starts]),
            "lang": [suffixes.language] * len(group_starts),
            "words": [
                compress(content[suffix_offsets[start] : suffix_offsets[end]])
                for start, end in bounds
            ],
            "counts": [compress(counts[start:end].tobytes()) for start, end in bounds],
        }
    )


def _build_subtrees(
    language: bytes,
    suffix_blocks: pa.Table,
    divided: np.ndarray,
    depth: int,
    min_count: int,
) -> Iterator[pa.Table]:
    """Build a group's subtrees breadth-first, yielding each level's phrases and their counts.

    At each level, every leaf moves to the child node for its next word. A node below ``min_count``
    cannot have frequent descendants and is pruned, unless its prefix is split across groups.
    """

    def decompress_column(column: str) -> bytes:
        return b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                suffix_blocks[column].to_pylist(),
            )
        )

    def make_level_table(phrases: pa.Array, totals: np.ndarray) -> pa.Table:
        languages = pa.repeat(language, len(phrases))
        return pa.table({"lang": languages, "phrase": phrases, "count": totals})

    words = pc.split_pattern(
        pa.array([decompress_column("words")], pa.large_binary()), " "
    ).values
    counts = np.frombuffer(decompress_column("counts"), np.int64)
    leaves = np.arange(len(counts))
    node_ids = np.zeros(len(counts), np.int64)
    phrases, prefixes = pa.array([b""]), _hash_words(pa.array([language]))
    yield make_level_table(phrases, counts.sum(keepdims=True))

    for position in range(depth):
        next_words = words.take(leaves * depth + position).dictionary_encode()
        edges = pa.array(
            node_ids << 32 | next_words.indices.to_numpy()
        ).dictionary_encode()
        parents, labels = np.divmod(edges.dictionary.to_numpy(), 1 << 32)
        node_ids, totals = edges.indices.to_numpy(), np.zeros(len(parents), np.int64)
        np.add.at(totals, node_ids, counts[leaves])

        prefixes = _extend_prefix_hashes(
            prefixes[parents], _hash_words(next_words.dictionary)[labels]
        )
        is_word = pc.binary_length(next_words.dictionary).to_numpy()[labels] > 0
        node_mask = is_word & ((totals >= min_count) | _isin_sorted(prefixes, divided))
        last_words = next_words.dictionary.take(labels[node_mask]).cast(pa.binary())
        phrases = pc.binary_join_element_wise(
            phrases.take(parents[node_mask]), last_words, b" "
        )
        yield make_level_table(phrases, totals[node_mask])

        leaf_mask = node_mask[node_ids]
        leaves = leaves[leaf_mask]
        node_ids = (np.cumsum(node_mask) - 1)[node_ids[leaf_mask]]
        prefixes = prefixes[node_mask]
