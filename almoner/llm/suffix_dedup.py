"""Remove every byte that lies in a repeated window, using a depth-limited radix sort of suffixes.

Suffixes are sorted by their first ``threshold`` bytes (their window), most significant digit first.
A suffix is dropped from the sort once it is unique in its bucket, so the groups that remain at full
depth are exactly the repeated windows. Only unique suffixes are joined back to their document.
Duplicates therefore need no location and are aggregated before the shuffle, however many there are.

The leading digit of a window is its anchor (minimizer), the lowest hash of its fixed-length
substrings. Adjacent suffixes share it and are shuffled as one run, which avoids a row per byte.
The passes over anchors are distributed: the first shuffles no text, and later ones use longer
anchors to split buckets that are too large for a task. The passes over bytes run within a task.
Hashes are only used to prove suffixes distinct, so a collision costs time but never removes data.

Texts are UTF-8 bytes, and a null text is treated as empty. Windows never span texts. Every row is a
document, so a duplicate row repeats all its windows; ids may be null or non-unique. All occurrences
are removed, including the first. Other columns are ignored; an empty input gives an empty result.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from almoner.llm.documents import doc_id, nulls_last, split_batches, text, utf8
from almoner.operators.joins import salted_join
from almoner.reporting import report
from almoner.session import default_settings, shuffle_partitions
from almoner.storage import materialize, scratch_space

MIN_REPEAT_BYTES = 200

# A bucket is skewed, and gets another pass, if its run count exceeds both this minimum and
# 1 / _BUCKETS_PER_TASK of the average runs per task.
MIN_SKEWED_BUCKET_SIZE = 1_000
_BUCKETS_PER_TASK = 16

_RUN_SHRINK_FACTOR = 13
_WINDOWS_PER_BATCH = 1 << 15
_RUNS_PER_BATCH = 1 << 11
_BYTES_AT_ONCE = 4 << 20
_DIGIT_BYTES = 8

# 2 ** 64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Every pass is materialized, so its shuffle files can be deleted before garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_DOCUMENT_KEY = ["digest", "rank"]
_RANGE_SCHEMA = "digest bigint, rank bigint, start int, end int"


def remove_repeated_bytes(
    documents: DataFrame, threshold: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and the ``kept`` bytes per row.

    Spans are (start, end) in bytes, end exclusive. They may split a character, so ``kept`` is binary.
    """
    if threshold < 1:
        raise ValueError("the threshold must be at least one byte")
    digest = xxhash64(text()).alias("digest")
    rank = nulls_last(doc_id()).alias("rank")
    texts = documents.select(digest, rank, doc_id(), utf8())
    anchor_lengths = _anchor_lengths(threshold)

    with default_settings(
        documents.sparkSession, _SHUFFLE_CLEANUP_CONF
    ), scratch_space() as materialize_temp:
        digests = materialize_temp(texts.select("digest"))

        def join_texts(ranges: DataFrame) -> DataFrame:
            return salted_join(
                texts, ranges, "digest", "left", keys=digests, also_on=["rank"]
            )

        unique_by_anchor = materialize_temp(
            _merge_ranges_per_document(
                _find_unique_by_anchor(texts, threshold, anchor_lengths[0])
            )
        )
        unique_range_dfs = [unique_by_anchor.select(*_DOCUMENT_KEY, inline("lone"))]
        unresolved_slices = join_texts(unique_by_anchor).mapInArrow(
            partial(_extract_unresolved_slices, threshold=threshold),
            "digest bigint, rank bigint, start int, text binary, copies bigint",
        )
        for length in anchor_lengths:
            runs = materialize_temp(
                _deduplicate_runs(unresolved_slices, threshold, length)
            )
            skewed_anchors = _find_skewed_anchors(runs) if length < threshold else []
            is_skewed = col("anchor").isin(skewed_anchors)
            unique_range_dfs.append(
                _find_unique_by_bytes(runs.where(~is_skewed), threshold)
            )
            report(
                "radix pass", anchor_bytes=length, n_crowded_buckets=len(skewed_anchors)
            )
            if not skewed_anchors:
                break
            unresolved_slices = runs.where(is_skewed)
        texts_with_ranges = join_texts(
            materialize(
                _merge_ranges_per_document(reduce(DataFrame.union, unique_range_dfs))
            )
        )

    return texts_with_ranges.mapInArrow(
        partial(_remove_duplicate_spans, threshold=threshold),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary",
    )


def _anchor_lengths(threshold: int) -> list[int]:
    """Return the anchor length for each pass. The last pass uses the whole window."""
    slacks = [threshold - max(threshold // 3, 1)]
    while slacks[-1]:
        slacks.append(slacks[-1] // _RUN_SHRINK_FACTOR)
    return [threshold - slack for slack in slacks]


def _find_unique_by_anchor(texts: DataFrame, threshold: int, length: int) -> DataFrame:
    """Return the runs whose anchor is unique. Windows within one run are always distinct."""
    runs = texts.withColumn("start", lit(0)).mapInArrow(
        partial(_split_into_runs, threshold=threshold, length=length, with_text=False),
        f"{_RANGE_SCHEMA}, anchor bigint",
    )
    location_aggs = [
        F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start", "end")
    ]
    buckets = runs.groupBy("anchor").agg(*location_aggs, count("*").alias("n"))
    return buckets.where("n = 1").drop("anchor", "n")


def _deduplicate_runs(slices: DataFrame, threshold: int, length: int) -> DataFrame:
    """Return distinct runs with their text and ``copies``. The location is valid if that is 1."""
    runs = slices.mapInArrow(
        partial(_split_into_runs, threshold=threshold, length=length, with_text=True),
        f"{_RANGE_SCHEMA}, anchor bigint, text binary, copies bigint",
    )
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "start")]
    return runs.groupBy("anchor", "text").agg(
        *location_aggs, F.sum("copies").alias("copies")
    )


def _find_skewed_anchors(runs: DataFrame) -> list[int]:
    """Return anchors of oversized buckets, at most ``_BUCKETS_PER_TASK`` per shuffle partition."""
    size_limit = runs.count() // (
        _BUCKETS_PER_TASK * shuffle_partitions(runs.sparkSession)
    )
    sizes = runs.groupBy("anchor").count()
    return [
        row.anchor
        for row in sizes.where(
            col("count") > max(size_limit, MIN_SKEWED_BUCKET_SIZE)
        ).collect()
    ]


def _find_unique_by_bytes(runs: DataFrame, threshold: int) -> DataFrame:
    """Radix-sort each bucket within a single task, and return the ranges of unique suffixes."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            yield _sort_buckets(buckets, threshold)

    partitioned = runs.repartition(shuffle_partitions(runs.sparkSession), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        sort_partition, _RANGE_SCHEMA
    )


def _merge_ranges_per_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into the sorted array ``lone``, merging adjacent ones."""
    starts = collect_list("start")
    ends = collect_list("end")
    merged_bounds = (
        ranges.repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            sort_array(array_except(starts, ends)).alias("start"),
            sort_array(array_except(ends, starts)).alias("end"),
        )
    )
    return merged_bounds.select(
        *_DOCUMENT_KEY, arrays_zip("start", "end").alias("lone")
    )


def _iter_unresolved_ranges(
    unique_ranges: list[dict] | None, n_windows: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges of windows that are not known to be unique."""
    prev_end = 0
    for unique_range in [
        *(unique_ranges or ()),
        {"start": n_windows, "end": n_windows},
    ]:
        if prev_end < unique_range["start"]:
            yield prev_end, unique_range["start"]
        prev_end = unique_range["end"]


def _extract_unresolved_slices(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
        documents = zip(batch["text"].to_pylist(), batch["lone"].to_pylist())
        slices = [
            (row_index, start, content[start : end + threshold - 1])
            for row_index, (content, unique_ranges) in enumerate(documents)
            for start, end in _iter_unresolved_ranges(
                unique_ranges, len(content) - threshold + 1
            )
        ]
        if slices:
            row_indices, starts, contents = map(list, zip(*slices))
            key_columns = {
                name: batch[name].take(row_indices) for name in _DOCUMENT_KEY
            }
            slice_columns = {
                "start": np.int32(starts),
                "text": contents,
                "copies": [1] * len(row_indices),
            }
            yield pa.record_batch(key_columns | slice_columns)


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    def deduplicate_text(
        content: bytes, unique_ranges: list[dict] | None
    ) -> tuple[list[tuple], bytes]:
        spans, kept_chunks, prev_end = [], [], 0
        for start, end in _iter_unresolved_ranges(
            unique_ranges, len(content) - threshold + 1
        ):
            kept_chunks.append(content[prev_end:start])
            span_start = spans.pop()[0] if spans and start <= prev_end else start
            prev_end = end + threshold - 1
            spans.append((span_start, prev_end))
        return spans, b"".join([*kept_chunks, content[prev_end:]])

    span_list_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
        spans, kept_texts = zip(
            *map(deduplicate_text, batch["text"].to_pylist(), batch["lone"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": pa.array(spans, span_list_type),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], threshold: int, length: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Split the windows of each ``text`` into runs that share one occurrence of their anchor."""
    for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
        for block in _iter_text_blocks(batch["text"].to_pylist(), threshold):
            row_indices, slice_offsets, slices = zip(*block)
            data, bounds = b"".join(slices), np.cumsum([0, *map(len, slices)])
            anchors, is_run_start = _compute_anchors(data, threshold, length)
            is_run_start[bounds[:-1]] = True
            run_starts = np.flatnonzero(is_run_start)
            slice_indices = np.searchsorted(bounds, run_starts, "right") - 1
            run_ends = np.minimum(
                np.append(run_starts[1:], len(data)),
                bounds[slice_indices + 1] - threshold + 1,
            )
            run_starts, run_ends, slice_indices = (
                values[run_starts < run_ends]
                for values in (run_starts, run_ends, slice_indices)
            )

            source_rows = np.take(row_indices, slice_indices)
            shift = (
                batch["start"].to_numpy()[source_rows]
                + np.take(slice_offsets, slice_indices)
                - bounds[slice_indices]
            )
            runs = {name: batch[name].take(source_rows) for name in _DOCUMENT_KEY}
            runs |= {
                "start": np.int32(run_starts + shift),
                "end": np.int32(run_ends + shift),
            }
            runs["anchor"] = anchors[run_starts]
            if with_text:
                text_ends = (run_ends + threshold - 1).tolist()
                runs["text"] = [
                    data[start:end]
                    for start, end in zip(run_starts.tolist(), text_ends)
                ]
                runs["copies"] = batch["copies"].take(source_rows)
            yield pa.record_batch(runs)


def _iter_text_blocks(
    texts: Iterable[bytes], threshold: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield size-bounded lists of (row index, start, text slice) that cover every window once."""
    block, size = [], 0
    for row_index, content in enumerate(texts):
        for start in range(0, len(content) - threshold + 1, _WINDOWS_PER_BATCH):
            block.append(
                (
                    row_index,
                    start,
                    content[start : start + _WINDOWS_PER_BATCH + threshold - 1],
                )
            )
            size += len(block[-1][-1])
            if size >= _WINDOWS_PER_BATCH:
                yield block
                block, size = [], 0
    if block:
        yield block


def _radix_digits(data: bytes) -> np.ndarray:
    """Return the 8 bytes at each offset as a big-endian integer, which preserves their sort order."""
    return np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=1)


def _compute_anchors(
    data: bytes, threshold: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and whether its last occurrence moved since the previous window."""
    covered = min(length, _DIGIT_BYTES)
    hashes = _radix_digits(data)[: len(data) - covered + 1] >> 8 * (
        _DIGIT_BYTES - covered
    )
    while True:
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
        if not (step := min(covered, length - covered)):
            break
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered = covered + step

    min_hashes = hashes = hashes.view(np.int64)
    covered, n_candidates = 1, threshold - length + 1
    while step := min(covered, n_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchor_moved = (min_hashes[1:] != min_hashes[:-1]) | (
        min_hashes[1:] == hashes[n_candidates:]
    )
    return min_hashes, np.append(True, anchor_moved)


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _RUNS_PER_BATCH):
            chunk = batch.slice(offset, _RUNS_PER_BATCH)
            anchors = chunk["anchor"].to_numpy()
            if split_index := int(np.searchsorted(anchors, anchors[-1])):
                yield pa.concat_batches([*pending, chunk.slice(0, split_index)])
                pending = []
            pending.append(chunk.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def _sort_buckets(runs: pa.RecordBatch, threshold: int) -> pa.RecordBatch:
    """Sort a batch of complete buckets, and return the ranges of suffixes with a unique window."""
    sizes = pc.binary_length(runs["text"]).to_numpy()
    bounds = np.append(0, np.cumsum(sizes))
    run_indices = np.repeat(np.arange(len(runs)), sizes - threshold + 1)
    suffixes = np.arange(len(run_indices)) + run_indices * (threshold - 1)
    buckets = runs["anchor"].to_numpy()[run_indices]
    is_group_start = np.append(True, buckets[1:] != buckets[:-1])
    unique_suffixes = _radix_find_unique(
        b"".join(runs["text"].to_pylist()), suffixes, is_group_start, threshold
    )

    run_indices = np.searchsorted(bounds, unique_suffixes, "right") - 1
    is_unique_run = runs["copies"].to_numpy()[run_indices] == 1
    unique_suffixes = unique_suffixes[is_unique_run]
    run_indices = run_indices[is_unique_run]
    first_indices = np.flatnonzero(
        np.diff(unique_suffixes + run_indices, prepend=-2) > 1
    )
    source_rows = run_indices[first_indices]
    starts = (
        runs["start"].to_numpy()[source_rows]
        + unique_suffixes[first_indices]
        - bounds[source_rows]
    )
    ends = starts + np.diff(first_indices, append=len(unique_suffixes))
    key_columns = {name: runs[name].take(source_rows) for name in _DOCUMENT_KEY}
    return pa.record_batch(
        key_columns | {"start": np.int32(starts), "end": np.int32(ends)}
    )


def _radix_find_unique(
    data: bytes, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Refine groups of suffixes digit by digit, and return the unique suffixes' offsets, ascending.

    ``is_group_start`` marks each group's first suffix. Only groups split by a digit are re-sorted.
    """
    all_digits = _radix_digits(data)
    unique_suffixes = []
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = all_digits[offset:][suffixes] >> 8 * max(
            offset + _DIGIT_BYTES - depth, 0
        )
        group_ids = np.cumsum(is_group_start)
        is_split = np.zeros(len(group_ids) + 1, bool)
        is_split[group_ids[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        to_sort = np.flatnonzero(is_split[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]

        is_unique = is_group_start & np.roll(is_group_start, -1)
        unique_suffixes.append(suffixes[is_unique])
        suffixes = suffixes[~is_unique]
        is_group_start = is_group_start[~is_unique]
    return np.sort(np.concatenate(unique_suffixes))
