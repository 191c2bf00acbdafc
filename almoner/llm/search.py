"""Exact top-k BM25 ranking of documents for each query item, in integer arithmetic.

Items are processed in blocks of bounded size. For each block, documents are converted map-side to
sparse vectors over the block's terms, each task searches its partition with ``dual_tree``, and only
the per-task top k are shuffled. Documents are never shuffled, and there are no posting lists that
could cause skew.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null
text has no terms. Every document row is counted and ranked, including duplicates; ties go to the
smaller id, with nulls last. Items are deduplicated, and different texts with the same item id are
ranked separately. Other columns are ignored, and empty tables give an empty result.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    nullif,
    row_number,
    xxhash64,
)

from almoner.llm.documents import doc_id, nulls_last, split_batches, utf8
from almoner.llm.dual_tree import TopKResults, build_item_tree
from almoner.operators.ranking import quantile_range, running_totals
from almoner.session import map_concurrently, run_concurrently
from almoner.storage import materialize, working_copy

DEFAULT_TOP_K = 20

# Target size of the item text that is broadcast together. A block's last item may exceed it.
BYTES_PER_BLOCK = 1 << 20

_BYTES_AT_ONCE = 4 << 20
_CELLS_PER_TREE = 1 << 23

# Lowercases ASCII letters and maps term separators to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: saturation ``k1`` in tenths and length normalization ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, n_documents: int, n_terms: int) -> str:
        """Return SQL for the length normalization of a document with ``n`` terms, in percent."""
        scaled_length = f"CAST(n AS decimal(38, 0)) * {self.b_percent} * {n_documents}"
        return f"{100 - self.b_percent} + ({scaled_length}) div {max(n_terms, 1)}"

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_TOP_K,
    params: Bm25Params = Bm25Params(),
    bytes_per_block: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` rows per item: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    The score sums weight times impact over the item's terms, including repeats, and is positive.
    """
    if k < 1:
        raise ValueError("at least one result must be asked for")
    spark = documents.sparkSession
    texts_df = documents.select(nulls_last(doc_id()).alias("order"), utf8())
    with working_copy(_assign_blocks(items, bytes_per_block)) as blocks_df:

        def search_block(row: Row) -> DataFrame:
            block_items = blocks_df.where(col("block") == row.block).collect()
            return _search_block(texts_df, block_items, k, params)

        results = map_concurrently(
            spark, search_block, blocks_df.select("block").distinct().collect()
        )
    return (
        reduce(DataFrame.union, results)
        if results
        else spark.createDataFrame([], _RESULT_SCHEMA)
    )


def _assign_blocks(items: DataFrame, bytes_per_block: int) -> DataFrame:
    distinct_df = items.select(col("item_id").cast("bigint"), utf8()).distinct()
    sized_df = distinct_df.withColumns(
        {"size": length("text") + 1, "tag": xxhash64("*")}
    )
    sort_cols = ["tag", "item_id", "text"]
    offsets_df = running_totals(
        sized_df, ["size"], sort_cols, quantile_range(sized_df, "tag")
    )
    return offsets_df.selectExpr(
        "item_id", "text", f"size_before div {bytes_per_block} AS block"
    )


def _search_block(
    texts_df: DataFrame, items: Sequence[Row], k: int, params: Bm25Params
) -> DataFrame:
    spark, term_to_id = texts_df.sparkSession, {}
    item_term_counts = [
        Counter(
            term_to_id.setdefault(term, len(term_to_id))
            for term in _tokenize(item.text)
        )
        for item in items
    ]
    with working_copy(_count_terms(texts_df, list(term_to_id))) as term_counts_df:
        corpus_stats, doc_freqs = run_concurrently(
            spark,
            term_counts_df.selectExpr("count_if(n > 0)", "coalesce(sum(n), 0)").first,
            term_counts_df.select(explode("terms")).groupBy("col").count().collect,
        )
        weights = np.zeros(len(term_to_id), np.int64)
        for term_id, doc_freq in doc_freqs:
            weights[term_id] = params.weight(doc_freq, corpus_stats[0])
        pairs = (
            np.array(list(counter.items()), np.int64).reshape(-1, 2).T
            for counter in item_term_counts
        )
        vectors = [
            (term_ids, weights[term_ids] * term_freqs) for term_ids, term_freqs in pairs
        ]
        item_ids = pa.array([item.item_id for item in items], pa.int64())
        items_broadcast = spark.sparkContext.broadcast((item_ids, vectors, weights))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _search_partition(batches, *items_broadcast.value, k, params)

        with_norm_df = term_counts_df.where("size(terms) > 0").withColumn(
            "norm", expr(params.norm(*corpus_stats))
        )
        candidates_df = with_norm_df.mapInArrow(
            search_partition, "item bigint, item_id bigint, order bigint, score bigint"
        )
        rank = row_number().over(
            Window.partitionBy("item").orderBy(desc("score"), "order")
        )
        top_k_df = candidates_df.withColumn("rank", rank).where(col("rank") <= k)
        doc_id_col = nullif("order", nulls_last(lit(None))).alias("doc_id")
        return materialize(top_k_df.select("item_id", "rank", doc_id_col, "score"))


def _tokenize(content: bytes) -> list[bytes]:
    return bytes(content).translate(_TERM_TRANSLATION_TABLE).split()


def _count_terms(texts_df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Return each document's length ``n`` and the ``counts`` of its in-vocabulary ``terms``."""
    vocabulary_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _BYTES_AT_ONCE):
            normalized = pa.array(
                [
                    text.translate(_TERM_TRANSLATION_TABLE)
                    for text in chunk["text"].to_pylist()
                ]
            )
            tokens = pc.split_pattern(normalized, " ")
            doc_indices = pc.list_parent_indices(tokens).to_numpy()
            is_term = pc.binary_length(tokens.values).to_numpy() > 0
            term_ids = (
                pc.index_in(tokens.values, vocabulary_broadcast.value)
                .fill_null(-1)
                .to_numpy()
            )
            doc_term_keys, counts = np.unique(
                (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(chunk) + 1))
            yield pa.record_batch(
                {
                    "order": chunk["order"],
                    "n": np.bincount(doc_indices[is_term], minlength=len(chunk)),
                    "terms": pa.ListArray.from_arrays(
                        offsets, doc_term_keys.astype(np.int32)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, counts.astype(np.int32)
                    ),
                }
            )

    return texts_df.mapInArrow(
        count_partition, "order bigint, n bigint, terms array<int>, counts array<int>"
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    item_ids: pa.Array,
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    k: int,
    params: Bm25Params,
) -> pa.RecordBatch:
    """Return the top ``k`` documents for each item within one partition.

    Documents with many rare terms are scored first to raise the pruning thresholds. The remaining
    documents then cluster in nodes with low upper bounds, which are easy to prune.
    """
    top_k = TopKResults(build_item_tree(vectors), k)
    docs_per_tree = max(_CELLS_PER_TREE // max(len(weights), 1), 1)
    for batch in batches:
        doc_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
        idf_sums = np.bincount(
            doc_indices, weights[batch["terms"].flatten().to_numpy()], len(batch)
        )
        sorted_indices = np.argsort(-idf_sums)
        for start in range(0, len(batch), docs_per_tree):
            chunk = batch.take(sorted_indices[start : start + docs_per_tree])
            doc_indices = pc.list_parent_indices(chunk["terms"]).to_numpy()
            counts = chunk["counts"].flatten().to_numpy().astype(np.int64)
            impacts = np.zeros((len(weights), len(chunk)), np.int32)
            impacts[chunk["terms"].flatten().to_numpy(), doc_indices] = params.impacts(
                counts, chunk["norm"].to_numpy()[doc_indices]
            )
            top_k.challenge(impacts, chunk["order"].to_numpy())

    hit_indices = item_indices, _ = np.nonzero(top_k.scores)
    hits = {"order": top_k.ranks[hit_indices], "score": top_k.scores[hit_indices]}
    return pa.record_batch(
        {"item": item_indices, "item_id": item_ids.take(item_indices)} | hits
    )
