"""Near-duplicate detection using SimHash and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their
halves. Each distinct fingerprint is therefore indexed by both halves, and probes the small Hamming
ball around each of them. Candidates are verified on all 64 bits. There are no false negatives.

A text without words has fingerprint zero and is matched like any other. Duplicate rows each get a
result. A row with a null id joins its component but never supplies the component id. A null text
has no words, other columns do not affect matching, and an empty input gives an empty result.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    log2,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from almoner.functions.literals import nested_lit
from almoner.llm.components import connected_components
from almoner.llm.documents import (
    ROW_KEY,
    doc_id,
    bind_once,
    deduplicate_by_key,
    apply_text_udf,
    row_key_columns,
    pack_row,
)
from almoner.operators.joins import salted_join
from almoner.sources.tables import repartition_if_needed
from almoner.storage import materialize, working_copy

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1024

_SEED = 42
_SEGMENT_BITS = 32
_SEGMENT_MASKS = [0xFFFFFFFF, ~0xFFFFFFFF]

# Only this many of the largest buckets are split. Any other holds under 0.002% of the fingerprints.
_MAX_SPLIT_BUCKETS = 100_000
_MAX_CELL_BITS = 16


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the bigint ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, or null if there is none.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    joined = salted_join(
        members, _select_representatives(members), "component", "inner"
    )
    return joined.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    representatives = _select_representatives(
        _assign_components(documents, shingle_words, max_distance)
    ).select("first.*")
    rows = deduplicate_by_key(
        documents.select(*row_key_columns(), *pack_row(documents)), ROW_KEY
    )
    return rows.join(representatives, ROW_KEY, "left_semi").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash, the bitwise majority of all word shingles' XXH64, as a signed int64.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``node`` and ``neighbours`` rows covering all close pairs of distinct fingerprints.

    Near-duplicates of one text skew a few buckets. A bucket larger than ``bucket_size`` is split
    into cells by parity bits of the other half. Parities differ in no more positions than the bits
    they come from, so a second Hamming ball enumerates the only cells that can hold a match.
    """
    indexed = fingerprints.select(
        col("fingerprint").alias("node"),
        explode(nested_lit(_SEGMENT_MASKS, "array<bigint>")).alias("segment"),
    ).withColumn("bucket", col("node").bitwiseAND(col("segment")))
    skewed_buckets = broadcast(_find_skewed_buckets(indexed, bucket_size))

    entries = indexed.join(skewed_buckets, ["segment", "bucket"], "left")
    cells = entries.groupBy(_cell_key(_parity_bits()).alias("cell")).agg(
        collect_list("node").alias("members")
    )
    probes = _generate_probes(indexed, max_distance).join(
        skewed_buckets, ["segment", "bucket"], "left"
    )
    probes = probes.select(
        "node", explode(_candidate_cells(max_distance)).alias("cell")
    )

    def is_within_distance(member: Column) -> Column:
        return bit_count(member.bitwiseXOR(col("node"))).between(1, max_distance)

    candidates = salted_join(probes, cells, "cell", "inner")
    return candidates.select(
        "node", F.filter("members", is_within_distance).alias("neighbours")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    rows = materialize(
        documents.select(
            doc_id(), *row_key_columns(), fingerprint_col.alias("fingerprint")
        )
    )
    with working_copy(rows.select("fingerprint").distinct()) as distinct:
        # A fingerprint is 8 bytes but generates dozens of probes, so file size understates the work.
        components = connected_components(
            find_hamming_edges(
                repartition_if_needed(distinct, "fingerprint"), max_distance
            )
        )

    labelled = salted_join(
        rows, components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(
        F.min(struct(*ROW_KEY, "doc_id")).alias("first")
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> Column:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``n_bits`` bits."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(n_bits), n)
    )
    return nested_lit(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], "array<bigint>"
    )


def _find_skewed_buckets(indexed: DataFrame, bucket_size: int) -> DataFrame:
    sizes = (
        indexed.groupBy("segment", "bucket").count().where(col("count") > bucket_size)
    )
    largest = sizes.orderBy(desc("count"), "segment", "bucket").limit(
        _MAX_SPLIT_BUCKETS
    )
    cell_bits = least(ceil(log2(col("count") / bucket_size)), lit(_MAX_CELL_BITS))
    return materialize(
        largest.withColumn("cell_bits", cell_bits.cast("int")).drop("count")
    )


def _generate_probes(indexed: DataFrame, max_distance: int) -> DataFrame:
    """Return the buckets to probe. Of two different buckets, only the higher probes the lower."""
    flips = indexed.withColumn(
        "flip", explode(_hamming_ball_masks(_SEGMENT_BITS, max_distance // 2))
    )
    flip_mask = col("flip").bitwiseOR(shiftleft("flip", _SEGMENT_BITS))
    probe_bucket = col("node").bitwiseXOR(flip_mask).bitwiseAND(col("segment"))
    spare_bits = (max_distance - bit_count("flip")).alias("spare_bits")
    probes = flips.where(probe_bucket <= col("bucket"))
    return probes.select("node", "segment", probe_bucket.alias("bucket"), spare_bits)


def _parity_bits() -> Column:
    """XOR-fold the bits outside the segment into ``cell_bits`` bits; 0 if ``cell_bits`` is null."""
    fold_sql = """aggregate(sequence(0, 63, cell_bits), 0L,
        (folded, shift) -> folded ^ shiftrightunsigned(node & ~segment, shift))"""
    return expr(f"coalesce({fold_sql} & (shiftleft(1L, cell_bits) - 1), 0L)")


def _cell_key(parities: Column) -> Column:
    return xxhash64("segment", "bucket", parities)


def _candidate_cells(max_distance: int) -> Column:
    def is_valid_flip(flip: Column) -> Column:
        fits_cell_bits = flip < expr("shiftleft(1L, cell_bits)")
        return fits_cell_bits & (bit_count(flip) <= col("spare_bits"))

    flips = F.filter(_hamming_ball_masks(_MAX_CELL_BITS, max_distance), is_valid_flip)
    cells = bind_once(
        _parity_bits(),
        lambda parities: transform(
            flips, lambda flip: _cell_key(parities.bitwiseXOR(flip))
        ),
    )
    unsplit_bucket = array(_cell_key(lit(0).cast("bigint")))
    return when(col("cell_bits").isNull(), unsplit_bucket).otherwise(cells)
