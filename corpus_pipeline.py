"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones. See the operators in ``almoner.llm`` for how nulls, duplicate rows and
empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from almoner.llm import bpe, mixing
from almoner.llm.exact_dedup import drop_copies
from almoner.llm.quality import drop_low_quality
from almoner.llm.queries import SOURCE_WEIGHTS, load_vocabulary, read_corpus_table
from almoner.llm.simhash import drop_near_copies
from almoner.sources.tables import repartition_if_needed
from almoner.storage import materialize, scratch_space


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the forest model calibrated on ``labels``."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the largest ID."""
    return drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    mixed = mixing.plan_mix(docs, mixing.cycling_weights(*SOURCE_WEIGHTS)).documents(
        docs
    )
    if "n_chars" in mixed.columns:
        return mixed.withColumn("n_chars", length("text").cast("bigint"))
    return mixed


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token IDs, with SHA-256 digests of the IDs and decoded bytes."""
    return bpe.round_trip(docs, load_vocabulary(), keep=["doc_id", "source"]).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space() as materialize_scoped:
        for stage in upstream_stages:
            docs = materialize_scoped(
                stage(spark, repartition_if_needed(docs, "doc_id"), sf_dir)
            )
        return materialize(
            final_stage(spark, repartition_if_needed(docs, "doc_id"), sf_dir)
        )
