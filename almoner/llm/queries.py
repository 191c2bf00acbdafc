"""Queries that run each operator on a full table in a data folder and return counts and digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from almoner.llm import bpe, chat, collocations, mixing, pii, quality, simhash, warc
from almoner.llm.documents import WHITESPACE_PATTERN
from almoner.llm.exact_dedup import find_exact_duplicates
from almoner.llm.line_dedup import remove_repeated_lines
from almoner.llm.search import rank_documents
from almoner.llm.substring_dedup import remove_repeated_passages
from almoner.llm.suffix_dedup import remove_repeated_bytes
from almoner.sources.tables import repartition_if_needed
from almoner.storage import resolve_output_dir, table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(folder, name))


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(folder, VOCABULARY_FILE))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and digests of its ids and bytes."""
    vocabulary = load_vocabulary(tokenizer_dir)
    round_trip_df = bpe.round_trip(
        _read_documents(spark, data_dir), vocabulary, with_ids=False
    )
    return round_trip_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = quality.score_quality(_read_documents(spark, data_dir), labels)
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts and identify the document to keep from each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation, then parse it back and hash its turns and loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return chat.audit_conversations(chat.format_turns(turns))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources into blocks with cycling weights 1, 2, 3; count the words used per document."""
    documents = _read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(documents, mixing.cycling_weights(*SOURCE_WEIGHTS))
    return mix_plan.taken(mix_plan.blocks(documents))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return simhash.find_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash the rule-matched PII spans, and list them together with the learned spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(rule_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda span: ~span.learned)
    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long lines and boilerplate, keeping the first occurrence."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every page to WARC, read all records back via the index, and hash their payloads."""
    output_dir = resolve_output_dir(spark, output, "warc_round_trip")
    index = warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return warc.read_records(index, output_dir).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, to check them for contamination."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(_read_documents(spark, data_dir), items)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 2,000 strongest collocations of 2 to 5 words for each language."""
    collocations_df = collocations.find_collocations(_read_documents(spark, data_dir))
    return collocations.top_n_per_language(collocations_df)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
