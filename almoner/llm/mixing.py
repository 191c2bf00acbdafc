"""Mix sources according to target weights, in fixed-length token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its block count per source from a multinomial distribution. The
   probabilities follow the remaining quotas, so every source meets its target exactly.
3. A source's draws are mapped through a pseudorandom permutation of its blocks, one per epoch.
4. The sampled block indexes are joined with the documents that fill them.

Planning shuffles only ids and sizes, and is deterministic for a given seed and input. To fill the
blocks, each text is shuffled directly to the task for its section (a range of consecutive blocks).

Rows with a null source form a single source. Empty texts count toward their source but are never
sampled. Identical rows are separate documents, and rows with a null id are mixed like any other.
Null text is treated as empty, other columns do not affect the plan, and an empty input produces an
empty mix.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from almoner.llm.documents import (
    ROW_KEY,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    doc_id,
    elements,
    bind_once,
    deduplicate_by_key,
    row_key_columns,
    text,
    pack_row,
)
from almoner.llm.repeats import build_salted_tag_filter, salt_duplicates
from almoner.operators.joins import salted_join
from almoner.operators.ranking import with_positions, quantile_range, running_totals
from almoner.session import shuffle_partitions
from almoner.storage import materialize, scratch_space

BLOCK_TOKENS = 1024
BLOCKS_PER_SHARD = 4096
MAX_EPOCHS = 3

# Shards are sampled in rounds. Each round gets an equal share of every source's quota, so rounds
# can be sampled in parallel.
_SHARDS_PER_ROUND = 16
_SWAP_ROUNDS = 48

# Many sections per task balance the load. Section bounds are broadcast, so their number is capped.
_BUCKETS_PER_TASK = 64
_MAX_BUCKETS = 1 << 17

_DOCUMENT_KEY = ["stream", *ROW_KEY]


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources sorted in code point order, nulls last."""
    return lit(list(weights))[(col("position") % len(weights)).cast("int")]


def words() -> Column:
    """Split ``text`` into the default tokens: words with their trailing whitespace."""
    return _split_words(text())


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that maps document spans to output blocks.

    ``spans`` has one row per part of a document in a sampled block, with the block's ``shard`` and
    ``slot``, the ``epoch``, and the span's ``first_token`` and ``n_tokens`` within the document.
    Unsampled spans have a null shard and zero tokens.
    """

    spans: DataFrame
    block_tokens: int
    seed: int

    def taken(self, blocks: DataFrame | None = None) -> DataFrame:
        """Return each row's size, its source's size and target, and its sampled tokens (``taken``).

        Tokens are counted from the filled ``blocks`` if provided, and from the plan otherwise.
        """
        doc_columns = ["doc_id", "size", "source_size", "target"]
        if blocks is None:
            per_document = self.spans.groupBy("stream", "place", "source", *doc_columns)
            totals = per_document.agg(F.sum("n_tokens").alias("taken"))
        else:
            # Sum after the join so the aggregation uses no memory in the tasks that hold the texts.
            parts = blocks.select(
                _source_key(), inline(arrays_zip("places", "lengths"))
            )
            span_lengths = parts.withColumnRenamed("places", "place").hint("merge")
            joined = self._first_spans().join(span_lengths, ["stream", "place"], "left")
            first_values = [
                first(name).alias(name) for name in ("source", *doc_columns)
            ]
            totals = joined.groupBy("stream", "place").agg(
                *first_values, F.sum("lengths").alias("taken")
            )
        return totals.select(*doc_columns, zeroifnull("taken").alias("taken"), "source")

    def blocks(self, documents: DataFrame, tokens: Column | None = None) -> DataFrame:
        """Build training blocks with ``shard``, ``slot``, ``source``, ``doc_ids`` and ``tokens``.

        For each entry in ``doc_ids``, ``lengths`` holds its token count in the block and ``places``
        holds its position in the source, which distinguishes documents with duplicate or null ids.
        Only the last block of each epoch of a source can be partial.
        """
        # Shuffle words as a string, which is much smaller than an array of words.
        as_text = tokens is None
        content = (text() if as_text else tokens).alias("content")
        # Drop empty documents: they fill no block, and any number of them could land in one section.
        non_empty = documents.where(
            text().rlike(WORD_PATTERN) | (F.size(words() if as_text else tokens) > 0)
        )
        rows = non_empty.select(
            _source_key(), *row_key_columns(), content, lit(0).alias("tiebreak")
        )

        def pack(part: Column) -> Column:
            return array_join(part, "") if as_text else part

        def unpack(packed: Column) -> Column:
            return _split_words(packed) if as_text else packed

        def slice_spans(doc_tokens: Column) -> Column:
            return transform(
                "spans",
                lambda span: span.withField(
                    "part", pack(_slice_span(doc_tokens, span))
                ),
            )

        def build_block(parts: Column) -> Column:
            lengths = transform(parts, lambda part: F.size(part))
            return array(
                struct(flatten(parts).alias("tokens"), lengths.alias("lengths"))
            )

        block_key = ["shard", "slot", "source"]
        span_fields = [*block_key, "place", "doc_id", "first_token", "n_tokens"]
        joined = self._attach(rows, [], span_fields, by_section=True)
        parts = joined.select(
            "task", inline(bind_once(unpack(col("content")), slice_spans))
        )
        sorted_parts = sort_array(collect_list(struct("place", "doc_id", "part")))
        grouped = parts.groupBy("task", *block_key).agg(sorted_parts.alias("parts"))
        return grouped.select(
            *block_key,
            col("parts.doc_id").alias("doc_ids"),
            inline(bind_once(transform("parts.part", unpack), build_block)),
            col("parts.place").alias("places"),
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return a word-tokenized mix as one row per document and epoch, keeping all columns.

        Text that is fully sampled in an epoch is unchanged. Otherwise its sampled spans are
        concatenated in order, so words that were not adjacent may become adjacent.
        """
        rows = documents.select(_source_key(), *row_key_columns(), *pack_row(documents))
        joined = self._attach(rows, ["epoch", "size"], ["first_token", "n_tokens"])

        def concat_spans(all_words: Column) -> Column:
            parts = transform("spans", lambda span: _slice_span(all_words, span))
            return array_join(flatten(parts), "")

        n_sampled = aggregate("spans", lit(0), lambda acc, span: acc + span.n_tokens)
        sampled_text = when(n_sampled == col("size"), col("text")).otherwise(
            bind_once(words(), concat_spans)
        )
        with_text = joined.withColumn("text", col("row.text").cast("string"))
        return with_text.select(
            col("row").withField("text", sampled_text).alias("row")
        ).select("row.*")

    def _first_spans(self) -> DataFrame:
        """Return exactly one span per document, however many epochs sample it (including none)."""
        return self.spans.where("first_token = 0 AND zeroifnull(epoch) = 0")

    def _attach(
        self,
        rows: DataFrame,
        group_columns: list[str],
        span_fields: list[str],
        *,
        by_section: bool = False,
    ) -> DataFrame:
        """Join each document with a sorted array of its sampled ``spans``.

        With ``by_section``, all spans of a block share a ``task`` and are colocated in its partition.
        """
        sampled = self.spans.where("n_tokens > 0")
        join_key = _DOCUMENT_KEY
        if by_section:
            rows, sampled = self._deal_sections(rows)
            join_key = ["task", *join_key]
        per_document = sampled.groupBy(*join_key, "copy", "place", *group_columns)
        span_lists = per_document.agg(
            sort_array(collect_list(struct(*span_fields))).alias("spans")
        )
        texts = deduplicate_by_key(rows, join_key)
        if by_section:
            return texts.join(span_lists, join_key)
        joined = texts.join(span_lists.where("copy IS NULL"), _DOCUMENT_KEY)
        if (skewed_spans := span_lists.where("copy IS NOT NULL")).isEmpty():
            return joined
        # Salting shuffles the texts a second time, so apply it only to heavily duplicated rows.
        skewed_texts = texts.join(
            skewed_spans.select(*_DOCUMENT_KEY).distinct(), _DOCUMENT_KEY, "left_semi"
        )
        salted = salted_join(
            skewed_spans, skewed_texts, "tag", "inner", also_on=["stream", "rank"]
        )
        return joined.unionByName(salted)

    def _deal_sections(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Co-partition documents and sampled spans by the ``task`` that fills their blocks.

        A source's sections are assigned to tasks round-robin, so large sources are spread evenly.
        """
        n_tasks = shuffle_partitions(rows.sparkSession)
        task = pmod(F.hash("stream") + col("section"), lit(n_tasks)).cast("int")
        spans = self._in_sections(min(_BUCKETS_PER_TASK * n_tasks, _MAX_BUCKETS))
        sampled = spans.where("n_tokens > 0").withColumn("task", task)
        assigned = _assign_buckets(rows, spans, self.seed).select(
            *rows.columns, task.alias("task")
        )
        if (is_skewed := build_salted_tag_filter(spans)) is not None:
            # Only the plan records where salted duplicates are placed, so join their texts with it.
            skewed_keys = (
                sampled.where(is_skewed).select(*_DOCUMENT_KEY, "task").distinct()
            )
            skewed_texts = deduplicate_by_key(rows.where(is_skewed), _DOCUMENT_KEY)
            salted = salted_join(
                skewed_keys, skewed_texts, "tag", "inner", also_on=["stream", "rank"]
            )
            assigned = assigned.where(~is_skewed).unionByName(
                salted, allowMissingColumns=True
            )
        return assigned.repartitionById(n_tasks, "task"), sampled.repartitionById(
            n_tasks, "task"
        )

    def _in_sections(self, target_sections: int) -> DataFrame:
        """Return the spans with their ``section`` and their source's section count, ``n_sections``.

        A text is replicated in full to every section it overlaps. Sections are at least as long as
        the token-weighted mean document size, so this adds about one copy of the corpus at worst.
        """
        weighted_mean = "try_divide(sum(double(size) * size), sum(size))"
        n_tokens, mean_size = (
            self._first_spans().selectExpr("sum(size)", weighted_mean).first()
        )
        section_tokens = max(n_tokens / target_sections, mean_size) if n_tokens else 1
        n_blocks = math.ceil(section_tokens / self.block_tokens)
        return self.spans.selectExpr(
            "*",
            f"block div {n_blocks} AS section",
            f"(source_size - 1) div {n_blocks * self.block_tokens} + 1 AS n_sections",
        )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count, allocated to sources by ``weight``.

    ``weight`` is an expression over ``source`` and its ``position`` in code point order. ``size`` is
    a document's token count and defaults to its word count. Each source is sampled for at most
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    """
    size = (
        regexp_count(text(), lit(WORD_PATTERN))
        if size is None
        else coalesce(size, lit(0))
    )
    source = col("source").cast("string").alias("source")
    columns = [
        doc_id(),
        *row_key_columns(),
        source,
        _source_key(),
        size.cast("bigint").alias("size"),
    ]
    with scratch_space() as checkpoint:
        doc_sizes = checkpoint(documents.select(*columns))
        source_sizes = checkpoint(
            doc_sizes.groupBy("stream", "source").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = _add_source_targets(
            checkpoint(_add_source_weights(source_sizes, weight)), share, max_epochs
        )
        slots = _assign_slots(sources, block_tokens, blocks_per_shard, seed)
        packed = _pack_blocks(salt_duplicates(doc_sizes), sources, block_tokens, seed)

        offset = col("offset")
        block_start = col("block") * block_tokens
        start = greatest(offset, block_start)
        end = least(offset + col("size"), block_start + coalesce("length", lit(0)))
        # Force a sort-merge join: slots grow with the corpus, but Spark estimates their size from
        # the few rows they are generated from.
        spans = packed.join(
            slots.hint("merge"), ["stream", "block"], "left"
        ).withColumns(
            {
                "first_token": (start - offset).cast("int"),
                "n_tokens": greatest(end - start, lit(0)).cast("int"),
            }
        )
        return MixPlan(materialize(spans.drop("offset", "length")), block_tokens, seed)


def _split_words(text_col: Column) -> Column:
    return regexp_extract_all(text_col, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)


def _slice_span(tokens: Column, span: Column) -> Column:
    return elements(tokens, span.first_token, span.n_tokens)


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("stream")


def _shuffle_key(seed: int, copy_index: Column) -> Column:
    """Return the pseudorandom sort key that orders documents within a source."""
    return xxhash64(lit(seed), *ROW_KEY, copy_index)


def _assign_buckets(rows: DataFrame, spans: DataFrame, seed: int) -> DataFrame:
    """Emit each document once per ``section`` that may need it, without shuffling the documents.

    Documents are ordered by their ``draw`` sort key, so a section is defined by its minimum and
    maximum key. Keys are binned into about as many cells as the source has sections, which turns
    the range lookup into an equi-join. Single-section sources need no lookup entry, however many
    there are.
    """
    sampled_key = when(col("n_tokens") > 0, _shuffle_key(seed, col("copy")))
    cell_width = expr(f"{2**63 - 1} div n_sections * 2 AS width")
    per_section = spans.where("n_sections > 1").groupBy("stream", cell_width, "section")
    bounds = materialize(
        per_section.agg(
            F.min(sampled_key).alias("low"), F.max(sampled_key).alias("high")
        )
    )
    cells = bounds.withColumn(
        "cell", expr("explode(sequence(low div width, high div width))")
    )
    return (
        rows.withColumn("draw", _shuffle_key(seed, lit(None)))
        .join(broadcast(bounds.select("stream", "width").distinct()), "stream", "left")
        .withColumn("cell", expr("draw div width"))
        .join(broadcast(cells.drop("width")), ["stream", "cell"], "left")
        .where("width IS NULL OR draw BETWEEN low AND high")
        .withColumn("section", zeroifnull("section"))
    )


def _add_source_weights(sources: DataFrame, weight: Column) -> DataFrame:
    """Add each source's ``weight``. Ranking is range-partitioned on the name's first six bytes."""
    prefix_sql = "bigint(conv(rpad(hex(source), 12, '0'), 16, 10))"
    keyed = sources.withColumn("initials", expr(f"coalesce({prefix_sql}, {1 << 48})"))
    ranked = with_positions(
        keyed, [asc_nulls_last("source")], quantile_range(keyed, "initials")
    )
    return ranked.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))


def _add_source_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Return each source's ``source_size`` and ``target`` token count, allocated by water-filling.

    Sources are exhausted in order of supply per unit weight. For each source, assuming that all
    earlier ones are exhausted gives a level of tokens per unit weight for the rest. The highest
    of these levels is used.
    """
    supply = max_epochs * col("source_size")
    weighted = sources.where("weight > 0").withColumns(
        {"supply": supply, "reach": supply / col("weight")}
    )
    ranges = quantile_range(weighted, "reach")
    cumulative = running_totals(
        weighted, ["supply", "weight"], ["reach", "stream"], ranges
    )

    token_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    levels = try_divide(
        token_budget - col("supply_before"), expr("weight_total - weight_before")
    )
    level = cumulative.agg(F.max(levels)).first()[0] or 0.0
    target = least(supply, level * col("weight"))
    return sources.select("stream", "source_size", target.alias("target"))


def _pack_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return one row per document and overlapping ``block``, with its ``place`` and token ``offset``."""
    range_bits = shuffle_partitions(doc_sizes.sparkSession).bit_length() + 1
    keyed = doc_sizes.withColumns(
        {"draw": _shuffle_key(seed, col("copy")), "one": lit(1)}
    )
    ranges = shiftright("draw", 64 - range_bits)
    with_offsets = running_totals(
        keyed, ["size", "one"], ["draw", *ROW_KEY], ranges, ["stream"]
    )

    # Salt the join with the source targets so that a large source is spread across many tasks.
    salts = explode(sequence(lit(0), lit(2**range_bits - 1))).alias("salt")
    salted = with_offsets.withColumn("salt", pmod("draw", lit(2**range_bits)))
    with_targets = salted.join(sources.select("*", salts), ["stream", "salt"])

    first_block = expr(f"size_before div {block_tokens}")
    last_block = expr(f"(size_before + greatest(size, 1) - 1) div {block_tokens}")
    return with_targets.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        col("one_before").alias("place"),
        col("size_before").alias("offset"),
        explode(sequence(first_block, last_block)).alias("block"),
    )


def _assign_slots(
    sources: DataFrame, block_tokens: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return one row per ``shard`` and ``slot``, with its assigned ``block`` and the ``length`` used."""
    quotas = sources.where("source_size > 0").selectExpr(
        "stream",
        "source_size",
        "bigint(round(target)) AS wanted",
        f"(source_size + {block_tokens - 1}) div {block_tokens} AS n_blocks",
        f"""wanted div source_size * n_blocks
            + (wanted % source_size + {block_tokens - 1}) div {block_tokens} AS quota""",
    )
    n_shards = math.ceil(
        (quotas.agg(F.sum("quota")).first()[0] or 1) / blocks_per_shard
    )
    n_rounds = math.ceil(n_shards / _SHARDS_PER_ROUND)
    round_quotas = _allocate_round_quotas(quotas, n_rounds, seed)
    counts = round_quotas.groupBy("round").applyInArrow(
        lambda table: _distribute_round(table, math.ceil(n_shards / n_rounds), seed),
        round_quotas.schema,
    )

    draw_index = expr("explode(sequence(first_draw, first_draw + n_draws - 1))")
    by_shard = counts.repartition(
        min(n_shards, shuffle_partitions(sources.sparkSession)), "shard"
    )
    draws = by_shard.withColumn("draw", draw_index).selectExpr(
        "*",
        "draw div n_blocks AS epoch",
        "draw % n_blocks AS index",
        f"source_size div {block_tokens} AS n_full",
        f"least(wanted - epoch * source_size, source_size) - index * {block_tokens} AS tokens_left",
    )
    index, n_full = col("index"), col("n_full")
    block = permute_index(index, n_full, xxhash64(lit(seed), "stream", "epoch"))
    slot_order = [xxhash64(lit(seed), "stream", "draw"), "stream", "draw"]
    return draws.select(
        "stream",
        when(index < n_full, block).otherwise(index).alias("block"),
        "shard",
        (row_number().over(Window.partitionBy("shard").orderBy(*slot_order)) - 1).alias(
            "slot"
        ),
        "epoch",
        least("tokens_left", lit(block_tokens)).alias("length"),
    )


def _allocate_round_quotas(sources: DataFrame, n_rounds: int, seed: int) -> DataFrame:
    """Return one row per source and ``round`` it is sampled in, with ``first_draw`` and ``n_draws``.

    A source whose ``quota`` is below the number of rounds is sampled in evenly spaced rounds,
    starting at a random one. The row count therefore never exceeds the block count.
    """
    partitioned = sources.repartition(
        shuffle_partitions(sources.sparkSession), "stream"
    )
    active_sources = partitioned.where("quota > 0").withColumn(
        "n_turns", least("quota", lit(n_rounds))
    )
    first_round = f"pmod(xxhash64({seed}, stream), {n_rounds})"
    return active_sources.withColumn(
        "turn", expr("explode(sequence(0, n_turns - 1))")
    ).selectExpr(
        *sources.columns,
        f"({first_round} + turn * {n_rounds} div n_turns) % {n_rounds} AS round",
        "quota * turn div n_turns AS first_draw",
        "quota * (turn + 1) div n_turns - first_draw AS n_draws",
        "0L AS shard",
    )


def _distribute_round(sources: pa.Table, n_shards: int, seed: int) -> pa.Table:
    """Distribute each source's draws for one round across evenly sized shards."""
    sources = sources.sort_by("stream")
    round_index = sources["round"][0].as_py()
    rng = np.random.default_rng([seed, round_index])
    next_draw = sources["first_draw"].to_numpy()
    remaining = sources["n_draws"].to_numpy()
    source_info = sources.drop_columns(["first_draw", "n_draws", "shard"])
    shards = []
    for shard in range(n_shards):
        n_slots = math.ceil(remaining.sum() / (n_shards - shard))
        counts = np.zeros_like(remaining)
        while n_unfilled := n_slots - counts.sum():
            available = remaining - counts
            counts += np.minimum(
                rng.multinomial(n_unfilled, available / available.sum()), available
            )
        draw_columns = [
            next_draw,
            counts,
            np.full_like(remaining, round_index * n_shards + shard),
        ]
        shard_table = pa.table(
            [*source_info.columns, *draw_columns], sources.column_names
        )
        shards.append(shard_table.filter(counts > 0))
        next_draw = next_draw + counts
        remaining = remaining - counts
    return pa.concat_tables(shards)


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of 0 to n - 1, using the swap-or-not shuffle."""

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), n) - value, n)
        should_swap = xxhash64(key, step, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    return aggregate(sequence(lit(1), lit(_SWAP_ROUNDS)), index, swap_or_not)
