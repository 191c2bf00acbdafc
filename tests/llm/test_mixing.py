"""Test source mixing against targets computed by iteratively redistributing the token budget."""

from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, transform

from almoner.llm import mixing, queries
from almoner.storage import materialize
from tests.llm.support import to_multiset, read_table_rows, table, split_words
from tests.support import records, settings, measure_shuffle_bytes

SMALL_BLOCK_OPTIONS = {"block_tokens": 7, "blocks_per_shard": 5}


def compute_source_targets(rows: list[tuple]) -> dict[str | None, float]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_targets(sampled_rows: list[dict], rows: list[tuple]) -> None:
    targets = compute_source_targets(rows)
    totals = Counter()
    sizes = to_multiset((row["doc_id"], row["size"]) for row in sampled_rows)
    assert sizes == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in sampled_rows:
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = round(row["target"]) // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        totals[row["source"]] += row["taken"]
    assert all(
        abs(totals[source] - target) <= 0.5 + 1e-9 for source, target in targets.items()
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows whose generated words encode their document and position, so output is traceable."""
    sources = ["hot"] * 30 + ["Z", "a", "a", "", "～", "\U0001f642", None, None]
    rows = [
        (n, "\n".join(f"{n}:{k}" for k in range(1 + n * 37 % 60)), source)
        for n, source in enumerate(sources)
    ]
    return [*rows, rows[31], (None, "x y z", "a"), (50, None, "a"), (51, " ", "empty")]


@pytest.fixture(scope="module")
def mix(spark):
    weights = mixing.cycling_weights(1, 2, 3)
    return mixing.plan_mix(
        table(spark, make_edge_case_rows()), weights, **SMALL_BLOCK_OPTIONS
    )


def test_query_matches_source_targets(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text", "source")
    assert_matches_targets(records(queries.source_mixing(spark, small_dir)), rows)


def test_edge_case_rows_with_exhausted_sources(mix):
    assert_matches_targets(records(mix.taken()), make_edge_case_rows())


def test_round_quotas_omit_rounds_without_draws(spark):
    quota = "IF(id = 0, 5000, id % 4) AS quota"
    sources_df = spark.range(300).selectExpr("string(id) AS stream", quota)
    quotas_pdf = mixing._allocate_round_quotas(
        sources_df, n_rounds=100, seed=0
    ).toPandas()
    assert (
        len(quotas_pdf) == 100 + 75 * (1 + 2 + 3)
        and not quotas_pdf.duplicated(["stream", "round"]).any()
    )
    assert quotas_pdf.groupby("round").size().max() < 20
    for _, group in quotas_pdf.sort_values("first_draw").groupby("stream"):
        assert [*group.first_draw, group.quota.max()] == [0, *group.n_draws.cumsum()]


def test_blocks_of_very_long_text_contain_each_word_once(spark):
    words = [f"w{n}" for n in range(200_000)]
    documents_df = table(spark, [(1, " ".join(words), "web")])
    blocks = records(mixing.plan_mix(documents_df, lit(1)).blocks(documents_df))
    expected = [words[start : start + 1024] for start in range(0, len(words), 1024)]
    assert sorted(list(map(str.strip, block["tokens"])) for block in blocks) == sorted(
        expected
    )


def test_query_counts_tokens_from_filled_blocks(spark, small_dir, monkeypatch):
    original_blocks = mixing.MixPlan.blocks
    block_tokens = []

    def get_first_block(self, documents):
        block_df = original_blocks(self, documents).where("shard = 0 AND slot = 0")
        block_tokens.extend(block_df.first().tokens)
        return block_df

    monkeypatch.setattr(mixing.MixPlan, "blocks", get_first_block)
    sampled_rows = records(queries.source_mixing(spark, small_dir))
    assert sum(row["taken"] for row in sampled_rows) == len(block_tokens) > 0


@pytest.mark.parametrize("hashed", [False, True])
def test_filled_block_token_counts_match_plan(spark, mix, hashed):
    tokens = transform(mixing.words(), lambda word: F.hash(word)) if hashed else None
    blocks_df = mix.blocks(table(spark, make_edge_case_rows()), tokens)
    assert to_multiset(mix.taken(blocks_df)) == to_multiset(mix.taken())


@pytest.mark.parametrize("n_tasks", ["1", "7"])
def test_blocks_match_planned_spans_for_edge_case_and_duplicate_rows(spark, n_tasks):
    rows = (
        make_edge_case_rows()
        + [(60, "again and again", "hot")] * 40
        + [(61, "", "hot")] * 20
    )
    rows += [
        (60, "again and again", None),
        (60, "same id", "hot"),
        (None, "no id", "hot"),
    ]
    rows += [(62, " ".join(map(str, range(900))), "a"), (None, None, None)]
    words_by_doc = {
        (doc_id, len(split_words(text))): split_words(text) for doc_id, text, _ in rows
    }
    documents_df = table(spark, rows)
    weights = mixing.cycling_weights(1, 0, 3)
    with settings(spark, shuffle_partitions=n_tasks):
        plan = mixing.plan_mix(documents_df, weights, **SMALL_BLOCK_OPTIONS, seed=3)
        blocks = records(plan.blocks(documents_df))
    expected = defaultdict(list)
    for span in plan.spans.where("n_tokens > 0").orderBy("place").collect():
        doc_words = words_by_doc[span.doc_id, span.size]
        expected[span.shard, span.slot] += doc_words[span.first_token :][
            : span.n_tokens
        ]
    actual = [
        ((block["shard"], block["slot"]), list(map(str.strip, block["tokens"])))
        for block in blocks
    ]
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    ("doc_id", "source"),
    [("id", "'web'"), ("id", "string(id)"), ("IF(id % 5 = 0, 0, id)", "'web'")],
    ids=["one source", "a source per document", "a much repeated row"],
)
def test_filling_blocks_shuffles_text_once_without_skew(spark, doc_id, source):
    input_df = spark.range(4000).selectExpr(
        f"{doc_id} AS doc_id",
        "repeat(md5(string(doc_id)) || ' ', 100) AS text",
        f"{source} AS source",
    )
    documents_df = materialize(input_df)
    blocks_df = mixing.plan_mix(documents_df, lit(1)).blocks(documents_df)
    n_bytes = documents_df.agg(F.sum(F.length("text"))).first()[0]
    assert measure_shuffle_bytes(blocks_df) < 1.4 * n_bytes
    partition_sizes = records(
        blocks_df.groupBy(spark_partition_id()).agg(expr("sum(size(tokens)) AS n"))
    )
    assert (
        len(partition_sizes) == 8
        and max(row["n"] for row in partition_sizes) < 1.2 * 4000 * 100 / 8
    )


def test_lengths_mark_document_boundaries_within_block(spark, mix):
    texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    for block in records(mix.blocks(table(spark, make_edge_case_rows()))):
        assert sum(block["lengths"]) == len(block["tokens"])
        tokens = iter(block["tokens"])
        for doc_id, length in zip(block["doc_ids"], block["lengths"], strict=True):
            assert "".join(islice(tokens, length)) in texts[doc_id]


def test_blocks_are_full_and_shards_are_balanced(spark, mix):
    blocks = records(mix.blocks(table(spark, make_edge_case_rows())))
    n_sampled_tokens = sum(row.taken for row in mix.taken().collect())
    assert sum(len(block["tokens"]) for block in blocks) == n_sampled_tokens
    assert all(len(block["tokens"]) <= 7 for block in blocks)
    assert (
        max(
            Counter(
                block["source"] for block in blocks if len(block["tokens"]) < 7
            ).values()
        )
        <= 3
    )
    shard_sizes = Counter(block["shard"] for block in blocks)
    assert (
        len(shard_sizes) > 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert to_multiset(
        (block["shard"], block["slot"]) for block in blocks
    ) == to_multiset(
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    )


def test_mixed_documents_and_blocks_contain_same_words(spark, mix):
    documents_df = table(spark, make_edge_case_rows())
    mixed_df = mix.documents(documents_df)
    assert mixed_df.columns == documents_df.columns
    tokens = (
        token
        for block in records(mix.blocks(documents_df))
        for token in block["tokens"]
    )
    block_word_counts = Counter(map(str.strip, tokens))
    assert (
        Counter(word for row in records(mixed_df) for word in split_words(row["text"]))
        == block_word_counts
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    reordered_df = table(other_session, make_edge_case_rows()[::-1])
    weights = mixing.cycling_weights(1, 2, 3)
    assert to_multiset(
        mixing.plan_mix(reordered_df, weights, **SMALL_BLOCK_OPTIONS).spans
    ) == to_multiset(mix.spans)
    reseeded_plan = mixing.plan_mix(
        reordered_df, weights, **SMALL_BLOCK_OPTIONS, seed=1
    )
    assert to_multiset(reseeded_plan.taken()) != to_multiset(mix.taken())


def test_named_weights_downsample_very_long_document(spark):
    rows = [
        (1, "w " * 300_000, "long"),
        (2, "v " * 50_000, None),
        (3, "u " * 50_000, "unnamed"),
    ]
    weights = mixing.weights_by_name({"long": 3, None: 1})
    sampled_df = mixing.plan_mix(table(spark, rows), weights, share=0.5).taken()
    assert to_multiset(sampled_df, "doc_id", "taken") == to_multiset(
        [(1, 150_000), (2, 50_000), (3, 0)]
    )


def test_permute_index_is_bijective_with_few_fixed_points(spark):
    sizes_df = spark.sql("VALUES 1L, 2L, 97L, 1000L t(n)")
    indexes_df = sizes_df.selectExpr("n", "explode(sequence(0L, n - 1)) AS i")
    permuted_df = indexes_df.withColumn(
        "to", mixing.permute_index(col("i"), col("n"), lit(5))
    )
    assert to_multiset(permuted_df, "n", "to") == to_multiset(indexes_df)
    assert permuted_df.where("i = to").count() < 12


def test_empty_table(spark):
    empty_df = table(spark, [])
    mix = mixing.plan_mix(empty_df, mixing.cycling_weights(1, 2, 3))
    assert mix.taken().collect() == mix.documents(empty_df).collect() == []
    assert mix.taken(mix.blocks(empty_df)).collect() == []
