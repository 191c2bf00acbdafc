"""A language model over full mission prefixes, stored as tables and scored with joins and windows.

The model is interpolated, modified Kneser-Ney (Chen and Goodman, 1998). Each context assigns a
discounted probability to its observed continuations, and backs off to the next shorter context
with the remaining mass. Contexts shorter than the full prefix use continuation counts: the number
of distinct longer contexts in which a continuation occurs.

A context is a string of token ids, most recent first, with a trailing padding id marking the start
of the text. Short contexts are shared by many prefixes and have one row each. Long contexts are
mostly unique, so their counts are stored on the prefix rows. All long contexts of a prefix extend
the shortest one, its stem, so a single shuffle by stem co-locates them. The tables are never
collected to the driver.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    get,
    isnotnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform_values,
    try_element_at,
    when,
)

from almoner.functions.literals import nested_lit
from almoner.operators.joins import salted_join
from almoner.operators.vocabulary import PADDING_ID
from almoner.session import shuffle_partitions
from almoner.storage import materialize, scratch_space

# Context lengths between the empty context and the full prefix.
REACHES = (1, 2, 3, 4, 8)

# How many of those lengths count as short. Their cardinality is too low to partition without skew.
_N_SHORT_CONTEXTS = 2

# Approximate number of rows that a task can sort without spilling.
_ROWS_PER_TASK = 400_000

# Counts of 1, 2, and 3 or more each have their own discount.
_N_DISCOUNTS = 3
_USUAL_DISCOUNT, _LEAST_DISCOUNT = 0.75, 0.1


@dataclass(frozen=True)
class KneserNey:
    """``contexts`` holds each short ``context`` with its ``shares``, ``backoff`` and ``best`` id.

    ``beginnings`` holds each observed pair of ``history`` and ``target_id``, with a count column
    such as ``n_3`` per long level. Only one of the rows that share a context and a target stores
    their count.
    """

    contexts: DataFrame
    beginnings: DataFrame
    discounts: list[list[float]]
    n_ids: int
    reaches: Sequence[int] = REACHES

    @classmethod
    def fit(
        cls, encoded: DataFrame, n_ids: int, context_lengths: Sequence[int] = REACHES
    ) -> "KneserNey":
        """Fit on all rows of padded ``ids``. Empty input gives a uniform distribution over ids."""
        if (
            list(context_lengths) != sorted(set(context_lengths))
            or min(context_lengths, default=1) < 1
        ):
            raise ValueError("the lengths of contexts must be positive and ascending")
        examples = explode_positions(encoded.select("ids"))
        levels = _long_context_levels(context_lengths)
        prefixes_df = materialize(_count_prefixes(examples, context_lengths))
        stack_args = ", ".join(f"{level}, n_{level}" for level in levels)
        long_counts = prefixes_df.selectExpr(
            f"stack({len(levels)}, {stack_args}) AS (level, n)"
        )

        with scratch_space() as materialize_temp:
            stem_counts = _adjusted_counts(
                _truncate_to_stems(examples, context_lengths), context_lengths
            )
            counts = materialize_temp(stem_counts.where(col("level") < levels.start))
            discounts = _discounts(
                counts.select("level", "n").union(long_counts), levels.stop
            )
            discount = _discount(discounts, col("level"), col("n"))
            discounted_counts = map_from_entries(
                collect_list(struct("target_id", col("n") - discount))
            )
            grouped_df = counts.groupBy("context").agg(
                discounted_counts.alias("kept"),
                F.sum(discount).alias("spare"),
                F.sum("n").alias("total"),
            )
            discounted_probs = transform_values(
                "kept", lambda _, n: n / col("total")
            ).alias("shares")
            probs_df = materialize_temp(
                grouped_df.select(
                    "context", discounted_probs, expr("spare / total AS backoff")
                )
            )

            unranked_df = probs_df.withColumn(
                "best", lit(None).cast("struct<p: double, id: int>")
            )
            observed_df = counts.selectExpr("context AS history", "target_id")
            scored_df = cls(
                unranked_df, prefixes_df, discounts, n_ids, context_lengths
            )._after_short(observed_df)
            best_df = scored_df.groupBy(col("history").alias("context")).agg(
                expr("max(struct(result.p_target AS p, target_id AS id)) AS best")
            )
            contexts_df = materialize(probs_df.join(best_df, "context"))
        return cls(contexts_df, prefixes_df, discounts, n_ids, context_lengths)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Run ``predict`` at every position. The columns besides ``ids`` must form a unique key."""
        return self.predict(explode_positions(encoded)).drop("history")

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted_id``, ``p_target`` and ``p_predicted`` to distinct examples.

        Each example has a ``history`` and a ``target_id``. The argmax is exact: the most likely id
        after a context was either observed after it or is the argmax of the next shorter context.
        """
        passthrough_cols = [
            name for name in examples.columns if name not in ("history", "target_id")
        ]
        queries_df = examples.select(
            "history", "target_id", struct(*passthrough_cols).alias("asked")
        )
        combined_df = self.beginnings.unionByName(queries_df, allowMissingColumns=True)
        stems_df = self._after_short(
            materialize(_truncate_to_stems(combined_df, self.reaches).distinct())
        )
        with_stems_df = combined_df.unionByName(stems_df, allowMissingColumns=True)
        scored_df = self._after_long(
            _partition_by_stem(with_stems_df, self.reaches, combined_df.count())
        )
        predictions_df = scored_df.where("asked IS NOT NULL").selectExpr(
            "asked.*",
            "history",
            "target_id",
            "result.best.id AS predicted_id",
            "result.p_target AS p_target",
            "result.best.p AS p_predicted",
        )
        return predictions_df.select(
            *examples.columns, "predicted_id", "p_target", "p_predicted"
        )

    def _after_short(self, examples: DataFrame) -> DataFrame:
        """Add a ``result`` column to distinct examples by interpolating their short contexts."""
        short_contexts = F.slice(
            _backoff_contexts(self.reaches), 1, _long_context_levels(self.reaches).start
        )
        exploded_contexts = posexplode(short_contexts).alias("level", "context")
        joined_df = salted_join(
            examples.select("*", exploded_contexts), self.contexts, "context", "left"
        )
        discounted_prob = coalesce(try_element_at("shares", "target_id"), lit(0.0))
        level_stats = struct("level", discounted_prob.alias("share"), "backoff", "best")
        # Project before aggregating, which would otherwise sort rows along with their full maps.
        level_stats_df = joined_df.select(
            *examples.columns, when(isnotnull("backoff"), level_stats).alias("link")
        )

        uniform_prob = f"{1 / self.n_ids!r}D"
        initial_value = expr(
            f"struct({uniform_prob} AS p_target, struct({uniform_prob} AS p, 0 AS id) AS best)"
        )
        result = aggregate(
            sort_array(collect_list("link")), initial_value, _interpolate_level
        )
        return level_stats_df.groupBy(*examples.columns).agg(result.alias("result"))

    def _after_long(self, df: DataFrame) -> DataFrame:
        """Propagate each stem and target's ``result`` to its rows and interpolate long contexts."""
        levels = _long_context_levels(self.reaches)
        context_cols = [f"context_{level}" for level in levels]

        # Each sort is reused by the windows that follow, whose keys are prefixes of the sort key.
        df = df.sortWithinPartitions("stem", "target_id", *context_cols).withColumn(
            "result",
            first("result", True).over(Window.partitionBy("stem", "target_id")),
        )
        for depth, level in enumerate(levels, 1):
            ngram_window = Window.partitionBy(
                "stem", "target_id", *context_cols[:depth]
            )
            df = df.withColumn(f"seen_{level}", F.max(f"n_{level}").over(ngram_window))

        df = df.sortWithinPartitions("stem", *context_cols)
        for depth, level in enumerate(levels, 1):
            context_window = Window.partitionBy("stem", *context_cols[:depth])
            n = col(f"n_{level}")
            ngram_count = col(f"seen_{level}")
            total = col("total")
            total_discount = F.sum(_discount(self.discounts, level, n)).over(
                context_window
            )
            df = df.withColumns(
                {"total": F.sum(n).over(context_window), "spare": total_discount}
            )

            discounted_prob = coalesce(
                (ngram_count - _discount(self.discounts, level, ngram_count)) / total,
                lit(0.0),
            )
            df = df.withColumns(
                {"share": discounted_prob, "backoff": col("spare") / total}
            )
            candidate = expr(
                "struct(share + backoff * result.p_target AS p, target_id AS id)"
            )
            df = df.withColumn(
                "best", F.max(when(n.isNotNull(), candidate)).over(context_window)
            )

            interpolated = _interpolate_level(
                col("result"), struct("share", "backoff", "best")
            )
            df = df.withColumn(
                "result", when(total > 0, interpolated).otherwise(col("result"))
            )
        return df


def explode_positions(encoded: DataFrame) -> DataFrame:
    """Return one row per ``pos`` that follows a word, with ``target_id`` and full ``history``."""
    n_inputs = f"least(size(array_remove(ids, {PADDING_ID})), size(ids) - 1)"
    history = f"array_join(reverse(slice(ids, 1, place + 1)), ' ') || ' {PADDING_ID}'"
    return (
        encoded.selectExpr(
            "*", f"posexplode(slice(ids, 2, {n_inputs})) AS (place, target)"
        )
        .selectExpr(
            "*", "place + 1 AS pos", "target AS target_id", f"{history} AS history"
        )
        .drop("ids", "place", "target")
    )


def _backoff_contexts(context_lengths: Sequence[int]) -> Column:
    """Return the backoff contexts of ``history``, from the empty context to the full history."""
    truncated = [
        substring_index("history", " ", length) for length in (0, *context_lengths)
    ]
    return array_distinct(array(*truncated, "history"))


def _long_context_levels(context_lengths: Sequence[int]) -> range:
    """Return the indices of the long contexts within ``_backoff_contexts``."""
    return range(
        min(len(context_lengths), _N_SHORT_CONTEXTS) + 1, len(context_lengths) + 2
    )


def _context_stem(context_lengths: Sequence[int]) -> Column:
    """Return the shortest long context of ``history``, or the full history if it has none."""
    long_lengths = context_lengths[_N_SHORT_CONTEXTS:]
    return (
        substring_index("history", " ", long_lengths[0])
        if long_lengths
        else col("history")
    )


def _truncate_to_stems(
    examples: DataFrame, context_lengths: Sequence[int]
) -> DataFrame:
    return examples.select(_context_stem(context_lengths).alias("history"), "target_id")


def _partition_by_stem(
    df: DataFrame, context_lengths: Sequence[int], n_rows: int
) -> DataFrame:
    """Repartition by ``stem`` and add the long contexts, which are null beyond the full history."""
    n_partitions = max(shuffle_partitions(df.sparkSession), n_rows // _ROWS_PER_TASK)
    partitioned_df = df.withColumn("stem", _context_stem(context_lengths)).repartition(
        n_partitions, "stem"
    )
    contexts = {
        f"context_{level}": get("chain", level)
        for level in _long_context_levels(context_lengths)
    }
    return (
        partitioned_df.withColumn("chain", _backoff_contexts(context_lengths))
        .withColumns(contexts)
        .drop("chain")
    )


def _count_prefixes(examples: DataFrame, context_lengths: Sequence[int]) -> DataFrame:
    """Deduplicate examples and add long-context counts, as defined by ``_adjusted_counts``."""
    levels = _long_context_levels(context_lengths)
    keys = ["stem", "target_id", *(f"context_{level}" for level in levels)]
    partitioned_df = _partition_by_stem(examples, context_lengths, examples.count())
    df = partitioned_df.groupBy(*keys, "history").count().sortWithinPartitions(*keys)

    higher_order_count = lit(None)
    for level in reversed(levels):
        ngram_window = Window.partitionBy(*keys)
        context = col(keys.pop())
        increment = when(context == col("history"), col("count")).when(
            higher_order_count.isNotNull(), 1
        )
        df = df.withColumns(
            {
                "n": F.sum(increment).over(ngram_window),
                "one": F.min("history").over(ngram_window),
            }
        )
        df = df.withColumn(f"n_{level}", expr("IF(history = one, n, NULL)"))
        higher_order_count = col(f"n_{level}")
    return df.select("history", "target_id", *(f"n_{level}" for level in levels))


def _interpolate_level(so_far: Column, context: Column) -> Column:
    """Update the lower-order target probability and argmax in ``so_far`` with one more context."""
    backoff_best = so_far.best.withField("p", context.backoff * so_far.best.p)
    best = when(context.best.p >= backoff_best.p, context.best).otherwise(backoff_best)
    p_target = context.share + context.backoff * so_far.p_target
    return struct(p_target.alias("p_target"), best.alias("best"))


def _discount(discounts: list[list[float]], level: Column | int, n: Column) -> Column:
    """Look up the discount for count ``n`` at a level. A null or zero count gives null."""
    level_discounts = nested_lit(discounts, "array<array<double>>")[level]
    return when(n > 0, level_discounts[least(n, lit(_N_DISCOUNTS)).cast("int") - 1])


def _adjusted_counts(examples: DataFrame, context_lengths: Sequence[int]) -> DataFrame:
    """Count ``n`` per context and target: raw for a full prefix, else the continuation count."""
    chain, level = col("chain"), col("level")
    chains_df = examples.select(
        "target_id", _backoff_contexts(context_lengths).alias("chain")
    )
    exploded_df = chains_df.select(
        "*", posexplode("chain").alias("level", "context")
    ).select(
        "level",
        "context",
        "target_id",
        get(chain, level - 1).alias("shorter"),
        (level == size(chain) - 1).alias("is_whole"),
    )
    raw_counts = exploded_df.groupBy(*exploded_df.columns).count()
    increments_df = raw_counts.selectExpr(
        "target_id",
        """stack(2, is_whole, level, context, count,
                    level > 0, level - 1, shorter, 1L) AS (counts, level, context, n)""",
    )
    return (
        increments_df.where("counts")
        .groupBy("level", "context", "target_id")
        .agg(expr("sum(n) AS n"))
    )


def _discounts(counts: DataFrame, n_levels: int) -> list[list[float]]:
    """Estimate each level's discounts from the number of its n-grams with counts 1 to 4."""
    histogram_df = (
        counts.where(col("n") <= _N_DISCOUNTS + 1).groupBy("level", "n").count()
    )
    count_of_counts = Counter(
        {(level, n): count for level, n, count in histogram_df.collect()}
    )

    def estimate_discount(level: int, n: int) -> float:
        if not all(count_of_counts[level, k] for k in (1, n, n + 1)):
            return _USUAL_DISCOUNT
        base_discount = count_of_counts[level, 1] / (
            count_of_counts[level, 1] + 2 * count_of_counts[level, 2]
        )
        estimate = (
            n
            - (n + 1)
            * base_discount
            * count_of_counts[level, n + 1]
            / count_of_counts[level, n]
        )
        # Round to a multiple of 1/1024 so that floating-point sums are exact in any order.
        return round(max(estimate, _LEAST_DISCOUNT) * 1024) / 1024

    return [
        [estimate_discount(level, n + 1) for n in range(_N_DISCOUNTS)]
        for level in range(n_levels)
    ]
