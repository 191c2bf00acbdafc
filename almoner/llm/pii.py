"""Detect PII with regex rules, then bootstrap from their matches to find more.

Seeds are rule matches, plaintext key assignments, and any identifiers the caller provides. An
instance is a seed, a token or group of tokens containing a digit or an at sign, or a string with
the shape of a provided seed, such as two capitalized words for a name. There is no length limit.
Context patterns are built from the two words on either side of a mention, such as "call us on _".

Spark scores the pattern-instance graph iteratively. A pattern is trusted if nearly all of its
distinct instances are known to be of one PII type. Instances of trusted patterns become known,
with slightly lower confidence, and support further patterns. A learned instance is tagged wherever
it occurs, so one that mostly appears in other contexts, like the number 2, is not learned.

Only DataFrame expressions are used. Offsets are 0-based code points, end exclusive. Every row gets
a result, with or without an id. Duplicate rows and duplicate mentions add no evidence. A null text
has no spans, other columns are ignored, and an empty table gives an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from almoner.llm.documents import ROW_KEY, doc_id, bind_once, row_key_columns, text
from almoner.operators.joins import salted_join
from almoner.reporting import report
from almoner.storage import materialize, scratch_space

MIN_CONFIDENCE = 0.7
MIN_TRUSTED_SHARE = 0.05

# Each seed shape needs its own regex search, so exceeding this limit raises an error.
MAX_SHAPES = 64

# Additive smoothing: a pattern is scored as if it had this many extra unknown instances, so that
# a few chance co-occurrences with seeds do not make it trusted.
_PRECISION_SMOOTHING = 2

# An instance inherits this fraction of its best pattern's confidence. Confidence therefore decays
# with each iteration, which guarantees termination.
_CONFIDENCE_DECAY = 0.95

# Up to two words on the same line, each with its leading non-letter characters.
_TWO_WORDS_PATTERN = r"(?:[^\p{L}\n]*+\p{L}++){0,2}"

# A shape replaces each run of one of these character classes with its symbol.
_SHAPE_CHAR_CLASSES = {"0": r"\p{N}", "A": r"\p{Lu}", "a": r"[\p{L}&&\P{Lu}]"}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class _RegexRule:
    """A regex whose leftmost, non-overlapping matches are validated by ``accepts``.

    ``clue`` is a cheap prefilter: a character class that every match contains.
    """

    pattern: str
    clue: str
    accepts: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search
# linear and prevent stack overflows on very long runs of letters or digits.
_RULES = {
    "email": _RegexRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": _RegexRule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", "[0-9]", _is_ip),
    "card": _RegexRule(r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    "phone": _RegexRule(r"\+[0-9][\x20().0-9-]+[0-9]", "[+]", _is_phone),
}
PII_TYPES = tuple(_RULES)

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_IDENTIFIER_RULE = _RegexRule(
    r"(?<![\w.@+%-])(?:[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++(?![\w@])"
    r"|(?=[A-Za-z_.+%-]*+[0-9@])\w++(?:[.@+%-]\w++)*+)",
    "[0-9@]",
    lambda value: lit(True),
)

# A candidate is treated as a secret if it is at least 128 bits of hex, quoted and assigned.
_KEY_ASSIGNMENT_SQL = (
    r"""instance RLIKE '^[0-9a-f]{32,}$' AND before RLIKE '[=:] *["\']$'"""
)


def detect_pii(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    min_trusted_share: float = MIN_TRUSTED_SHARE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, learned, confidence) for every row.

    Spans are ordered by start, then by ``PII_TYPES``. Any span not matched by a rule is flagged as
    learned; a learned span never overlaps a rule span or nests inside another span. ``seeds``
    (instance, kind) are additional known identifiers, which may be of new types. An instance is
    learned only if at least ``min_trusted_share`` of its patterns are trusted.
    """
    rule_mentions = concat(
        *(_extract_mentions(rule, kind) for kind, rule in _RULES.items())
    )
    candidates = concat(
        _extract_mentions(_IDENTIFIER_RULE, None),
        *map(_find_shape_mentions, _get_seed_shapes(seeds)),
    )
    extracted_df = materialize(
        documents.select(
            doc_id(),
            *row_key_columns(),
            rule_mentions.alias("by_rule"),
            candidates.alias("candidates"),
        )
    )
    mentions = extracted_df.select(inline(concat("by_rule", "candidates")))
    known_df = bootstrap_instances(mentions, seeds, min_confidence, min_trusted_share)

    candidates_df = extracted_df.select(*ROW_KEY, inline("candidates")).drop(
        "kind", "before", "after"
    )
    matched_df = salted_join(candidates_df, known_df, "instance", "inner")
    spans = collect_set(struct("kind", "start", "end", "confidence")).alias("learned")
    learned_df = matched_df.groupBy(*ROW_KEY).agg(spans)
    joined_df = salted_join(
        extracted_df.drop("candidates"), learned_df, "tag", "left", also_on=["rank"]
    )
    return joined_df.select("doc_id", _merge_spans().alias("spans"))


def bootstrap_instances(
    mentions: DataFrame,
    seeds: DataFrame | None,
    min_confidence: float,
    min_trusted_share: float,
) -> DataFrame:
    """Return (instance, kind, confidence) for the ``seeds`` and every discovered instance.

    ``mentions`` have an ``instance``, the text ``before`` and ``after`` it, and a ``kind`` if a
    rule matched it. Rule-matched instances count as evidence for patterns but are not returned.
    """
    with scratch_space() as checkpoint:
        contexts_df = mentions.select(
            "instance", explode(_context_patterns()).alias("pattern")
        )
        edges = checkpoint(contexts_df.distinct())
        kind_sql = f"coalesce(kind, IF({_KEY_ASSIGNMENT_SQL}, 'secret', NULL)) AS kind"
        initial_df = mentions.selectExpr(
            "instance", kind_sql, "kind IS NOT NULL AS by_rule"
        )
        if seeds is not None:
            initial_df = initial_df.union(
                seeds.selectExpr("string(instance)", "string(kind)", "false")
            )
        known_df = checkpoint(
            initial_df.dropna()
            .groupBy("instance")
            .agg(F.min("kind").alias("kind"), F.max("by_rule").alias("by_rule"))
            .withColumn("confidence", lit(1.0))
        )
        while True:
            scored_edges = checkpoint(
                salted_join(edges, known_df.drop("by_rule"), "instance", "left")
            )
            trusted_patterns = checkpoint(
                _score_patterns(scored_edges).where(col("confidence") >= min_confidence)
            )
            if not (n_patterns := trusted_patterns.count()):
                break
            discovered_df = checkpoint(
                _score_instances(scored_edges, trusted_patterns, min_trusted_share)
            )
            if not (n_new := discovered_df.count()):
                break
            report("identifiers learned", n_patterns=n_patterns, n_new=n_new)
            known_df = known_df.unionByName(
                discovered_df.withColumn("by_rule", lit(False))
            )
        return materialize(known_df.where("NOT by_rule").drop("by_rule"))


def _score_patterns(edges: DataFrame) -> DataFrame:
    """Return the best-supported kind and the precision of each pattern with unknown instances."""
    kind_stats_df = edges.groupBy("pattern", "kind").agg(
        F.sum(col("confidence").cast("decimal(10, 9)")).alias("support"),
        count("*").alias("n"),
    )
    pattern_stats_df = kind_stats_df.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        F.sum("n").alias("n"),
        bool_or(col("kind").isNull()).alias("has_unknown"),
    )
    confidence = col("best.support").cast("double") / (col("n") + _PRECISION_SMOOTHING)
    return pattern_stats_df.where("has_unknown").select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _score_instances(
    edges: DataFrame, trusted_patterns: DataFrame, min_share: float
) -> DataFrame:
    unknown_edges = edges.where("kind IS NULL").select("instance", "pattern")
    by_instance = salted_join(
        unknown_edges, trusted_patterns, "pattern", "left"
    ).groupBy("instance")
    trusted_share = (count("kind") / count("*")).alias("share")
    scored_df = by_instance.agg(
        F.max(struct("confidence", "kind")).alias("best"), trusted_share
    )
    confidence = col("best.confidence") * _CONFIDENCE_DECAY
    accepted_df = scored_df.where((col("share") > 0) & (col("share") >= min_share))
    return accepted_df.select("instance", "best.kind", confidence.alias("confidence"))


def _context_patterns() -> Column:
    """Build a mention's lowercase context patterns from the adjacent words on its line."""
    words_before = regexp_extract_all(lower("before"), lit(r"\p{L}+"), 0)
    words_after = regexp_extract_all(lower("after"), lit(r"\p{L}+"), 0)
    left = [try_element_at(words_before, lit(i)) for i in (-2, -1)]
    right = [try_element_at(words_after, lit(i)) for i in (1, 2)]
    space = lit(" ")
    return array_compact(
        F.array(
            concat(left[1], lit(" _")),
            concat(left[0], space, left[1], lit(" _")),
            concat(left[1], lit(" _ "), right[0]),
            concat(lit("_ "), right[0], space, right[1]),
        )
    )


def _extract_mentions(rule: _RegexRule, kind: str | None) -> Column:
    """Extract a rule's matches from ``text``, with their offsets and surrounding context.

    The text alternates between gaps and matches, so prefix sums of their lengths give the offsets.
    """
    text_col = text()

    def build_mentions(matches: Column, gaps: Column) -> Column:
        def to_mention(end: Column, i: Column) -> Column:
            before = reverse(regexp_extract(reverse(gaps[i]), _TWO_WORDS_PATTERN, 0))
            after = regexp_extract(gaps[i + 1], _TWO_WORDS_PATTERN, 0)
            return _build_mention(
                kind, end - length(matches[i]), matches[i], before, after
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            _prefix_scan(lengths, lambda left, right: left + right), to_mention
        )

    mentions = bind_once(
        regexp_extract_all(text_col, lit(rule.pattern), 0),
        lambda matches: bind_once(
            split(text_col, rule.pattern), lambda gaps: build_mentions(matches, gaps)
        ),
    )
    valid_mentions = F.filter(mentions, lambda mention: rule.accepts(mention.instance))
    return when(text_col.rlike(rule.clue), valid_mentions).otherwise(F.array())


def _build_mention(
    kind: str | None, start: Column, instance: Column, before: Column, after: Column
) -> Column:
    return struct(
        lit(kind).cast("string").alias("kind"),
        start.alias("start"),
        (start + length(instance)).alias("end"),
        instance.alias("instance"),
        before.alias("before"),
        after.alias("after"),
    )


def _get_seed_shapes(seeds: DataFrame | None) -> list[str]:
    """Return the distinct shapes of the seeds, such as "Aa Aa" for "Ada Lovelace"."""
    if seeds is None:
        return []
    shape = col("instance").cast("string")
    for symbol, char_class in _SHAPE_CHAR_CLASSES.items():
        shape = regexp_replace(shape, f"{char_class}+", symbol)
    shapes_df = seeds.select(shape.alias("shape")).where("shape != ''").distinct()
    if len(rows := shapes_df.take(MAX_SHAPES + 1)) > MAX_SHAPES:
        raise ValueError(
            f"the seeds have more than {MAX_SHAPES} shapes; give them in several runs"
        )
    return sorted(row.shape for row in rows)


def _find_shape_mentions(shape: str) -> Column:
    """Find all mentions in ``text`` with the given shape, including overlapping ones.

    Each match consumes one character and captures the mention in a lookahead. The preceding words
    come from running the same search on the reversed text.
    """

    def build_regex(symbols: str) -> str:
        run_patterns = {
            symbol: f"{char_class}++"
            for symbol, char_class in _SHAPE_CHAR_CLASSES.items()
        }
        body = "".join(
            run_patterns.get(symbol, rf"\x{{{ord(symbol):x}}}") for symbol in symbols
        )
        return rf"(?<![\p{{L}}\p{{N}}])(?=({body})(?![\p{{L}}\p{{N}}])({_TWO_WORDS_PATTERN}))(?s:.)"

    text_col = text()
    forward_regex = build_regex(shape)
    backward_regex = build_regex(shape[::-1])
    lengths = transform(split(text_col, forward_regex), lambda gap: length(gap) + 1)
    matches = arrays_zip(
        _prefix_scan(lengths, lambda left, right: left + right).alias("reached"),
        regexp_extract_all(text_col, lit(forward_regex), 1).alias("instance"),
        reverse(regexp_extract_all(reverse(text_col), lit(backward_regex), 2)).alias(
            "before"
        ),
        regexp_extract_all(text_col, lit(forward_regex), 2).alias("after"),
    )
    return transform(
        F.filter(matches, lambda match: match.instance.isNotNull()),
        lambda match: _build_mention(
            None, match.reached - 1, match.instance, reverse(match.before), match.after
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(element: Column, i: Column) -> Column:
            return when(i < stride, element).otherwise(
                combine(acc[i - stride], element)
            )

        return transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        strides = F.filter(
            lit([1 << n for n in range(31)]), lambda stride: stride < size(array)
        )
        return aggregate(strides, array, scan_step)

    return bind_once(values, scan)


def _merge_spans() -> Column:
    """Merge the rule spans with the outermost learned spans that overlap none of them."""

    def to_sortable(span: Column, learned: bool) -> Column:
        return struct(
            span.start.alias("start"),
            array_position(lit(list(PII_TYPES)), span.kind).alias("kind_order"),
            span.kind.alias("kind"),
            span.end.alias("end"),
            lit(learned).alias("learned"),
            (span.confidence if learned else lit(1.0)).alias("confidence"),
        )

    def drop_nested(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.end > zeroifnull(get(max_ends, i - 1))
            )

        return bind_once(_prefix_scan(spans["end"], greatest), filter_by_max_end)

    def drop_rule_overlaps(spans: Column) -> Column:
        def get_rule_offsets(field: str) -> Column:
            return transform(spans, lambda span: when(~span.learned, span[field]))

        def should_keep(entry: Column) -> Column:
            overlaps = (entry.last_end > entry.span.start) | (
                entry.next_start < entry.span.end
            )
            return ~entry.span.learned | ~coalesce(overlaps, lit(False))

        last_end = _prefix_scan(get_rule_offsets("end"), greatest)
        next_start = reverse(_prefix_scan(reverse(get_rule_offsets("start")), least))
        with_last_end = zip_with(
            spans,
            last_end,
            lambda span, end: struct(span.alias("span"), end.alias("last_end")),
        )
        with_bounds = zip_with(
            with_last_end,
            next_start,
            lambda entry, start: entry.withField("next_start", start),
        )
        return F.filter(with_bounds, should_keep)["span"]

    def longest_first_key(span: Column) -> Column:
        return struct(
            span.start,
            (-span.end).alias("order"),
            to_sortable(span, True).alias("span"),
        )

    rule_spans = transform("by_rule", lambda span: to_sortable(span, False))
    learned_spans = sort_array(
        transform(coalesce("learned", F.array()), longest_first_key)
    )["span"]
    merged_spans = when(col("learned").isNull(), sort_array(rule_spans)).otherwise(
        bind_once(
            sort_array(concat(rule_spans, bind_once(learned_spans, drop_nested))),
            drop_rule_overlaps,
        )
    )
    fields = ("kind", "start", "end", "learned", "confidence")
    return transform(
        merged_spans, lambda span: struct(*(span[name].alias(name) for name in fields))
    )
