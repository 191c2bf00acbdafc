"""Remove duplicate runs of lines, detected by winnowing over line hashes.

The minimum hash in each window of ``min_run`` consecutive lines is a fingerprint, so identical runs
of that length are guaranteed to share one. Only repeated fingerprints are used as match seeds.
Each seed is extended in both directions, in windows of ``min_run`` lines, and overlapping matches
are merged into complete runs. Occurrences are grouped rather than compared pairwise, and two lines
match only if all 128 bits of their hashes are equal.

Shorter runs, such as a closing brace or a "Yes", repeat by chance and are kept. ``LineDedupRules``
defines three exceptions: long lines, boilerplate lines and entire short documents.

Lines are split on ``\\n`` and trimmed before comparison. Blank lines neither count toward a run nor
break it, and are removed only from its interior. The first occurrence is kept, ordered by document
id and then by starting line. Different texts with the same id or a null id are ordered by hash.
Identical rows get the same result and do not count as earlier occurrences of each other, though
each adds to a line's frequency. Null text is treated as empty, other columns are ignored, and an
empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from almoner.llm.documents import (
    ROW_KEY,
    doc_id,
    elements,
    bind_once,
    row_key_columns,
    text,
)
from almoner.llm.occurrences import add_earlier_occurrence
from almoner.operators.joins import salted_join
from almoner.operators.tallies import ObservedCounts
from almoner.storage import materialize, scratch_space

_TRIM_CHARS = " \t\v\f\r"

# The unit of text that a fingerprint represents.
_RUN, _LINE, _DOCUMENT = range(3)


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds for line deduplication.

    Duplicate runs of ``min_run`` lines and duplicates of entire shorter documents are always
    removed. A single duplicate line is removed if it has at least ``long_words`` words, or if it has
    at least ``boilerplate_words`` and occurs at least ``boilerplate_count`` times in the corpus.
    Only words containing a letter are counted.
    """

    min_run: int = 3
    long_words: int = 8
    boilerplate_words: int = 3
    boilerplate_count: int = 10

    def __post_init__(self) -> None:
        if self.min_run < 1 or not 1 <= self.boilerplate_words <= self.long_words:
            raise ValueError(
                "a run needs a line, and a long line no fewer words than boilerplate"
            )


def remove_repeated_lines(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` per row.

    ``removed`` lists zero-based, end-exclusive line ranges. An empty text counts as one line.
    """
    with scratch_space() as checkpoint:
        hashed = checkpoint(
            documents.select(*row_key_columns(), _hash_lines(rules).alias("lines"))
        )
        metrics = ObservedCounts("line fingerprints")
        is_winnowed = col("unit") == _RUN
        selected = hashed.select(*ROW_KEY, inline(_fingerprints(rules.min_run)))
        fingerprints = checkpoint(
            metrics.count(selected, n_of_runs=is_winnowed, n_others=~is_winnowed)
        )
        metrics.report()

        is_repeated = expr("count(*) >= min(needed) AS recurs")
        repeated = (
            fingerprints.groupBy("fingerprint")
            .agg(is_repeated)
            .where("recurs")
            .drop("recurs")
        )
        matched = salted_join(fingerprints, repeated, "fingerprint", "inner")
        positions = collect_set(struct("unit", "position"))
        seeds = matched.groupBy(*ROW_KEY).agg(positions.alias("seeds"))

        with_seeds = hashed.dropDuplicates(ROW_KEY).join(seeds, ROW_KEY)
        extended = with_seeds.select(*ROW_KEY, inline(_extend_match(rules.min_run)))
        linked = add_earlier_occurrence(
            extended, ["unit", "hashes"], [*ROW_KEY, "start"]
        )
        duplicate_lines = linked.where("earlier IS NOT NULL").select(
            *ROW_KEY, explode("covered")
        )
        covered = duplicate_lines.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("col")).alias("covered")
        )
        runs = materialize(
            covered.select(
                *ROW_KEY, bind_once(col("covered"), _merge_line_ranges).alias("removed")
            )
        )

        texts = documents.select(doc_id(), *row_key_columns(), text())
        marked = salted_join(texts, runs, "tag", "left", keys=hashed, also_on=["rank"])

    removed = coalesce("removed", array())
    lines = split("text", "\n")
    remaining = bind_once(
        lines, lambda bound_lines: _remove_line_ranges(bound_lines, removed)
    )
    n_removed = aggregate(removed, lit(0), lambda acc, run: acc + run.end - run.start)
    return marked.select(
        "doc_id",
        when(col("removed").isNull(), col("text")).otherwise(remaining).alias("text"),
        size(lines).cast("bigint").alias("n_lines"),
        n_removed.cast("bigint").alias("n_removed"),
        removed.alias("removed"),
    )


def _hash_lines(rules: LineDedupRules) -> Column:
    """Return the line ``number``, two hashes and ``needed`` for each non-blank line.

    ``needed`` is the minimum occurrence count at which the line is deduplicated on its own.
    """

    def has_min_words(line: Column, n: int) -> Column:
        return line.rlike(rf"\A(?:\P{{L}}*+\p{{L}}\S*+){{{n}}}")

    def hash_line(line: Column, line_number: Column) -> Column:
        min_count = when(has_min_words(line, rules.long_words), 2).when(
            has_min_words(line, rules.boilerplate_words), rules.boilerplate_count
        )
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias("check")
        return when(
            line != "",
            struct(line_number.alias("number"), *hashes, min_count.alias("needed")),
        )

    trimmed = transform(split(text(), "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)))
    return array_compact(transform(trimmed, hash_line))


def _fingerprints(min_run: int) -> Column:
    """Fingerprint a document's window minima and the lines that meet a word-count threshold.

    A document shorter than one window uses its first line instead of the window minima.
    """
    lines, n_lines = col("lines"), size("lines")

    def build_fingerprint(unit: int, index: Column, min_count: Column) -> Column:
        fingerprint = (lines[index]["hash"].bitwiseXOR(unit)).alias("fingerprint")
        location = lit(unit).alias("unit"), index.alias("position")
        return struct(*location, fingerprint, min_count.alias("needed"))

    run_fingerprints = transform(
        _winnow(min_run), lambda i: build_fingerprint(_RUN, i, lit(2))
    )
    doc_fingerprints = transform(
        F.slice(lines, 1, 1), lambda _, i: build_fingerprint(_DOCUMENT, i, lit(2))
    )
    line_fingerprints = transform(
        lines, lambda line, i: build_fingerprint(_LINE, i, line.needed)
    )
    return concat(
        when(n_lines >= min_run, run_fingerprints).otherwise(doc_fingerprints),
        F.filter(line_fingerprints, lambda line: line.needed.isNotNull()),
    )


def _winnow(window_size: int) -> Column:
    """Return the distinct positions of the leftmost minimum hash in each sliding window."""
    lines = col("lines")

    def window_argmin(start: Column) -> Column:
        window = elements(lines, start, window_size)["hash"]
        return start + array_position(window, array_min(window)).cast("int") - 1

    return array_distinct(
        transform(sequence(lit(0), size(lines) - window_size), window_argmin)
    )


def _extend_match(min_run: int) -> Column:
    """Return every window of lines that contains a seed position, sized by the seed's unit."""
    lines, n_lines = col("lines"), size("lines")

    def window_size(unit: Column) -> Column:
        return when(unit == _LINE, 1).otherwise(least(n_lines, lit(min_run)))

    def window_starts(seed: Column) -> Column:
        min_start = greatest(seed.position - window_size(seed.unit) + 1, lit(0))
        starts = sequence(
            min_start, least(seed.position, n_lines - window_size(seed.unit))
        )
        # Pack start and unit into one integer, because array_distinct compares structs pairwise.
        return transform(
            starts, lambda start: shiftleft(start.cast("bigint"), 2) + seed.unit
        )

    def build_window(packed: Column) -> Column:
        start = shiftright(packed, 2).cast("int")
        unit = (packed % 4).cast("int")
        window_lines = elements(lines, start, window_size(unit))
        covered = transform(
            window_lines,
            lambda line, i: struct(
                (start + i).alias("at"), line.number.alias("number")
            ),
        )
        hashes = concat(window_lines["hash"], window_lines["check"]).alias("hashes")
        return struct(
            unit.alias("unit"), start.alias("start"), hashes, covered.alias("covered")
        )

    return transform(
        array_distinct(flatten(transform("seeds", window_starts))), build_window
    )


def _merge_line_ranges(covered: Column) -> Column:
    """Merge sorted lines into line-number ranges, bridging gaps that contain only blank lines."""

    def is_boundary(line: Column, neighbour_index: Column) -> Column:
        return coalesce(
            F.abs(line.at - get(covered, neighbour_index).at) > 1, lit(True)
        )

    first_lines = F.filter(covered, lambda line, i: is_boundary(line, i - 1))
    last_lines = F.filter(covered, lambda line, i: is_boundary(line, i + 1))
    return zip_with(
        first_lines,
        last_lines,
        lambda first, last: struct(
            first.number.alias("start"), (last.number + 1).alias("end")
        ),
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], size(lines))
    kept_segments = zip_with(
        starts, ends, lambda start, end: elements(lines, start, end - start)
    )
    return array_join(flatten(kept_segments), "\n")
