"""Format conversations for training, using a chat template and a state machine over roles.

The state is the role of the previous turn. Each turn is validated against the allowed transitions
and rendered as text segments, each with a loss flag. An out-of-order turn is flagged but still
formatted, and its role becomes the next state.

Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated
as an empty string, rows with a null ``conv_id`` form one conversation, and duplicate rows are
separate turns. Other columns are ignored, and empty input produces an empty result.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    floor,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm.documents import nulls_last, split_batches, text

TURNS_PER_BLOCK = 1024

_PLACEHOLDER_PATTERN = re.compile(r"\{(role|text)\}")
_BYTES_AT_ONCE = 1 << 20
_SUMMARY_BATCH_SIZE = 4096

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "is_complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Segment:
    """Part of a turn, with ``{role}``/``{text}`` placeholders. Counts toward loss for ``loss_roles``."""

    pattern: str
    loss_roles: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn and the allowed role transitions.

    ``transitions`` maps a role, or None for the initial state, to the roles that may follow.
    Within a role or text, ``escape`` is doubled, and is inserted after the first character of each
    of the ``control_strings``. In a role it is also inserted before whitespace.
    """

    segments: tuple[Segment, ...]
    control_strings: tuple[str, ...]
    transitions: Mapping[str | None, tuple[str, ...]]
    final_roles: tuple[str, ...]
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self.control_strings
        if len(self.escape) != 1 or any(
            len(s) < 2 or self.escape in s for s in controls
        ):
            raise ValueError(
                "control strings need two characters, none of them the escape"
            )
        suffixes = tuple(s[start:] for s in controls for start in range(1, len(s)))
        if any(s.startswith(suffixes) for s in controls):
            raise ValueError("no control string may begin the way that one ends")
        parts = _PLACEHOLDER_PATTERN.split(self.turn_pattern)
        if parts[1::2] != ["role", "text"]:
            raise ValueError("a turn needs {role} and then {text}, once each")
        if not parts[2].startswith((*controls, " ", "\n")) or not parts[4].startswith(
            controls
        ):
            raise ValueError(
                "a control string must end the text, and one or white space the role"
            )

    @property
    def turn_pattern(self) -> str:
        return "".join(segment.pattern for segment in self.segments)


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_roles=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    transitions={
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_roles=("assistant",),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``in_order``, ``may_end`` and ``segments`` for each turn.

    The state machine runs on blocks of turn numbers. Each block starts from the final state of the
    previous block, so no task has to hold a long conversation in full.
    """
    turn = col("turn").cast("bigint")
    blocked_turns = turns.select(
        col("conv_id").cast("bigint"),
        turn,
        text("role"),
        text(),
        nulls_last(col("conv_id")).alias("conversation"),
        nulls_last(floor(turn / turns_per_block)).alias("block"),
    )
    block_keys = ["conversation", "block"]
    block_stats = blocked_turns.groupBy(*block_keys).agg(
        count("*").alias("n"), F.max(struct("turn", "role"))["role"].alias("last_state")
    )
    conversation_window = Window.partitionBy("conversation").orderBy("block")
    block_starts = block_stats.select(
        *block_keys,
        (F.sum("n").over(conversation_window) - col("n")).alias("n_before"),
        lag("last_state").over(conversation_window).alias("first_state"),
    )

    block_window = Window.partitionBy(*block_keys).orderBy("turn", "role", "text")
    turns_with_state = blocked_turns.join(block_starts, block_keys).withColumns(
        {
            "position": col("n_before") + row_number().over(block_window) - 1,
            "state": coalesce(lag("role").over(block_window), "first_state"),
        }
    )
    transition_checks = (
        when(col("state").eqNullSafe(state), col("role").isin(*roles))
        for state, roles in template.transitions.items()
    )
    return turns_with_state.select(
        "conv_id",
        "position",
        coalesce(*transition_checks, lit(False)).alias("in_order"),
        col("role").isin(*template.final_roles).alias("may_end"),
        array(
            *(_render_segment(segment, template) for segment in template.segments)
        ).alias("segments"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs, one per turn."""
    prefix, _, separator, _, suffix = _PLACEHOLDER_PATTERN.split(template.turn_pattern)
    escape = _quote_regex(template.escape)
    role_regex = f"((?:{escape}.|(?!{_quote_regex(separator)}).)*+)"
    turn_regex = lit(
        f"(?s){_quote_regex(prefix)}{role_regex}{_quote_regex(separator)}(.*?){_quote_regex(suffix)}"
    )
    return zip_with(
        regexp_extract_all(formatted, turn_regex, 1),
        regexp_extract_all(formatted, turn_regex, 2),
        lambda role, content: struct(
            _unescape(role, template).alias("role"),
            _unescape(content, template).alias("text"),
        ),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse formatted turns and return counts and digests for each conversation.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and ``loss_sha256`` the
    unescaped text under the loss mask. The digests depend on turn order, so turns are streamed
    from a sorted partition rather than collected in memory.
    """
    full_text = array_join(col("segments.text"), "")
    loss_texts = transform(
        F.filter("segments", lambda segment: segment.loss),
        lambda segment: _unescape(segment.text, template),
    )
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(full_text, template),
            "learnt": array_join(loss_texts, ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    turn_stats = parsed.select(
        "conv_id",
        "position",
        "in_order",
        "may_end",
        size("turns").alias("n_turns"),
        length("learnt").alias("loss_chars"),
        length(full_text).alias("formatted_chars"),
        array_join(lines, "").cast("binary").alias("turns"),
        col("learnt").cast("binary"),
    )
    sorted_turns = turn_stats.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(
        _summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _quote_regex(string: str) -> str:
    """Return a Java regular expression that matches the string literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in string)


def _escape(field: str, template: ChatTemplate) -> Column:
    control_patterns = [
        f"(?<={_quote_regex(s[0])})(?={_quote_regex(s[1:])})"
        for s in template.control_strings
    ]
    patterns = [*control_patterns, f"(?={_quote_regex(template.escape)})"]
    if field == "role":
        patterns.append(r"(?=\s)")
    return regexp_replace(field, "|".join(patterns), "\\" + template.escape)


def _unescape(escaped: Column, template: ChatTemplate) -> Column:
    return regexp_replace(escaped, f"(?s){_quote_regex(template.escape)}(.)", "$1")


def _render_segment(segment: Segment, template: ChatTemplate) -> Column:
    parts = enumerate(_PLACEHOLDER_PATTERN.split(segment.pattern))
    content = concat(
        *(_escape(part, template) if i % 2 else lit(part) for i, part in parts)
    )
    return struct(
        content.alias("text"), col("role").isin(*segment.loss_roles).alias("loss")
    )


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches(batches, "turns", _BYTES_AT_ONCE)
        for row in batch.to_pylist()
    )
    summaries = (
        _summarize_conversation(key, turns)
        for key, turns in groupby(rows, itemgetter("conv_id"))
    )
    for summary_batch in batched(summaries, _SUMMARY_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(summary_batch), _SUMMARY_SCHEMA)


def _summarize_conversation(conv_id: int | None, turns: Iterator[dict]) -> dict:
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    in_order = True
    for turn in turns:
        for name in counts:
            counts[name] += turn[name]
        turns_hash.update(turn["turns"])
        loss_hash.update(turn["learnt"])
        in_order &= turn["in_order"]
    return counts | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        "in_order": in_order,
        "is_complete": turn["may_end"],
    }
