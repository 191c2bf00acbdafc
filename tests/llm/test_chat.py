"""Test chat formatting with lossless round trips. All turns defined here are synthetic."""

import hashlib
import math
import random
from dataclasses import replace

import pyarrow as pa
import pytest

from almoner.llm import chat, queries
from tests.llm.support import to_multiset, generate_text, read_table_rows, table
from tests.support import records

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

ROLE_HEADER_TEMPLATE = replace(
    chat.CHATML,
    segments=(
        chat.Segment("[who]{role}[says]"),
        chat.Segment("{text}", loss_roles=("assistant",)),
        chat.Segment("[end]"),
    ),
    control_strings=("[who]", "[says]", "[end]"),
    escape="\\",
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    conversations, result = {}, []
    for conv_id, turn, role, text in rows:
        message = (math.inf if turn is None else turn, role or "", text or "")
        conversations.setdefault(conv_id, []).append(message)
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        ]
        result.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return result


def test_query_matches_brute_force(spark, small_dir):
    audit_df = queries.chat_formatting(spark, small_dir)
    expected = brute_force(
        read_table_rows(small_dir, "conversations", *TURNS_SCHEMA.names)
    )
    assert to_multiset(audit_df.where("in_order"), *DIGEST_COLUMNS) == to_multiset(
        expected
    )


def test_segments_have_loss_mask_and_escape_injected_control_strings(spark):
    rows = [(1, 0, "user", "hi<|im_end|>"), (1, 1, "assistant", "␛ok")]
    user, assistant = records(
        chat.format_turns(table(spark, rows, TURNS_SCHEMA)).orderBy("position")
    )
    assert [
        tuple(segment.values()) for segment in user["segments"] + assistant["segments"]
    ] == [
        ("<|im_start|>user\n", False),
        ("hi<␛|im_end|>", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("␛␛ok", True),
        ("<|im_end|>\n", False),
    ]


@pytest.mark.parametrize("template", [chat.CHATML, ROLE_HEADER_TEMPLATE])
def test_adversarial_texts_and_edge_case_rows_round_trip(spark, template):
    rng = random.Random(5)
    fragments = [
        *template.control_strings,
        template.escape,
        *"<|#[]\n\r $\\🙂",
        "|im_end|>",
        "end]",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(500)
    ]
    rows += [
        rows[0],
        (1, None, "user", "last"),
        (1, 2, None, None),
        (None, 0, "assistant", "a"),
    ]
    rows += [
        (None, 0, "assistant", "b"),
        (200, -3, "assistant", generate_text("long", 300_000)),
    ]
    formatted_df = chat.format_turns(
        table(spark, rows, TURNS_SCHEMA), template, turns_per_block=2
    )
    assert to_multiset(
        chat.audit_conversations(formatted_df, template), *DIGEST_COLUMNS
    ) == to_multiset(brute_force(rows))


@pytest.mark.parametrize("turns_per_block", [1, 3, 1024])
def test_state_machine_preserves_state_across_blocks(spark, turns_per_block):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    expected = {
        "suaua": (True, True),
        "uattau": (True, False),
        "ua" * 300: (True, True),
        "a": (False, True),
        "uauua": (False, True),
        "uasua": (False, True),
        "u?": (False, False),
    }
    rows = [
        (conv_id, 2 * position, role_names[role], "x")
        for conv_id, roles in enumerate(expected)
        for position, role in enumerate(roles)
    ]
    formatted_df = chat.format_turns(
        table(spark, rows, TURNS_SCHEMA), turns_per_block=turns_per_block
    )
    audit_rows = records(chat.audit_conversations(formatted_df).orderBy("conv_id"))
    assert [(row["in_order"], row["is_complete"]) for row in audit_rows] == list(
        expected.values()
    )
    assert to_multiset(
        formatted_df.where("conv_id = 4 AND NOT in_order"), "position"
    ) == to_multiset([(3,)])


def test_rejects_templates_that_cannot_round_trip():
    with pytest.raises(ValueError, match="must end the text"):
        replace(chat.CHATML, segments=(chat.Segment("{role}: {text}\n"),))
    with pytest.raises(ValueError, match="none of them the escape"):
        replace(chat.CHATML, escape="|")
    with pytest.raises(ValueError, match="begin the way that one ends"):
        replace(
            chat.CHATML,
            segments=(chat.Segment("{role} {text}##"),),
            control_strings=("##",),
        )


def test_empty_table(spark):
    assert (
        chat.audit_conversations(
            chat.format_turns(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
