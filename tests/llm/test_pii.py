"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from almoner.llm import pii, queries
from tests.llm.support import to_multiset, generate_text, read_table_rows, table
from tests.support import records


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


def is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


SURNAMES = ("Alder", "Birch", "Cedar", "Elm", "Fir", "Hazel")

RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def get_spans(row: dict, learned: bool) -> tuple:
    spans = (span for span in row["spans"] if span["learned"] == learned)
    return tuple((span["kind"], span["start"], span["end"]) for span in spans)


def collect_learned_pii(spark, texts: list[str], seeds_df=None) -> set[tuple]:
    detections = records(pii.detect_pii(table(spark, list(enumerate(texts))), seeds_df))
    return {
        (kind, texts[row["doc_id"]][start:end])
        for row in detections
        for kind, start, end in get_spans(row, learned=True)
    }


def test_query_matches_brute_force(spark, small_dir):
    detections = {
        row["doc_id"]: row for row in records(queries.personal_data(spark, small_dir))
    }
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        spans, row = brute_force(text), detections.pop(doc_id)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", text) or row["spans"] == ""
    assert not detections


def test_rules_match_brute_force_on_random_fragments_and_edge_case_rows(spark):
    rng = random.Random(8)
    fragments = [
        *"a@._-+ (🙂é\n1",
        "a@b.c",
        "1.2.",
        "255.",
        "256",
        "00007",
        "+1 202 555 0100",
    ]
    fragments += ["4111 1111 1111 1111", "30569309025904"]
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(600)]
    rows += [(600, "a@b.c_d@e.f"), (601, None), (602, ""), rows[0]]
    rows += [(None, "x@y.z"), (None, "1.1.1.1")]
    detections = records(pii.detect_pii(table(spark, rows)))
    actual = to_multiset(
        (row["doc_id"], get_spans(row, learned=False)) for row in detections
    )
    assert actual == to_multiset((doc_id, brute_force(text)) for doc_id, text in rows)


def test_very_long_runs_and_many_matches(spark):
    runs = " ".join(
        ["a" * 300_000, "7" * 300_000, "1 " * 100_000, "+" + "5-" * 100_000, "x"]
    )
    long_email = "x@" + "y." * 100_000 + "z"
    rows = [(1, f"{runs} {long_email}"), (2, "me@mail.example " * 10_000)]
    long_runs_row, many_matches_row = records(
        pii.detect_pii(table(spark, rows)).orderBy("doc_id")
    )
    assert get_spans(long_runs_row, False) == (
        ("email", len(runs) + 1, len(runs) + 1 + len(long_email)),
    )
    assert get_spans(many_matches_row, False) == tuple(
        ("email", 16 * n, 16 * n + 15) for n in range(10_000)
    )


def test_patterns_discover_unseen_identifiers_over_two_rounds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [
        f"{generate_text(n, 5)} call us on +1 202 555 {n:04} {generate_text(-n, 5)}"
        for n in range(1, 200)
    ]
    texts += [
        f"Call us on {number} {generate_text(number, 3)}" for number in local_numbers
    ]
    texts += [f"Hotline: {number}" for number in [*local_numbers, "555-0199"]]
    texts += [f"order number {70_000_000 + n} shipped" for n in range(30)]
    texts += ["order number +1 202 555 0001 shipped", "call us on Monday"]
    assert collect_learned_pii(spark, texts) == {
        ("phone", number) for number in [*local_numbers, "555-0199"]
    }


def test_duplicate_mentions_do_not_produce_a_pattern(spark):
    assert (
        collect_learned_pii(
            spark, ["write to me@mail.example"] * 50 + ["write to box12345"]
        )
        == set()
    )


def test_custom_seeds_bootstrap_new_pii_type(spark):
    badges = [f"EMP-{n:05}" for n in range(11)]
    seed_rows = [(badge, "badge") for badge in badges[:10]]
    seeds_df = spark.createDataFrame(seed_rows, "instance string, kind string")
    texts = [f"staff badge {badge}" for badge in badges]
    assert collect_learned_pii(spark, texts, seeds_df) == {
        ("badge", badge) for badge in badges
    }


def test_learns_identifiers_of_any_length_but_ignores_common_numbers(spark):
    context = f"{'telephone' * 9} number"
    texts = [f"{context} +1 202 555 {n:04}" for n in range(60)]
    texts += [f"{context} 55501", f"{context} {' '.join('1' * 29)}", f"{context} 2"]
    texts += [f"{generate_text(n, 2)} 2 {generate_text(-n, 2)}" for n in range(1, 60)]
    assert collect_learned_pii(spark, texts) == {
        ("phone", "55501"),
        ("phone", " ".join("1" * 29)),
    }


def test_detects_seed_names_and_unseen_names_with_same_shape(spark):
    *seed_names, unseen_name = [
        f"{first} {last}" for first in ("Ann", "Émile", "Bo") for last in SURNAMES
    ]
    seeds_df = spark.createDataFrame(
        [(name, "name") for name in [*seed_names, "Ann"]], ["instance", "kind"]
    )
    texts = [f"🙂 Dear Patient {name}, welcome" for name in [*seed_names, unseen_name]]
    texts += [f"Then {unseen_name} Left For New York", f"x{unseen_name}"]
    detections = records(pii.detect_pii(table(spark, list(enumerate(texts))), seeds_df))
    spans = {row["doc_id"]: get_spans(row, learned=True) for row in detections}
    expected = [(("name", 15, 15 + len(name)),) for name in [*seed_names, unseen_name]]
    assert spans == dict(
        enumerate([*expected, (("name", 5, 5 + len(unseen_name)),), ()])
    )


def test_key_assignments_bootstrap_other_secrets_in_sample_documents(spark, large_dir):
    rows = [
        row
        for row in read_table_rows(large_dir, "documents", "text")
        if re.search("[0-9]", row[0])
    ]
    texts = [text for (text,) in rows]
    expected_keys = {
        key for text in texts for key in re.findall(r'"([0-9a-fA-F]{40})"', text)
    }
    assert any(key != key.lower() for key in expected_keys)
    assert collect_learned_pii(spark, texts) == {
        ("secret", key) for key in expected_keys
    }


def test_empty_table(spark):
    assert pii.detect_pii(table(spark, [])).collect() == []
