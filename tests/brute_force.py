"""Slow, pure-Python reference implementations for testing the extraction, ingest and CSV jobs."""

import csv
import io
import json
import math
import re
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from almoner.catalog import (
    COMPONENT_COLUMNS,
    FIELDS,
    OFFICER_PAY,
    OFFICER_COLUMNS,
    VALUE_TYPES,
    VALUE_COLUMNS,
    get_layout,
)
from tests.support import PLACEHOLDER_VALUES, load


def packed(row: dict, has_values: bool = True) -> dict:
    components = [row[name] for name in COMPONENT_COLUMNS] if has_values else None
    return {name: row[name] for name in row if name not in COMPONENT_COLUMNS} | {
        "components": components
    }


def to_number(text: str, sql_type: str) -> int | float:
    """Parse ``text`` as a number of type ``sql_type``, raising ValueError if it is invalid."""
    if sql_type == "double":
        if text.isascii() and "_" not in text and math.isfinite(float(text)):
            return float(text)
    elif re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        limit = 2**31 if sql_type == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)


def parse(body: str) -> tuple[str, int | None, minidom.Element | None]:
    try:
        root = minidom.parseString(body).documentElement
    except ExpatError:
        return "malformed", None, None
    year = root.getAttribute("returnVersion").split("v")[0]
    return (
        ("ok", int(year), root)
        if re.fullmatch("[0-9]{4}", year)
        else ("no_version", None, None)
    )


def children(element: minidom.Element) -> list[minidom.Element]:
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def find_texts(root: minidom.Element, path: str | None) -> list[str]:
    matches = [root] if path else []
    for name in (path or "").split("/"):
        candidates = [
            child
            for parent in matches
            for child in children(parent)
            if child.localName == name
        ]
        matches = [
            child
            for child in candidates
            if (child.namespaceURI or "") == root.getAttribute("xmlns")
        ]
    return [
        "" if children(element) else get_element_text(element) for element in matches
    ]


def get_element_text(element: minidom.Element) -> str:
    return "".join(
        node.data for node in element.childNodes if isinstance(node, minidom.Text)
    )


def get_leaf_paths(element: minidom.Element) -> list[str]:
    return [
        path
        for child in children(element)
        for path in [
            f"{child.localName}/{subpath}" for subpath in get_leaf_paths(child)
        ]
        or [child.localName]
    ]


def load_valid_documents(data_dir: str) -> list[tuple[str, int, minidom.Element]]:
    rows = load(data_dir, "filing_xml").to_pylist()
    parsed = [(row["file_name"], *parse(row["body"])) for row in rows]
    return [(name, year, root) for name, status, year, root in parsed if status == "ok"]


def extract(body: str) -> dict:
    status, year, root = parse(body)
    null_values = dict.fromkeys(("version_year", *VALUE_COLUMNS))
    if status != "ok":
        return {"status": status} | null_values
    values = {}
    try:
        for field in FIELDS:
            text = [*find_texts(root, field.path(get_layout(year))), "0"][0]
            if field.kind == "bool":
                values[field.name] = int(text in ("1", "true"))
            elif field.kind == "str" or (field.kind == "float" and not text):
                values[field.name] = text or None
            else:
                values[field.name] = to_number(text, field.sql_type)
        officer_pay = [
            to_number(amount, "bigint")
            for amount in find_texts(root, OFFICER_PAY.path(get_layout(year)))
        ]
    except ValueError:
        return {"status": "bad_number"} | null_values
    officer_values = dict(
        zip(OFFICER_COLUMNS, [*sorted(officer_pay, reverse=True), 0, 0, 0, 0, 0])
    )
    return {"status": "ok", "version_year": year} | values | officer_values


def load_index_entries(data_dir: str) -> list[dict]:
    entries, counts_by_year = [], Counter()
    for file in load(data_dir, "index_files").sort_by("file_id").to_pylist():
        name_match = re.fullmatch(r"index_(\d{4})\.json", file["file_name"])
        try:
            content = json.loads(file["body"]) if name_match else []
        except ValueError:
            continue
        for entry in (
            content
            if isinstance(content, list)
            else content.get(f"Filings{name_match[1]}", [])
        ):
            if entry.get("FormType") == "990":
                year = int(name_match[1])
                entries.append(
                    {
                        "index_year": year,
                        "index_pos": counts_by_year[year],
                        "url": entry.get("URL"),
                    }
                    | {
                        "index_ein": entry.get("EIN"),
                        "tax_period": entry.get("TaxPeriod"),
                    }
                )
                counts_by_year[year] += 1
    return entries


def ingest(entries: list[dict], data_dir: str) -> list[dict]:
    """Return each index entry with its ingest status, period warning and extracted values."""
    bodies = {
        row["file_name"]: row["body"]
        for row in load(data_dir, "filing_xml").to_pylist()
    }
    rows = []
    for entry in entries:
        body = bodies.get((entry["url"] or "").split("/")[-1])
        extracted = {"status": "missing"} if body is None else extract(body)
        if extracted["status"] == "ok" and (
            not extracted["ein"] or extracted["ein"] != entry["index_ein"]
        ):
            extracted["status"] = "ein_mismatch"
        period_warning, values = False, PLACEHOLDER_VALUES
        if extracted["status"] == "ok":
            period_match = re.fullmatch(
                "([0-9]{4})([0-9]{2})", entry["tax_period"] or ""
            )
            start_year = period_match and int(period_match[1]) - (
                int(period_match[2]) < 12
            )
            period_warning = not period_match or extracted[
                "tax_year"
            ] - start_year not in (0, 1)
            values = {name: extracted[name] for name in VALUE_COLUMNS}
        key_fields = {
            name: entry[name] for name in entry.keys() - {"index_ein", "tax_period"}
        }
        rows.append(
            key_fields
            | {"status": extracted["status"], "period_warning": period_warning}
            | packed(values)
        )
    return rows


def _parse_csv_records(body: str) -> list[list[str] | None]:
    """Return the non-blank CSV records, with None for a record that has an unclosed quote."""
    records = []
    try:
        records.extend(
            filter(None, csv.reader(io.StringIO(body, newline=""), strict=True))
        )
    except csv.Error:
        records.append(None)
    return records


def _parse_csv_values(header: list[str], record: list[str] | None) -> dict | None:
    values = dict.fromkeys(VALUE_COLUMNS)
    try:
        for name, text in zip(header, record or [], strict=True):
            if text and VALUE_TYPES.get(name) == "string":
                values[name] = (
                    text.zfill(9) if name == "ein" and text.isdigit() else text
                )
            elif text and name in VALUE_TYPES:
                if text != text.strip() and VALUE_TYPES[name] != "double":
                    return None
                values[name] = to_number(text, VALUE_TYPES[name])
    except ValueError:
        return None
    return values


def load_csv_bundle(data_dir: str) -> list[dict]:
    rows, counts_by_year = [], Counter()
    for batch in load(data_dir, "csv_batches").sort_by("batch_id").to_pylist():
        header, *records = _parse_csv_records(batch.pop("body")) or [[]]
        for record in records:
            values = _parse_csv_values(header, record)
            row_metadata = {
                "row_no": counts_by_year[batch["index_year"]],
                "is_valid": values is not None,
            }
            rows.append(
                batch
                | row_metadata
                | packed(values or dict.fromkeys(VALUE_COLUMNS), values is not None)
            )
            counts_by_year[batch["index_year"]] += 1
    return rows
