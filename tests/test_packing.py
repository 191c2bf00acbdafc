"""Tests for packing directories of raw XML and CSV files into input tables."""

import json
from pathlib import Path

import pytest

from almoner.plans import exchange, packing, panel
from almoner.streaming.panel import panel_stream
from tests.support import collect_sorted_tuples


def write_files(directory: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_packing_preserves_xml_bytes(spark, tmp_path):
    # Synthetic files; the second is deliberately truncated.
    complete_xml = "\N{BOM}<a>é😀</a>\r\n"
    files = {"2015/1.xml": complete_xml, "2.xml": "<cut", "3.xml": "", "4.txt": "notes"}
    packed_df = packing.pack_xml_folder(spark, write_files(tmp_path / "raw", files))
    assert collect_sorted_tuples(packed_df) == [
        ("1.xml", 18, complete_xml),
        ("2.xml", 4, "<cut"),
    ]


def test_csv_files_are_bundled_in_numeric_order(spark, tmp_path, output):
    file_names = (
        "2015/10.csv",
        "2015/009.csv",
        "2016/0.csv",
        "notes/1.csv",
        "2015/copy.csv",
    )
    raw_dir = write_files(
        tmp_path / "raw", {name: f"mission\n{name}\n" for name in file_names}
    )
    packing.pack_csv_folder(spark, raw_dir, output=output)
    assert collect_sorted_tuples(
        exchange.bundle_batches(spark, output), "index_year", "row_no", "mission"
    ) == [
        (2015, 0, "2015/009.csv"),
        (2015, 1, "2015/10.csv"),
        (2016, 0, "2016/0.csv"),
    ]
