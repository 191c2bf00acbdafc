"""Test WARC archives with exact round trips and against a sequential reference parser."""

import gzip
import hashlib
import shutil
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from almoner.llm import queries, warc
from tests.llm.support import to_multiset, generate_text, table
from tests.support import records

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

HOT_KEY_HTML = "<p>" + "é" * 47 + "</>"
ROWS = [
    *(
        (
            n,
            f"https://x.example/{n}",
            HOT_KEY_HTML if n % 3 == 0 else generate_text(n, 200),
        )
        for n in range(3, 90)
    ),
    *[
        (100, "https://x.example/short", "s" * 99),
        (101, "https://x.example/short", "s" * 99),
    ],
    *[
        (102, None, None),
        (103, "https://x.example/", ""),
        (None, "https://x.example/none", HOT_KEY_HTML),
    ],
    *[(104, "https://x.example/twice", "t" * 200)] * 2,
    # Synthetic CRLF injection that mimics a header terminator and additional records.
    (
        105,
        "https://x.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (106, "https://x.example/long", generate_text("long", 900_000)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "some archives")
    warc.write_archives(table(spark, ROWS, PAGES_SCHEMA), path, archive_bytes=20_000)
    return path


def parse_warc_records(content: bytes) -> list[tuple[dict, bytes]]:
    parsed_records = []
    while content:
        raw_header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        parsed_records.append((headers, content[:length]))
        content = content[length + 4 :]
    return parsed_records


def test_all_pages_round_trip_with_revisits_resolved(spark, folder):
    expected = []
    for page_id, _, html in ROWS:
        type_and_ref = (
            ("revisit", 3)
            if html == HOT_KEY_HTML and page_id != 3
            else ("response", None)
        )
        expected.append((page_id, *type_and_ref, (html or "").encode()))
    records_df = warc.read_records(warc.read_index(spark, folder), folder)
    assert to_multiset(
        records_df, "page_id", "record_type", "refers_to", "payload"
    ) == to_multiset(expected)


def test_query_hashes_payloads_and_links_revisits_to_responses(spark, tmp_path):
    table(spark, ROWS[:-1], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in ROWS[:-1]:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id != first_id
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_filtered_index_reads_only_selected_records_and_their_references(spark, folder):
    filtered_index = warc.read_index(spark, folder).where("page_id IN (30, 102, 105)")
    assert to_multiset(
        warc.read_records(filtered_index, folder), "page_id", "url", "payload"
    ) == to_multiset(
        [
            (30, "https://x.example/30", HOT_KEY_HTML.encode()),
            (102, "about:blank", b""),
            (
                105,
                "https://x.example/a%20b%0D%0AWARC-Type:%20revisit",
                ROWS[-2][2].encode(),
            ),
        ]
    )


def test_index_points_to_complete_gzip_members_of_standard_archives(spark, folder):
    index = records(warc.read_index(spark, folder))
    files = {path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")}
    assert len(files) > 1 and files.keys() == {entry["file"] for entry in index}
    archives = [
        parse_warc_records(gzip.decompress(content)) for content in files.values()
    ]
    assert all(archive[0][0]["WARC-Type"] == "warcinfo" for archive in archives)
    assert sum(map(len, archives)) == len(ROWS) + len(files)
    record_ids = [
        headers["WARC-Record-ID"] for archive in archives for headers, _ in archive
    ]
    assert len(set(record_ids)) == len(record_ids)
    for entry in index:
        member = files[entry["file"]][
            entry["offset"] : entry["offset"] + entry["length"]
        ]
        ((headers, block),) = parse_warc_records(gzip.decompress(member))
        assert headers["WARC-Payload-Digest"] == f"sha256:{entry['payload_digest']}"
        stored_bytes = len(block.partition(b"\r\n\r\n")[2])
        assert stored_bytes == (
            entry["payload_bytes"] if entry["record_type"] == "response" else 0
        )


def test_coalesces_nearby_byte_ranges():
    ranges = [
        {"offset": offset, "length": 10}
        for offset in (0, 0, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = warc.coalesce_ranges(ranges, max_gap=5, max_bytes=40)
    offsets = [[byte_range["offset"] for byte_range in group] for group in groups]
    assert offsets == [[0, 0, 10, 25], [41, 51, 61, 71], [81]]


def test_ignores_orphan_files_and_detects_corruption(spark, output):
    index = warc.write_archives(table(spark, ROWS[1:2], PAGES_SCHEMA), output)
    (archive,) = Path(output).glob("*.warc.gz")
    shutil.copy(archive, archive.with_name("of-a-repeated-task.warc.gz"))
    assert warc.read_records(index, output).count() == 1
    archive.write_bytes(archive.read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException, match="not a whole gzip member"):
        warc.read_records(index, output).collect()


def test_empty_table(spark, output):
    index = warc.write_archives(table(spark, [], PAGES_SCHEMA), output)
    assert warc.read_records(index, output).collect() == []
