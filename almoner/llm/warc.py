"""Write web pages to indexed WARC archives, and read selected records by byte range.

The index is a Parquet table with the file, offset, length, URL and digest of every record. Readers
filter the index, and nearby byte ranges of the selected records are coalesced into a single read.

Each task writes uniquely named archives, and Spark commits index rows only for successful tasks,
so files orphaned by failed or duplicate attempts are never read. The folder must be accessible
from every executor through an Arrow file system, such as a shared mount, HDFS, S3 or GCS.

A null ``html`` is stored as an empty payload and a null ``url`` as "about:blank". Null page ids
sort last. Duplicate rows each get a record of the same type with a unique record id. Other
columns are ignored, and empty input produces an empty index and no archives.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.llm import warc_format
from almoner.llm.documents import nulls_last, split_batches, utf8
from almoner.llm.warc_format import make_record_id, encode_target_uri
from almoner.operators.joins import salted_join
from almoner.session import shuffle_partitions
from almoner.storage import as_uri, materialize, scratch_space, table_path

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20

_BYTES_AT_ONCE = 4 << 20
_ROWS_PER_BATCH = 4096

_LOCATION_COLUMNS = ["file", "offset", "length"]
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write (page_id, url, html) rows to a folder with no existing index, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` is stored as a response record, and the others as revisit records that refer to it.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = as_uri(folder)
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        utf8("html").alias("payload"),
        sha2(utf8("html"), 256).alias("payload_digest"),
        octet_length(utf8("html")).alias("payload_bytes"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "payload", _BYTES_AT_ONCE)
        pending_pages = (page for chunk in chunks for page in chunk.to_pylist())
        for page in pending_pages:
            entries = _write_archive(
                chain([page], pending_pages), uri, date, archive_bytes
            )
            yield from _to_record_batches(entries, _INDEX_SCHEMA)

    def write_records(df: DataFrame) -> DataFrame:
        return df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))

    sort_key = nulls_last(col("page_id"))
    is_large = col("payload_bytes") >= min_revisit_bytes
    with scratch_space() as persist:
        digests = persist(rows.drop("payload"))
        key_ranges = (
            digests.where(is_large)
            .groupBy("payload_digest")
            .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        )
        duplicate_digests = persist(key_ranges.where("first < last").drop("last"))
        joined = salted_join(
            rows, duplicate_digests, "payload_digest", "left", keys=digests
        )
        response_index = persist(
            write_records(joined.where(sort_key == coalesce("first", sort_key)))
        )

        # Write revisits after responses so each can reference one record id, even with duplicate rows.
        canonical_records = response_index.groupBy("payload_digest").agg(
            F.min(struct("record_id", "page_id", "url")).alias("original")
        )
        originals = canonical_records.join(duplicate_digests, "payload_digest")
        duplicates = salted_join(digests, originals, "payload_digest", "inner")
        revisit_index = write_records(
            duplicates.where(sort_key > col("first")).withColumn("payload", lit(b""))
        )
        response_index.union(revisit_index).write.parquet(table_path(folder, "index"))
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page, URL, type, payload digest and size, and file location."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        table_path(folder, "index")
    )


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read page_id, url, record_type, refers_to and payload for the given index rows.

    All values come from the archives. A revisit resolves to the payload of the response it refers
    to, even if that response is not in ``index_rows``. A corrupt record fails the job.
    """
    locations = index_rows.select("record_type", *_LOCATION_COLUMNS)
    revisits = materialize(
        _fetch_records(locations.where("record_type = 'revisit'"), folder).drop(
            "payload"
        )
    )
    responses = read_index(index_rows.sparkSession, folder).where(
        "record_type = 'response'"
    )
    response_locations = responses.groupBy(
        col("record_id").alias("refers_to_record")
    ).agg(F.min(struct(*_LOCATION_COLUMNS)).alias("location"))
    revisit_requests = salted_join(
        revisits, response_locations, "refers_to_record", "left"
    ).select("location.*", struct(*revisits.columns).alias("on_behalf_of"))
    response_requests = locations.where("record_type = 'response'").drop("record_type")
    requests = revisit_requests.unionByName(response_requests, allowMissingColumns=True)
    return _fetch_records(requests, folder).drop("refers_to_record")


def coalesce_ranges(
    requests: Iterable[dict],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[dict]]:
    """Group one file's sorted byte ranges so that nearby ranges can be fetched in a single read."""
    group = []
    for request in requests:
        if group:
            gap = request["offset"] - _end_offset(group[-1])
            size = _end_offset(request) - group[0]["offset"]
            if gap > max_gap or size > max_bytes or len(group) == _ROWS_PER_BATCH:
                yield group
                group = []
        group.append(request)
    if group:
        yield group


def _end_offset(request: dict) -> int:
    return request["offset"] + request["length"]


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += len(row["payload"])
        if len(batch) == _ROWS_PER_BATCH or n_bytes >= _BYTES_AT_ONCE:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _write_archive(
    pages: Iterator[dict], uri: str, date: str, max_bytes: int
) -> Iterator[dict]:
    """Write pages to a new archive until it reaches ``max_bytes``, and yield their index entries."""
    file_system, folder = fs.FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    filename = f"{uuid.uuid4().hex}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with file_system.open_output_stream(
        f"{folder}/{filename}.open", None, _BYTES_AT_ONCE
    ) as archive:
        offset = archive.write(
            warc_format.pack_record(warcinfo_headers, b"software: almoner\r\n")
        )
        for page in pages:
            headers, block = _build_record(page, make_record_id(filename, offset), date)
            length = archive.write(warc_format.pack_record(headers, block))
            record_fields = {
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
            }
            yield page | record_fields | {
                "file": filename,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= max_bytes:
                break
    file_system.move(f"{folder}/{filename}.open", f"{folder}/{filename}")


def _build_record(page: dict, record_id: str, date: str) -> tuple[dict, bytes]:
    digest = page["payload_digest"]
    http_header = warc_format.build_http_header(page["payload_bytes"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not (original := page.get("original")):
        return headers, http_header + page["payload"]
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        },
        http_header,
    )


def _fetch_records(requests: DataFrame, folder: str) -> DataFrame:
    """Fetch records by location. If set, ``on_behalf_of`` overrides every field but the payload."""
    uri = as_uri(folder)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_requests = (
            request for batch in batches for request in batch.to_pylist()
        )
        for filename, file_requests in groupby(partition_requests, itemgetter("file")):
            if filename is None:
                raise ValueError(
                    "a revisit refers to a record that the index does not list"
                )
            yield from _to_record_batches(
                _read_archive(uri, filename, file_requests), _RECORD_SCHEMA
            )

    # Salt with a hash to spread requests for a heavily revisited record across tasks.
    n_tasks = shuffle_partitions(requests.sparkSession)
    salted = requests.withColumn("hash", F.hash("*", spark_partition_id()))
    partitioned = salted.repartitionByRange(n_tasks, "file", "offset", "hash")
    sorted_requests = partitioned.sortWithinPartitions("file", "offset")
    return sorted_requests.mapInArrow(
        fetch_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _read_archive(uri: str, filename: str, requests: Iterable[dict]) -> Iterator[dict]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{folder}/{filename}") as archive:
        for group in coalesce_ranges(requests):
            start = group[0]["offset"]
            content = memoryview(archive.read_at(_end_offset(group[-1]) - start, start))
            for (offset, length), record_requests in groupby(
                group, itemgetter("offset", "length")
            ):
                record = _parse_record(
                    content[offset - start : offset - start + length]
                )
                for request in record_requests:
                    yield record | (request.get("on_behalf_of") or {})


def _parse_record(gzip_member: bytes) -> dict:
    headers, block = warc_format.unpack_record(gzip_member)
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": warc_format.extract_http_payload(block),
    }
