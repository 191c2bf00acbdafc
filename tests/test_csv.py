"""Test CSV batch ingestion, CSV export and compaction."""

import csv
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from almoner.errors import CountMismatchError
from almoner.plans import exchange
from almoner.storage import get_shared_dir
from tests import brute_force
from tests.support import (
    DataFolder,
    assert_same_rows,
    list_data_files,
    make_filing,
    load,
    collect_sorted_tuples,
)

# Synthetic batch files, several of them deliberately corrupted.
HEADER = "ein,mission,n_board"
CSV_BODIES = (
    f'{HEADER}\n42,"a, ""b""\r\n\nc\\",7\n\n0, N/A ,\n12-3,"",+07\n',
    f'{HEADER}\r\n1234567890,5" nail,-1\r\n\r\n7,"{"long " * 20_000}",1',
    '"n_board",unknown,percent_board_endowment,tax_year\n'
    + "1,x,1e-1,2014\n1,x,NaN,2014\n1,x,,3000000000",
    f"{HEADER}\n1,a\n1,a,2,3\n1,a, 2\n1,a,2.0\n1,a,{2**63}\n \n,,\n",
    f'{HEADER}\n1,a,2\n1,"never closed,2\n3,b,4\n',
    f'{HEADER}\n1,a,2,"extra',
    'ein,mission\n1,"cut ""',
    HEADER,
    "",
)


def generate_csv_body(rng):
    """Generate valid CSV with edge-case fields, then randomly truncate it about half the time."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(("\n", "\r\n")))
    writer.writerow(("n_board", "mission", "organization_name"))
    for _ in range(rng.randrange(4)):
        fields = (
            "".join(rng.choices('",\n\r\\ aé', k=rng.randrange(5))) for _ in range(2)
        )
        writer.writerow((rng.choice(("", "7", "-07", "+", "1e3", "٣")), *fields))
    header, newline, records = buffer.getvalue().partition("\n")
    return header + newline + records[: rng.randint(0, 2 * len(records))]


@pytest.fixture(scope="module")
def batches_dir(tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("batches"))
    data.add(
        "csv_batches", [(-n, 2015 + n % 2, body) for n, body in enumerate(CSV_BODIES)]
    )
    data.add("csv_batches", [(10**17, 2015, CSV_BODIES[0]), (5, 2020, HEADER)])
    rng = random.Random(4)
    data.add(
        "csv_batches", [(100 + n, 2017, generate_csv_body(rng)) for n in range(500)]
    )
    data.add("filings", [make_filing(1), make_filing(1)])
    return data.path


@pytest.mark.parametrize("folder", ["small_dir", "batches_dir"])
def test_bundles_and_union_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = brute_force.load_csv_bundle(data_dir)
    assert_same_rows(exchange.bundle_batches(spark, data_dir), records)

    expected = []
    for row in [
        *map(brute_force.packed, load(data_dir, "filings").to_pylist()),
        *records,
    ]:
        source, position_column = (
            ("stored", "entry_id") if "entry_id" in row else ("batch", "row_no")
        )
        if row.get("is_valid", True):
            values = {
                name: row[name]
                for name in row.keys() - {position_column, "batch_id", "is_valid"}
            }
            expected.append(
                values | {"source": source, "load_pos": row[position_column]}
            )
    assert_same_rows(exchange.union_filings(spark, data_dir), expected)


def list_scratch_tables(spark):
    return set(Path(urlparse(get_shared_dir(spark)).path).glob("almoner/scratch-*"))


def read_column_in_file_order(output, table, column):
    files = sorted(list_data_files(output, f"{table}/index_year=2015"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_bundling_preserves_order_quarantines_invalid_records_and_cleans_up(
    spark, batches_dir, output
):
    tables_before = list_scratch_tables(spark)
    bundles_df = exchange.bundle_batches(spark, batches_dir, output=output)
    assert list_scratch_tables(spark) == tables_before

    n_rows = bundles_df.where("index_year = 2015").count()
    assert read_column_in_file_order(output, "bundles.parquet", "row_no") == list(
        range(n_rows)
    )
    invalid_records = collect_sorted_tuples(
        spark.read.parquet(f"{output}/invalid_records.parquet"), "record"
    )
    assert len(invalid_records) == bundles_df.where("NOT is_valid").count()
    assert ('1,"never closed,2\n3,b,4\n',) in invalid_records


def test_scratch_tables_are_retained_on_row_count_mismatch(
    spark, batches_dir, monkeypatch
):
    monkeypatch.setattr(
        exchange, "_in_order", lambda df, *sort_columns: df.where("row_no > 0")
    )
    tables_before = list_scratch_tables(spark)
    with pytest.raises(CountMismatchError):
        exchange.bundle_batches(spark, batches_dir)
    assert len(list_scratch_tables(spark) - tables_before) == 2


def test_export_round_trips_losslessly_and_is_idempotent(spark, data, output):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "#x",
        ",",
        " a ",
        "\t",
        "é😀",
    ]
    texts += [
        "\n",
        "\r",
        "a\rb",
        "a\r\nb\n\n",
        "\N{BOM}a",
        "a\0b",
        "'",
        '"a"',
        "x" * 70_000,
    ]
    rows = [
        make_filing(
            entry_id,
            "007",
            mission=text,
            organization_name=text,
            index_year=2015 + entry_id % 2,
        )
        | {"profit": -(2**63), "percent_board_endowment": None if text else 0.1 + 0.2}
        for entry_id, text in enumerate(texts)
    ]
    data.add("filings", [*rows, rows[0]])
    for _ in range(2):
        exported_df = exchange.filings_csv_export(spark, data.path, output=output)
        assert_same_rows(
            exported_df, [brute_force.packed(row) for row in (*rows, rows[0])]
        )

    parsed_missions = set()
    for file in list_data_files(output, "filings.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            parsed_missions |= {row["mission"] for row in csv.DictReader(csv_file)}
    assert parsed_missions == set(texts) - {None}


def test_compaction_sorts_rows_in_load_order(spark, odd_dir, output):
    exchange.filings_compact(spark, odd_dir, output=output)
    entry_ids = read_column_in_file_order(output, "filings.parquet", "entry_id")
    assert entry_ids == sorted(entry_ids) != []


def test_compaction_refuses_to_overwrite_input(spark, data):
    with pytest.raises(ValueError, match="makes a copy"):
        exchange.filings_compact(spark, data.path, output=f"file://{data.path}/")
