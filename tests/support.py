"""Test data builders and result comparison helpers. All organizations are fictional."""

import itertools
import json
import re
import threading
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import VALUE_TYPES
from almoner.plans.sql import build_statement
from almoner.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
}

_STDOUT_LOCK = threading.Lock()

PLACEHOLDER_VALUES = {
    name: "0" if dtype == "string" else 0 for name, dtype in VALUE_TYPES.items()
}


class DataFolder:
    """A directory of initially empty tables. Each ``add`` call appends one Parquet file."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, rows: Iterable[Mapping | tuple]) -> None:
        columns = SCHEMAS[name]
        row_dicts = [
            row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
        ]
        table_dir = Path(self.path, f"{name}.parquet")
        final_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        temp_path = table_dir / "_incomplete"
        pq.write_table(
            pa.Table.from_pylist(row_dicts, _get_arrow_schema(name)), temp_path
        )
        temp_path.rename(final_path)


def _get_arrow_schema(name: str) -> pa.Schema:
    return pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet", schema=_get_arrow_schema(name))


def make_filing(
    entry_id: int, ein: str = "000000042", tax_year: int = 2014, **values: object
) -> dict:
    base_fields = {
        "ein": ein,
        "tax_year": tax_year,
        "organization_name": "River School",
    }
    return (
        PLACEHOLDER_VALUES
        | {"entry_id": entry_id, "index_year": 2015}
        | base_fields
        | values
    )


def make_index_entry(
    name: str, ein: str = "000000042", period: str = "201412", form: str = "990"
) -> dict:
    return {
        "EIN": ein,
        "TaxPeriod": period,
        "FormType": form,
        "URL": f"https://x.example/{name}",
    }


def make_index_file(file_id: int, year: int, *entries: dict) -> tuple:
    return file_id, f"index_{year}.json", json.dumps({f"Filings{year}": entries})


def make_filing_xml(
    form: str = "", ein: str = "000000042", version: str = "2014v5.0"
) -> str:
    """Build a filing in the new XML schema, with ``form`` as the content of ``IRS990``."""
    return (
        f'<Return xmlns="http://x.example/efile" returnVersion="{version}">'
        f"<ReturnHeader><TaxYr>2014</TaxYr><Filer><EIN>{ein}</EIN></Filer></ReturnHeader>"
        f"<ReturnData><IRS990>{form}</IRS990></ReturnData></Return>"
    )


def make_board_xml(size: object) -> str:
    return f"<VotingMembersGoverningBodyCnt>{size}</VotingMembersGoverningBodyCnt>"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    owner: object, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Patch a function or method to raise ``Stopped`` on call number ``call``.

    If ``after`` is true, that call runs the original first. Otherwise the original is skipped.
    """
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield


def list_data_files(folder: str, table: str) -> set[Path]:
    """Return a table's data files. Every write generates new file names."""
    return set(Path(folder, table).rglob("part-*"))


def get_query_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        children = node.children()
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    with settings(df.sparkSession, **{"adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        return sum_shuffle_bytes(execution.executedPlan())


def get_scan_shuffle_flags(plan: str, table_prefix: str) -> list[bool]:
    """Return whether each scan of a table matching ``table_prefix`` has an Exchange ancestor."""
    ancestors, flags = [], []
    for line in filter(str.strip, plan.splitlines()):
        depth = re.search(r"[^ :+-]", line).start()
        ancestors = [(level, node) for level, node in ancestors if level < depth]
        if re.search(rf"FileScan parquet spark_catalog\.\w+\.{table_prefix}", line):
            flags.append(any("Exchange" in node for _, node in ancestors))
        ancestors.append((depth, line))
    return flags


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` settings. Underscores in names become dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def compute_roc_auc(scores: pd.DataFrame) -> float:
    positive, negative = (
        scores.pred[scores.actual == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference query in DuckDB against ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, load(data_dir, table))
        result = connection.sql(build_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(values: Iterable) -> list:
    return [
        (0, 0) if value is None else (1, _normalize_value(value)) for value in values
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return _sort_key(value)
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _contains_float(value: object) -> bool:
    return (
        any(map(_contains_float, value))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        records(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    if not actual_rows:
        return
    assert actual_rows[0].keys() == expected_rows[0].keys()
    has_floats = {
        name: any(_contains_float(row[name]) for row in actual_rows)
        for name in actual_rows[0]
    }
    sort_columns = sorted(has_floats, key=has_floats.get)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _sort_key(row[name] for name in sort_columns)
        )

    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows)
    ):
        for name, value in expected_row.items():
            if actual_row[name] != value:
                approx_value = pytest.approx(value, rel=1e-9, abs=1e-9)
                assert actual_row[name] == (
                    approx_value if has_floats[name] else value
                ), f"{name} in {actual_row}"
