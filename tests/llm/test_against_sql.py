"""Compare the corpus queries with their DuckDB SQL equivalents."""

import duckdb
import pytest

from almoner.llm import queries
from almoner.llm.sql import load_query
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["exact_dedup", "substring_dedup", "warc_round_trip"])
def test_query_matches_duckdb(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_query(name)).to_arrow_table().to_pylist()
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)
