"""Helpers for building and inspecting small test corpora. All text here is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import records

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "rank",
        "tag",
        "row",
        "tiebreak",
        "place",
        "start",
        "shard",
        "stream",
        "size",
        "count",
    ),
    *("kept", "keep_id", "n_words", "fingerprint", "spans", "removed", "_salt", "a.b"),
)


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra conflicting columns. Omitted values are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(arrow_table).repartition(3).select("*", *extra_columns)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet test table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate pseudo-random words that are deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = (
        "an",
        "ble",
        "ré",
        "ing",
        "on",
        "tu",
        "sh",
        "ve",
        "lo",
        "mi",
        "ka",
        "zö",
    )
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (tuple(row.values()) for row in records(rows.select(*columns or ["*"])))
    return Counter(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
