"""Shared definitions of document text, word boundaries and row keys for all operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from almoner.functions.literals import quoted

# ASCII whitespace, matching the delimiters used by ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["rank", "tag"]


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def utf8(column: str = "text") -> Column:
    return text(column).cast("binary").alias(column)


def nulls_last(value: Column) -> Column:
    """Replace nulls with the maximum bigint so the value can be used as a sort or join key."""
    return coalesce(value.cast("bigint"), lit(2**63 - 1))


def row_key_columns() -> list[Column]:
    """Return the sort key ``rank`` and the hash ``tag``, which distinguishes texts sharing an id."""
    return [nulls_last(doc_id()).alias("rank"), xxhash64(doc_id(), text()).alias("tag")]


def pack_row(documents: DataFrame) -> list[Column]:
    """Return a ``row`` struct of all columns and a ``tiebreak`` hash.

    The struct avoids name collisions with intermediate columns. The tiebreaker makes the choice
    between rows with the same id and text deterministic.
    """
    non_text_columns = [quoted(name) for name in documents.columns if name != "text"]
    tiebreak = xxhash64(struct(*non_text_columns).cast("string"))
    return [struct("*").alias("row"), tiebreak.alias("tiebreak")]


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the packed row with the lowest ``tiebreak`` for each key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("tiebreak"))
    return (
        df.withColumn("place", row_number).where("place = 1").drop("place", "tiebreak")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a loop."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def elements(array: Column, start: Column, n: Column | int) -> Column:
    """Return ``n`` elements from index ``start``. In a loop, ``slice`` copies the whole array."""
    return transform(array_repeat(start, n), lambda base, offset: array[base + offset])


def apply_text_udf(func: Callable[[bytes], object], return_type: pa.DataType) -> Column:
    """Apply a Python function to the UTF-8 bytes of each text, using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    # Marked nondeterministic so the optimizer does not inline the UDF into every filter on its result.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(utf8())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, about every ``target_size`` bytes or list elements of a column."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        chunk_ids = (
            np.cumsum(length_func(values).to_numpy(), dtype=np.int64) // target_size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
