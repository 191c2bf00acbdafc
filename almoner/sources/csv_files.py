"""CSV I/O for filings: parse raw batch files and write exports that round-trip losslessly."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from almoner.catalog import VALUE_TYPES, VALUE_COLUMNS
from almoner.functions import parsing
from almoner.functions.literals import nested_lit
from almoner.operators.casting import cast_cells
from almoner.operators.projection import with_columns_no_pushdown
from almoner.operators.ranking import quantile_range, running_totals
from almoner.sources.tables import SCHEMAS, to_ddl

# Batch files have varying headers and multiple records with embedded newlines, which from_csv
# cannot handle. Possessive quantifiers keep matching linear in time and avoid stack overflows
# on long fields. An unclosed quote consumes the rest of the file.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+({_ANY_FIELD}(?:,{_ANY_FIELD})*+)\r?(?:\n|\z)"
_CLOSED_FIELD_PATTERN = rf'\G((?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+),'
_QUOTED_PART_PATTERN = rf'\A"({_INSIDE_QUOTES})"'

_PARSERS = {
    "string": lambda text: text,
    "int": partial(parsing.bare_integer, sql_type="int"),
    "bigint": parsing.bare_integer,
    "double": parsing.finite_double,
}

_EIN_DIGITS = 9

# Null is written as an empty field and the empty string as "", so no null sentinel is needed.
_EXPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit file size because multiline CSV files are not splittable on read.
_EXPORT_ROWS_PER_FILE = 500_000


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(_CLOSED_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_replace(field, _QUOTED_PART_PATTERN, "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def split_batches(batches: DataFrame) -> DataFrame:
    """Split each batch file into ``header``, ``records`` and a count ``n``, skipping blank lines."""
    lines = array_remove(regexp_extract_all("body", lit(_RECORD_PATTERN)), "")
    return with_columns_no_pushdown(batches, lines=lines).selectExpr(
        "index_year",
        "batch_id",
        "get(lines, 0) AS header",
        "slice(lines, 2, size(lines)) AS records",
        "greatest(size(lines) - 1, 0) AS n",
    )


def read_batches(split_files: DataFrame) -> DataFrame:
    """Parse batch files into one row per record, with a per-year ``row_no`` and ``is_valid``.

    Columns are matched by header name and cast to the filings schema; missing columns and empty
    fields are null. A record with the wrong field count, an unclosed quote or a number that fails
    to cast is invalid and keeps its raw text instead of values. EINs are left-padded with zeros.

    ``split_files`` is the output of ``split_batches`` and should be materialized, since a separate
    pass reads just the record counts to assign row numbers.
    """
    record_counts = split_files.select("index_year", "batch_id", "n")
    ranges = quantile_range(record_counts, "batch_id")
    offsets = running_totals(record_counts, ["n"], ["batch_id"], ranges, ["index_year"])
    header_names = transform(_split_fields(col("header")), _unquote)
    column_indices = transform(
        nested_lit(VALUE_COLUMNS, "array<string>"),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    records = (
        split_files.where("n > 0")
        .withColumn("names", header_names)
        .withColumns({"places": column_indices, "n_names": size("names")})
        .select("*", posexplode("records").alias("place", "record"))
    )
    with_fields = with_columns_no_pushdown(records, fields=_split_fields(col("record")))
    is_well_formed = expr("size(fields) = n_names AND array_join(fields, ',') = record")
    ordered_cells = transform("places", lambda index: _unquote(get("fields", index)))
    with_cells = with_columns_no_pushdown(
        with_fields, is_whole=is_well_formed
    ).withColumn("cells", when(col("is_whole"), ordered_cells))
    typed = cast_cells(
        with_cells, {name: _PARSERS[sql_type] for name, sql_type in VALUE_TYPES.items()}
    )

    ein = col("ein")
    needs_padding = ein.rlike(r"\A\d+\z") & (length(ein) < _EIN_DIGITS)
    padded_ein = when(needs_padding, lpad(ein, _EIN_DIGITS, "0")).otherwise(ein)
    validated = typed.withColumn("ein", padded_ein).selectExpr(
        "index_year",
        "batch_id",
        "place",
        "is_whole AND unfit_column IS NULL AS is_valid",
        "IF(is_valid, NULL, record) AS record",
        *VALUE_COLUMNS,
    )
    return validated.join(
        offsets.select("batch_id", "n_before"), "batch_id", "left"
    ).selectExpr(
        "index_year",
        "n_before + place AS row_no",
        "batch_id",
        "record",
        "is_valid",
        *VALUE_COLUMNS,
    )


def export_filings(filings: DataFrame, output_dir: str) -> None:
    """Write filings as CSV partitioned by index year, using dynamic partition overwrite."""
    writer = filings.write.options(
        **_EXPORT_CSV_OPTIONS,
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=_EXPORT_ROWS_PER_FILE,
    )
    writer.mode("overwrite").partitionBy("index_year").csv(output_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of ``export_filings``, failing on malformed records."""
    # Spark reads any string equal to nullValue as null, so use one that cannot occur in the data.
    reader = spark.read.schema(to_ddl(SCHEMAS["filings"])).options(
        **_EXPORT_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(export_dir).selectExpr(*SCHEMAS["filings"])
