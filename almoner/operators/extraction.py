"""Extract typed values from XML tax returns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from almoner.catalog import FIELDS, OFFICER_PAY, OFFICER_COLUMNS, Field
from almoner.functions import parsing
from almoner.functions.literals import nested_lit, quoted
from almoner.operators.casting import cast_cells
from almoner.operators.xml_parsing import extract_path_texts

# Default for missing elements. It is valid input for numeric, flag and string fields.
ABSENT_FILL_VALUE = "0"

_PARSERS = {
    "str": lambda text: text,
    "year": partial(parsing.integer, sql_type="int"),
    "int": parsing.integer,
    "bool": parsing.flag,
    "float": parsing.finite_double,
}


def extract_values(
    documents: DataFrame,
    fields: Sequence[Field] = FIELDS,
    *,
    fill_absent: bool = True,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document with a column per field and the top five officer salaries.

    Each field uses the first element at its path. Empty strings and percentages become null.
    Missing elements default to 0 or "0", or to null if ``fill_absent`` is false.

    ``status`` is "ok", or the first of "malformed", "no_version" and "bad_number" that applies.
    A document that is not "ok" has null values, and ``detail`` describes the error.
    ``passthrough_cols`` lists additional input columns to include in the output.
    """
    fill_value = lit(ABSENT_FILL_VALUE if fill_absent else None).cast("string")
    may_be_empty = nested_lit(
        [field.kind == "float" for field in fields], "array<boolean>"
    )
    first_texts = zip_with(
        F.slice("matches", 1, len(fields)),
        may_be_empty,
        lambda texts, optional: when(size(texts) == 0, fill_value).when(
            ~optional | (texts[0] != ""), texts[0]
        ),
    )

    # Non-integer amounts sort first, so they always reach the cast and fail validation.
    sortable_pay = transform(
        col("matches")[len(fields)],
        lambda text: struct(bitwise_not(parsing.integer(text)), text.alias("text")),
    )
    padded_pay = concat(
        sort_array(sortable_pay)["text"], array_repeat(fill_value, len(OFFICER_COLUMNS))
    )
    highest_pay = F.slice(padded_pay, 1, len(OFFICER_COLUMNS))

    cells_df = (
        extract_path_texts(documents, [*fields, OFFICER_PAY], passthrough_cols)
        .withColumn("cells", concat(first_texts, highest_pay))
        .drop("matches")
    )
    parsers = {field.name: _PARSERS[field.kind] for field in fields}
    typed_df = cast_cells(
        cells_df, parsers | dict.fromkeys(OFFICER_COLUMNS, parsing.integer)
    )
    return typed_df.selectExpr(
        "file_name",
        *passthrough_cols,
        """CASE WHEN parse_error IS NOT NULL THEN 'malformed'
                WHEN version_year IS NULL THEN 'no_version'
                WHEN unfit_column IS NOT NULL THEN 'bad_number'
                ELSE 'ok' END AS status""",
        "coalesce(parse_error, 'unfit value for ' || unfit_column) AS detail",
        "IF(unfit_column IS NULL, version_year, NULL) AS version_year",
        *map(_value_column, fields),
        *OFFICER_COLUMNS,
    )


def _value_column(field: Field) -> str:
    name = quoted(field.name)
    return f"nullif({name}, '') AS {name}" if field.kind == "str" else name


def extract_field_matches(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per valid document and field, with the ``texts`` at the field's path."""
    field_metadata = nested_lit(
        [{"name": field.name, "kind": field.kind} for field in fields],
        "array<struct<name: string, kind: string>>",
    )
    matches_df = extract_path_texts(documents, fields).select(
        "file_name", "version_year", posexplode("matches").alias("position", "texts")
    )
    return matches_df.withColumn("field", field_metadata[col("position")]).selectExpr(
        "file_name", "version_year", "field.name AS field_name", "field.kind", "texts"
    )


def extract_long(documents: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per valid document and field, with both the raw text and the typed value.

    Intended for prototyping new fields: an unparseable value becomes null without rejecting
    the document.
    """
    kind, raw_text = col("kind"), get("texts", 0)
    text = coalesce(raw_text, lit(ABSENT_FILL_VALUE))
    int_value = when(kind.isin("int", "year"), parsing.integer(text))
    return extract_field_matches(documents, fields).select(
        "file_name",
        "field_name",
        raw_text.alias("raw_text"),
        int_value.when(kind == "bool", parsing.flag(text)).alias("int_value"),
        when(kind == "float", parsing.finite_double(text)).alias("float_value"),
    )
