"""Parse the published yearly JSON indexes, which list the available returns and their URLs."""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from almoner.functions.filings import document_name
from almoner.operators.projection import with_columns_no_pushdown
from almoner.operators.ranking import quantile_range, running_totals

FULL_RETURN_FORM_TYPE = "990"
INDEX_SORT_COLUMNS = ("index_year", "file_id", "place")

# entry_id is the index year followed by the entry's position in that year's index.
_ENTRY_IDS_PER_YEAR = 10**14

# Entries of large files are repartitioned in chunks of this size to spread them across tasks.
ENTRIES_PER_PART = 50_000

_ENTRY_SCHEMA = "struct<EIN: string, TaxPeriod: string, FormType: string, URL: string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Random token that cannot collide with the contents of an input file.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"


def index_year() -> Column:
    """Extract the year from a file name of the exact form index_YYYY.json, or null otherwise."""
    return regexp_extract("file_name", r"\Aindex_(\d{4})\.json\z", 1).try_cast("int")


def parse_index_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``index_year`` and ``entries`` (null if unreadable).

    The body is an array of entries, either top-level or under the key Filings<year>. Years are
    collected from the file names first, so each body is parsed only once, with the right schema.
    """
    body = col("body")
    with_year = files.withColumn("index_year", index_year())
    years = with_year.agg(collect_set("index_year")).first()[0]
    is_top_level_array = col("index_year").isNotNull() & body.rlike(r"\A\s*\[")
    entries = when(is_top_level_array, _parse_entries(body, None))
    for year in sorted(years):
        entries = entries.when(
            col("index_year") == year, _parse_entries(body, f"Filings{year:04}")
        )
    parsed = with_columns_no_pushdown(with_year, entries=entries)
    return parsed.select("file_id", "file_name", "index_year", "entries")


def _parse_entries(body: Column, key: str | None) -> Column:
    """Parse entries from exactly one JSON value: an array, or an object with one under ``key``.

    Spark's JSON functions ignore trailing content after the first value. To detect it, the body is
    wrapped in an array and followed by a sentinel. ``_SENTINEL_KEY`` appears in the second element
    only if the body is a single complete value.
    """
    element_schema = f"array<{_ENTRY_SCHEMA}>"
    sentinel = [{"URL": _SENTINEL_KEY}]
    if key:
        element_schema = f"struct<{key}: {element_schema}>"
        sentinel = {key: sentinel}
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), body, lit(f",{json.dumps(sentinel)}]}}")
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<{element_schema}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(value: Column) -> Column:
        elements = value[_SENTINEL_KEY][key] if key else value[_SENTINEL_KEY]
        has_sentinel = get(get(elements, 1), 0)["URL"] == _SENTINEL_KEY
        return when(value["broken"].isNull() & has_sentinel, elements[0])

    return transform(array(parsed), extract_if_valid)[0]


def find_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files whose entries could not be parsed, with the failure reason."""
    reason = when(col("index_year").isNull(), "unexpected_name").otherwise(
        "unreadable_body"
    )
    return parsed.where("entries IS NULL").select(
        "file_id", "file_name", reason.alias("reason")
    )


def filter_by_form_type(
    parsed: DataFrame, form_type: str = FULL_RETURN_FORM_TYPE
) -> DataFrame:
    """Filter each file's entries to one form type and add their count as ``n``."""
    matching_entries = F.filter("entries", lambda entry: entry["FormType"] == form_type)
    return parsed.withColumn("entries", matching_entries).withColumn(
        "n", array_size("entries")
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry, with its position in the file (``place``) and file metadata."""
    file_columns = [
        name for name in parsed.columns if name not in ("file_name", "entries")
    ]
    return parsed.select(
        *file_columns, posexplode("entries").alias("place", "entry")
    ).select(
        *file_columns,
        "place",
        expr("coalesce(entry.FormType, '') AS form_type"),
        expr("entry.EIN AS index_ein"),
        expr("entry.TaxPeriod AS tax_period"),
        expr("entry.URL AS url"),
        document_name("entry.URL").alias("file_name"),
    )


def assign_entry_ids(filtered_files: DataFrame) -> DataFrame:
    """Explode entries and add ``index_pos`` (position in the year's index) and ``entry_id``.

    The running total covers only per-file counts: ``index_pos`` is the file's offset plus the
    entry's position in the file. ``filtered_files`` is the output of ``filter_by_form_type`` and
    should be materialized, since it is scanned more than once.
    """
    entry_counts = filtered_files.where("n > 0").select("index_year", "file_id", "n")
    ranges = quantile_range(entry_counts, "file_id")
    offsets = running_totals(
        entry_counts, ["n"], ["file_id"], ranges, ["index_year"]
    ).selectExpr(
        "file_id",
        "n_before",
        f"explode(sequence(0L, n div {ENTRIES_PER_PART})) AS part",
    )
    entries = explode_entries(filtered_files).withColumn(
        "part", expr(f"place div {ENTRIES_PER_PART}")
    )
    with_offsets = entries.repartition("file_id", "part").join(
        offsets, ["file_id", "part"], "left"
    )
    return with_offsets.selectExpr(
        "*",
        "n_before + place AS index_pos",
        f"index_year * {_ENTRY_IDS_PER_YEAR} + n_before + place AS entry_id",
    )
