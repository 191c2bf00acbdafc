"""Audits of how well the field catalog covers the documents of each schema version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    when,
)

from almoner.catalog import FIELDS, LAYOUTS, OFFICER_PAY, Field
from almoner.functions.filings import layout
from almoner.functions.literals import nested_lit
from almoner.operators import xml_parsing
from almoner.operators.extraction import extract_field_matches


def count_versions(documents: DataFrame) -> DataFrame:
    """Count documents per layout and version year; invalid ones go under their error and year 0."""
    error_type = when(col("parse_error").isNotNull(), "malformed").otherwise(
        "no_version"
    )
    return (
        xml_parsing.versions(documents)
        .groupBy(
            coalesce(layout(col("version_year")), error_type).alias("layout"),
            coalesce("version_year", lit(0)).alias("version_year"),
        )
        .agg(count("*").alias("n_documents"))
    )


def measure_coverage(
    documents: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Count the documents in which each field is absent, empty or repeated, per version year."""
    return (
        extract_field_matches(documents, fields)
        .groupBy("version_year", "field_name")
        .agg(
            count("*").alias("n_documents"),
            count_if(size("texts") == 0).alias("n_absent"),
            count_if(get("texts", 0) == "").alias("n_empty"),
            count_if(size("texts") > 1).alias("n_repeated"),
        )
    )


def count_paths(documents: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Count each leaf path per version year and flag whether a field extracts it."""
    paths_by_layout = nested_lit(
        {
            name: [f.path(name) for f in (*fields, OFFICER_PAY) if f.path(name)]
            for name in LAYOUTS
        },
        "map<string, array<string>>",
    )
    is_extracted = array_contains(
        paths_by_layout[layout(col("version_year"))], col("leaf_path")
    )
    return (
        xml_parsing.count_leaf_paths(documents)
        .select("version_year", explode("leaves").alias("leaf_path", "n"))
        .groupBy("version_year", "leaf_path")
        .agg(count("*").alias("n_documents"), F.sum("n").alias("n_elements"))
        .withColumn("is_extracted", is_extracted)
    )
