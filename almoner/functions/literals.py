"""Helpers for embedding literals and identifiers in query plans."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_lit(value: object, sql_type: str) -> Column:
    """Convert a nested list or mapping to a single literal.

    ``lit`` would build one expression per element, which makes plans slow to build and analyse.
    The optimizer constant-folds this form into one value before any row is read.
    """
    return from_json(lit(json.dumps(value)), sql_type)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
