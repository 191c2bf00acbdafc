"""Helpers for logging job metrics and writing report tables to a job's output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from almoner.session import map_concurrently
from almoner.storage import save_table

log = logging.getLogger("almoner")


def report(subject: str, **figures: object) -> None:
    """Log named metrics on one line. Log handlers can also read them from ``record.figures``."""
    formatted = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info(
        "%s: %s", subject, formatted, extra={"subject": subject, "figures": figures}
    )


def log_rows(subject: str, summary: DataFrame) -> None:
    """Collect and log each row of a bounded-size summary, such as one row per year or per flag."""
    for row in summary.collect():
        report(subject, **row.asDict())


def write_report_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write each table to ``folder`` under its name, log the location, and read the tables back."""
    saved_dfs = map_concurrently(
        spark, lambda name: save_table(tables[name], folder, name), tables
    )
    report("stored reports", folder=folder, tables=list(tables))
    return dict(zip(tables, saved_dfs))
