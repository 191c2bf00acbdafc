"""Jobs that build and maintain the panel: one row per organization and tax year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from almoner.catalog import VALUE_COLUMNS
from almoner.errors import UnknownYearError, YearNotStoredError
from almoner.functions.filings import is_placeholder, is_unnamed
from almoner.operators.features import (
    GROWTH_MEASURES,
    with_founding_year_mode,
    with_growth,
)
from almoner.operators.panel import KEY, build_panel, pack_components, sorted_by_year
from almoner.operators.tallies import ObservedCounts
from almoner.plans.exchange import write_bundles, union_with_batch_records
from almoner.plans.inputs import Inputs
from almoner.reporting import report
from almoner.sources.panel_store import MERGES_PER_SNAPSHOT, PanelStore
from almoner.sources.yearly import count_by_year
from almoner.storage import materialize, resolve_output_dir, save_table


def load_panel(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Build the panel from all stored filings, sorted by tax year.

    Placeholders are dropped, and filings for the same organization and year are deduplicated by
    taking each column's last non-null value. Input and output row counts are logged. With
    ``strict``, an index year without stored filings raises an error.
    """
    inputs = Inputs(spark, data_dir)
    if strict:
        _require_listed_years_stored(inputs, inputs.table("filings"))
    return _build_sorted_panel(inputs.table("filings"))


def panel_from_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Bundle the CSV batches and merge them with the stored filings into one panel.

    Within an index year, batch records override stored filings, but columns missing from a batch
    keep their existing values. With ``strict``, an index year with neither filings nor a bundle
    raises an error. The panel is written to the ``panel_data`` subdirectory, which other jobs can
    use as their data directory.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "panel_from_bundles")
    filings = inputs.table("filings")
    bundles = write_bundles(inputs, output_dir)
    if strict:
        _require_listed_years_stored(inputs, filings, bundles)

    records = union_with_batch_records(filings, bundles).withColumn(
        "is_batch", expr("source = 'batch'")
    )
    order_cols = ("index_year", "is_batch", "load_pos")
    valid_records = records.dropna(subset=KEY)
    panel = build_panel(
        valid_records,
        [*VALUE_COLUMNS, "index_year"],
        order=order_cols,
        nullable=VALUE_COLUMNS,
    )
    panel_filings = panel.withColumn("entry_id", xxhash64(*KEY))
    saved_panel = save_table(panel_filings, f"{output_dir}/panel_data", "filings")
    report("cleaned filings", n_before=records.count(), n_after=saved_panel.count())
    return sorted_by_year(pack_components(saved_panel.selectExpr(*VALUE_COLUMNS)))


def load_panel_year(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Build the panel for one index year, raising an error if the year is unknown or not stored."""
    inputs = Inputs(spark, data_dir)
    year_filter = col("index_year") == year
    if inputs.table("filing_index").where(year_filter).isEmpty():
        raise UnknownYearError(f"the index does not list the year {year}")
    filings = inputs.table("filings").where(year_filter)
    if filings.isEmpty():
        raise YearNotStoredError(
            f"the index lists {year}, but none of its filings is stored"
        )
    return _build_sorted_panel(filings)


def panel_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest index year into the stored panel without rebuilding it.

    Earlier years missing from the panel in ``output`` are backfilled first. ``merge_action``
    indicates whether the latest year "inserted", "updated" or "kept" each row.
    """
    filings = Inputs(spark, data_dir).table("filings")
    store = PanelStore(
        spark, f"{resolve_output_dir(spark, output, 'panel_upsert')}/panel"
    )
    is_latest_year = col("index_year") == filings.agg(F.max("index_year")).first()[0]
    report("merged earlier years", years=store.catch_up(filings.where(~is_latest_year)))
    store.compact(MERGES_PER_SNAPSHOT)
    write_no = store.merge(filings.where(is_latest_year))
    action = f"""CASE WHEN write_no < {write_no} THEN 'kept'
                      WHEN was_stored THEN 'updated' ELSE 'inserted' END AS merge_action"""
    return pack_components(store.read().selectExpr(*VALUE_COLUMNS, action))


def organization_histories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update the stored panel and return each row's growth and modal founding year.

    The panel is shared with ``panel_upsert`` for the same ``output``. It is bucketed by EIN, so
    only new filings are shuffled. Growth is null where the next tax year is missing.
    """
    store = PanelStore(
        spark, f"{resolve_output_dir(spark, output, 'organization_histories')}/panel"
    )
    report(
        "merged years", years=store.catch_up(Inputs(spark, data_dir).table("filings"))
    )
    panel = store.read().select(*KEY, "founded_year", *GROWTH_MEASURES)
    histories = with_founding_year_mode(with_growth(panel, keep_last_years=True))
    return histories.drop(*GROWTH_MEASURES, "is_usual_year")


def _require_listed_years_stored(inputs: Inputs, *stored_dfs: DataFrame) -> None:
    index_counts = count_by_year(inputs.table("filing_index"))
    if missing_years := sorted(
        set(index_counts).difference(*map(count_by_year, stored_dfs))
    ):
        raise YearNotStoredError(
            f"the index lists {missing_years}, but none of their filings is stored"
        )


def _build_sorted_panel(filings: DataFrame) -> DataFrame:
    """Build the sorted panel and log row counts in a single scan of the filings."""
    counts = ObservedCounts("cleaned filings")
    all_rows = lit(True)
    observed = counts.count(
        filings, n_before=all_rows, n_unnamed=is_unnamed() & ~is_placeholder()
    )
    panel = materialize(counts.count(build_panel(observed), n_after=all_rows))
    counts.report()
    return sorted_by_year(pack_components(panel))
