"""Jobs that derive numeric features and growth labels from the panel."""

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import AMOUNT_COLUMNS, VALUE_TYPES, field_names_by_group
from almoner.operators import features
from almoner.operators.features import GROWTH_MEASURES, RATIO_DENOMINATORS
from almoner.operators.panel import KEY, pack_components
from almoner.operators.statistics import correlate
from almoner.plans.inputs import Inputs
from almoner.sources.bucketed import BucketedTable
from almoner.storage import resolve_output_dir, table_path

_SCALED_TYPES = VALUE_TYPES | dict.fromkeys(["founded_year", *AMOUNT_COLUMNS], "double")


def write_scaled_features(
    inputs: Inputs, folder: str, ratios: bool = False
) -> DataFrame:
    """Write the ``scaled_features`` table bucketed by EIN, and read it back."""
    panel = features.with_ratios(inputs.panel()) if ratios else inputs.panel()
    table = _scaled_features_table(
        inputs.spark, folder, dict(panel.dtypes) | _SCALED_TYPES
    )
    # Founding year reconciliation and bucketing share a single shuffle by EIN.
    return table.write(features.scale_features(table.align(panel)))


def load_or_build_scaled_features(inputs: Inputs, scaled_dir: str | None) -> DataFrame:
    """Read the scaled features from ``scaled_dir`` if given, or build them from the filings."""
    if scaled_dir:
        return _scaled_features_table(inputs.spark, scaled_dir, _SCALED_TYPES).read()
    return features.scale_features(inputs.panel())


def _scaled_features_table(
    spark: SparkSession, folder: str, columns: dict[str, str]
) -> BucketedTable:
    return BucketedTable(spark, table_path(folder, "scaled_features"), columns, KEY)


def scaled_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    ratios: bool = False,
) -> DataFrame:
    """Write the panel with one reconciled founding year per organization and log-scaled amounts.

    If ``ratios`` is set, also include financial ratios computed from the unscaled amounts.
    """
    folder = resolve_output_dir(spark, output, "scaled_features")
    return pack_components(
        write_scaled_features(Inputs(spark, data_dir), folder, ratios)
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express amounts as clipped ratios of their totals, to compare organizations of any size."""
    amount_cols = features.ratio_inputs(RATIO_DENOMINATORS)
    return features.with_ratios(Inputs(spark, data_dir).panel(*amount_cols)).drop(
        *amount_cols
    )


def growth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-year growth in net assets, revenue, employees and program expense."""
    panel = Inputs(spark, data_dir).panel(*GROWTH_MEASURES)
    return features.with_growth(panel).drop(*GROWTH_MEASURES)


def spending_growth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each expense category's share of total expenses with next-year growth."""
    expense_cols = field_names_by_group("expense")
    amount_cols = dict.fromkeys(
        [*features.ratio_inputs(expense_cols), *GROWTH_MEASURES]
    )
    growth = features.with_growth(Inputs(spark, data_dir).panel(*amount_cols))
    correlations = correlate(
        features.with_ratios(growth, expense_cols),
        xs={name: f"{name}_ratio" for name in expense_cols},
        ys={name: f"{name}_growth" for name in GROWTH_MEASURES},
    )
    return correlations.selectExpr(
        "x_name AS expense_field", "y_name AS measure", "n", "correlation"
    )
