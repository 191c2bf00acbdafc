"""Build the panel: one row per organization and tax year, with amendments applied.

Every reduction here supports partial aggregation before the shuffle. A heavily skewed
organization or return therefore shuffles one row per task, and ends up with at most one row
per tax year.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, expr, isnull, struct

from almoner.catalog import COMPONENT_COLUMNS, VALUE_COLUMNS, field_names_by_kind
from almoner.functions.filings import cleaned_mission, is_placeholder
from almoner.operators.ranking import first_per_key

KEY = ("ein", "tax_year")
LOAD_ORDER = ("index_year", "entry_id")

# Columns that can still be null after ingestion and mission cleaning.
NULLABLE = tuple(
    name
    for name in field_names_by_kind("str", "float")
    if name not in ("ein", "mission")
)


def clean_filings(filings: DataFrame) -> DataFrame:
    """Drop placeholder filings and blank out missions that only state there is no mission."""
    valid_df = filings.where(~is_placeholder())
    return (
        valid_df.withColumn("mission", cleaned_mission())
        if "mission" in valid_df.columns
        else valid_df
    )


def build_panel(
    filings: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    *,
    order: Sequence[str] = LOAD_ORDER,
    nullable: Collection[str] = NULLABLE,
) -> DataFrame:
    """Clean filings and keep each column's latest non-null value per EIN and tax year.

    Request only the ``columns`` you need: the others are neither read nor shuffled. Columns
    outside ``nullable`` all come from the latest filing and are shuffled as one struct. If those
    can be null too, as in CSV batches with missing columns, pass ``nullable=VALUE_COLUMNS``.
    """
    value_cols = [name for name in columns if name not in KEY]
    sparse_cols = [name for name in value_cols if name in nullable and name in NULLABLE]
    # A cleaned mission is never null, so it always comes from the latest filing.
    dense_cols = [
        name
        for name in value_cols
        if name in nullable and name not in (*NULLABLE, "mission")
    ]
    versioned_df = version_filings(filings, value_cols, sparse_cols, order)
    if dense_cols:
        return _select_with_key(
            _merge_with_nulls(versioned_df, value_cols, sparse_cols, dense_cols),
            columns,
        )
    return _select_with_key(
        merge_versioned(versioned_df, value_cols, sparse_cols), columns
    )


def version_column_types(nullable: Sequence[str]) -> dict[str, str]:
    """Return the names and types of the columns ``version_filings`` adds for ``LOAD_ORDER``."""
    names = ["loaded_at", *(f"{name}_at" for name in nullable)]
    return dict.fromkeys(names, "struct<index_year: int, entry_id: bigint>")


def version_filings(
    filings: DataFrame,
    value_cols: Sequence[str],
    nullable: Sequence[str],
    order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Clean filings and add a load-order version for each row and each nullable value."""
    version = _struct(*order)
    version_exprs = [
        f"IF({name} IS NULL, NULL, {version}) AS {name}_at" for name in nullable
    ]
    return clean_filings(filings).selectExpr(
        *KEY, *value_cols, f"{version} AS loaded_at", *version_exprs
    )


def merge_versioned(
    versioned_df: DataFrame,
    value_cols: Sequence[str],
    nullable: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Reduce versioned rows to the latest values per key, along with any ``extra_aggs``.

    The result is also versioned and can be merged again. The merge is order-independent and
    idempotent.
    """
    cols_by_version = {
        "loaded_at": [name for name in value_cols if name not in nullable]
    }
    cols_by_version |= {f"{name}_at": [name] for name in nullable}
    # Structs built before the aggregate are copied as bytes instead of field by field.
    packed_df = versioned_df.selectExpr(
        "*",
        *(
            f"{_struct(version, *cols)} AS _{version}"
            for version, cols in cols_by_version.items()
        ),
    )
    latest_aggs = [
        expr(f"max_by(_{version}, _{version}.{version}) AS _{version}")
        for version in cols_by_version
    ]
    merged_df = packed_df.groupBy(*KEY).agg(*latest_aggs, *extra_aggs)
    struct_cols = [f"_{version}" for version in cols_by_version]
    return merged_df.selectExpr("*", *(f"{name}.*" for name in struct_cols)).drop(
        *struct_cols
    )


def build_one_year_panel(
    filings: DataFrame,
    sort_key: Column,
    columns: Sequence[str] = VALUE_COLUMNS,
    nullable: Collection[str] = NULLABLE,
) -> DataFrame:
    """Build the panel and keep one year per EIN, as ``deduplicate_by_ein`` does.

    ``sort_key`` must depend only on the panel key, so that a single shuffle can both select the
    year and apply its amendments.
    """
    sparse_cols = [name for name in columns if name in nullable]
    packed_cols = [
        "tax_year",
        *(name for name in columns if name not in (*KEY, *sparse_cols)),
    ]
    ranked_df = (
        clean_filings(filings)
        .withColumn("_year", struct(sort_key, "tax_year"))
        .selectExpr(
            "ein",
            "_year",
            *LOAD_ORDER,
            *sparse_cols,
            f"{_struct(*packed_cols)} AS _values",
        )
    )

    def get_latest_in_preferred_year(name: str) -> Column:
        order = _struct(
            "_year", f"{name} IS NULL", *(f"~{order_col}" for order_col in LOAD_ORDER)
        )
        return expr(f"min_by({name}, {order}) AS {name}")

    deduplicated_df = ranked_df.groupBy("ein").agg(
        *map(get_latest_in_preferred_year, ["_values", *sparse_cols])
    )
    return _select_with_key(deduplicated_df.selectExpr("*", "_values.*"), columns)


def sorted_by_year(panel: DataFrame) -> DataFrame:
    """Sort by tax year, then by EIN so that a large year can span multiple partitions."""
    return panel.orderBy("tax_year", "ein")


def deduplicate_by_ein(panel: DataFrame, sort_key: Column) -> DataFrame:
    """Keep each EIN's row with the smallest ``sort_key``, breaking ties by earliest tax year."""
    return first_per_key(panel, ["ein"], struct(sort_key, "tax_year"))


def select_longest_missions(panel: DataFrame) -> DataFrame:
    """Keep each EIN's most informative row, the one with the greatest ``mission_length``."""
    return deduplicate_by_ein(panel, -col("mission_length"))


def pack_components(df: DataFrame, has_values: str = "true") -> DataFrame:
    """Pack the 37 revenue, expense, asset and liability columns into the ``components`` array.

    Stored tables keep one column per value; jobs return this narrower schema. The array is null
    where the ``has_values`` condition is not met. If any required column is missing, the input
    is returned unchanged.
    """
    if not {*COMPONENT_COLUMNS, "net_assets"} <= set(df.columns):
        return df
    output_cols = [name for name in df.columns if name not in COMPONENT_COLUMNS]
    components_expr = (
        f"IF({has_values}, array({', '.join(COMPONENT_COLUMNS)}), NULL) AS components"
    )
    output_cols.insert(output_cols.index("net_assets") + 1, components_expr)
    return df.selectExpr(*output_cols)


def _merge_with_nulls(
    versioned_df: DataFrame,
    value_cols: Sequence[str],
    sparse_cols: Sequence[str],
    dense_cols: Sequence[str],
) -> DataFrame:
    """Like ``merge_versioned``, but allow nulls in ``dense_cols``, which ingestion always fills.

    A version struct is several times larger than a number, and the aggregate sorts its rows on
    both sides of the shuffle. Rows with all dense values therefore use a single version. Only
    rows with nulls get a version per value, and only inside the aggregate, after the first sort.
    """
    has_nulls = array_contains(array(*map(isnull, dense_cols)), True)
    complete_row_agg = (
        f"max(IF(_has_gaps, NULL, {_struct('loaded_at', *dense_cols)})) AS _whole"
    )
    per_column_aggs = [
        f"max(IF(_has_gaps AND {name} IS NOT NULL, struct(loaded_at, {name}), NULL)) AS _{name}"
        for name in dense_cols
    ]
    other_cols = [name for name in value_cols if name not in dense_cols]
    flagged_df = versioned_df.withColumn("_has_gaps", has_nulls)
    merged_df = merge_versioned(
        flagged_df,
        other_cols,
        sparse_cols,
        *map(expr, [complete_row_agg, *per_column_aggs]),
    )
    latest_exprs = [
        f"greatest(_{name}, struct(_whole.loaded_at, _whole.{name})).{name} AS {name}"
        for name in dense_cols
    ]
    return merged_df.selectExpr(*KEY, *other_cols, *latest_exprs)


def _struct(*expressions: str) -> str:
    return f"struct({', '.join(expressions)})"


def _select_with_key(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    return panel.selectExpr(*(name for name in KEY if name not in columns), *columns)
