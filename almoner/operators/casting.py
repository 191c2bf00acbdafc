"""Cast an array of raw strings to typed columns, nulling all of a row's values if any cast fails."""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, transform

from almoner.functions.literals import nested_lit, quoted
from almoner.operators.projection import with_columns_no_pushdown

type Parser = Callable[[Column], Column]


def cast_cells(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Replace the ``cells`` array with one typed column per parser, in the same order.

    ``unfit_column`` names a column whose non-null input failed to parse. All parsed values in
    such a row are null. Cells that share a parser are converted as one array, which keeps the
    generated code small regardless of the number of columns.
    """
    names = list(parsers)
    positions_by_parser = defaultdict(list)
    for position, parser in enumerate(parsers.values()):
        positions_by_parser[parser].append(position)

    raw_arrays, parsed_arrays, failure_exprs, value_exprs = {}, {}, [], {}
    for group, (parser, positions) in enumerate(positions_by_parser.items()):
        raw_col, parsed_col = f"_texts_{group}", f"_parsed_{group}"
        raw_arrays[raw_col] = expr(
            f"array({', '.join(f'cells[{p}]' for p in positions)})"
        )
        parsed_arrays[parsed_col] = _parse_each(raw_col, parser)
        failure_exprs.append(
            f"zip_with({raw_col}, {parsed_col}, (t, v) -> t IS NOT NULL AND v IS NULL)"
        )
        value_exprs |= {
            names[p]: f"{parsed_col}[{index}]" for index, p in enumerate(positions)
        }

    first_failure_index = expr(
        f"int(array_position(concat({', '.join(failure_exprs)}), true)) - 1"
    )
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, **raw_arrays), **parsed_arrays
    )
    failed_column = get(
        nested_lit(list(value_exprs), "array<string>"), first_failure_index
    )
    return with_columns_no_pushdown(parsed_df, unfit_column=failed_column).selectExpr(
        *(quoted(name) for name in df.columns if name != "cells"),
        "unfit_column",
        *(
            f"IF(unfit_column IS NULL, {value_exprs[name]}, NULL) AS {quoted(name)}"
            for name in names
        ),
    )


def _parse_each(array_col: str, parser: Parser) -> Column:
    return transform(array_col, lambda text: parser(text))
