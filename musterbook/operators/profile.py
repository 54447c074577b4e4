"""Compute column display widths from the lengths of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StructField

from musterbook.functions.sql import listed, literal, quoted

# Spreadsheet column width: (maximum text length + padding) * font scaling factor.
WIDTH_PADDING = 2
WIDTH_FACTOR = 1.2


def max_value_length(field: StructField) -> str:
    """Build a SQL aggregate for the maximum length of ``field`` in code points, ignoring zeros."""
    value_expr = quoted(field.name)
    if isinstance(field.dataType, NumericType):
        value_expr = f"IF({value_expr} != 0, {value_expr}, NULL)"
    return f"max(length(string({value_expr})))"


def display_width(length_expr: str) -> str:
    """Build a SQL expression for a column's display width from its maximum text length."""
    return f"({length_expr} + {WIDTH_PADDING}) * {WIDTH_FACTOR}D"


def compute_column_widths(df: DataFrame, group_col: str) -> DataFrame:
    """Return ``column_name``, ``max_length`` and ``width`` per group and non-grouping column.

    The column header counts towards the maximum length.
    """
    length_entries = listed(
        f"{literal(field.name)}, greatest({max_value_length(field)}, {len(field.name)})"
        for field in df.schema.fields
        if field.name != group_col
    )
    return (
        df.groupBy(group_col)
        .agg(expr(f"map({length_entries}) AS lengths"))
        .selectExpr(group_col, "explode(lengths) AS (column_name, max_length)")
        .selectExpr("*", f"{display_width('max_length')} AS width")
    )
