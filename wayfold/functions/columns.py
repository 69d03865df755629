"""Utilities for working with columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions should be evaluated only once per row.

    With a plain ``withColumns``, predicate pushdown copies the expression into every downstream
    filter on that column. Emitting the columns from a generator prevents this.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return (
        df.withColumn("_packed", struct_col)
        .drop(*columns)
        .selectExpr("*", "inline(array(_packed))")
        .drop("_packed")
    )
