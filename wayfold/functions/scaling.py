"""Column expressions that scale values to a fixed range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column


def min_max_scale(
    value: ColumnOrName,
    in_min: ColumnOrName,
    in_max: ColumnOrName,
    out_min: float,
    out_max: float,
) -> Column:
    """Scale ``value`` linearly from ``[in_min, in_max]`` to ``[out_min, out_max]``, without clipping.

    If the input bounds are equal, every non-null value maps to the midpoint of the output range.
    """
    value, in_min, in_max = map(as_column, (value, in_min, in_max))
    scaled = out_min + (out_max - out_min) * F.try_divide(
        value - in_min, in_max - in_min
    )
    return F.when(
        value.isNotNull() & (in_min == in_max), (out_min + out_max) / 2
    ).otherwise(scaled)


def soft_scale(
    value: ColumnOrName, centre: float, spread: float, limit: float
) -> Column:
    """Scale to ``[-limit, limit]`` with tanh around ``centre``, saturating outliers. Return 0 if ``spread`` is 0."""
    return (
        limit * F.tanh((as_column(value) - centre) / spread) if spread else F.lit(0.0)
    )
