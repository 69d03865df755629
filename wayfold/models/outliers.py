"""Density-based outlier detection for request positions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.geometry import on_globe
from wayfold.operators.skew import join_skewed
from wayfold.sources.results import read_result, write_result
from wayfold.workspace import materialize

# Density is estimated over blocks of 3 x 3 cells at two resolutions: town and region.
FINE_CELL_DEGREES = 1
COARSE_CELL_DEGREES = 4
MAP_AREA = 180 * 360
# The score assigned to positions with no nearby traffic in the training data.
MAX_SCORE = 3.0


@dataclass(frozen=True)
class PositionDensityModel:
    """The density of training positions around each grid cell, relative to a uniform distribution over the map.

    A position's score is the negative base-10 logarithm of the mean density across both resolutions.
    A score above 0 means the position is more likely to be random noise than real traffic.
    """

    cells: DataFrame

    @classmethod
    def fit(cls, points: DataFrame) -> PositionDensityModel:
        """Fit on distinct positions, so that a heavily repeated fallback position is not learned as normal."""
        positions = (
            points.filter(on_globe("latitude", "longitude"))
            .select("latitude", "longitude")
            .distinct()
        )
        exploded_df = positions.selectExpr(
            "*",
            f"explode(array({FINE_CELL_DEGREES}, {COARSE_CELL_DEGREES})) AS degrees",
        )
        cells = exploded_df.selectExpr("degrees", *_grid_cell_exprs("degrees"))
        counts = materialize(cells.groupBy(*cells.columns).count())
        total = (
            counts.filter(F.col("degrees") == COARSE_CELL_DEGREES)
            .agg(F.sum("count"))
            .first()[0]
            or 1
        )
        for axis in ("cell_row", "cell_col"):
            counts = counts.withColumn(
                axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
            )
        # Leave-one-out: subtract one from each block so a position doesn't count towards its own density.
        density = F.expr(
            f"(sum(count) - 1) / {total} * {MAP_AREA} / pow(3 * degrees, 2) AS density"
        )
        return cls(counts.groupBy("degrees", "cell_row", "cell_col").agg(density))

    @classmethod
    def load(
        cls, spark: SparkSession, output_dir: str, name: str = "position_model"
    ) -> PositionDensityModel:
        """Load the latest saved model."""
        return cls(read_result(spark, output_dir, name))

    def save(self, output_dir: str, name: str = "position_model") -> None:
        """Save the model as a table."""
        write_result(self.cells, output_dir, name)

    def transform(self, points: DataFrame) -> DataFrame:
        """Add ``outlier_score``, ``is_outlier`` and a ``verdict``: normal, unusual, impossible or unreadable."""
        scored_df = points
        for degrees in (FINE_CELL_DEGREES, COARSE_CELL_DEGREES):
            grid = self.cells.filter(F.col("degrees") == degrees)
            grid = grid.selectExpr("cell_row", "cell_col", f"density AS _at_{degrees}")
            scored_df = join_skewed(
                scored_df.selectExpr("*", *_grid_cell_exprs(degrees)),
                grid,
                ["cell_row", "cell_col"],
                "left",
            )
            scored_df = scored_df.drop("cell_row", "cell_col")
        is_valid = on_globe("latitude", "longitude")
        density = F.expr(
            f"(coalesce(_at_{FINE_CELL_DEGREES}, 0) + coalesce(_at_{COARSE_CELL_DEGREES}, 0)) / 2"
        )
        score = F.least(-F.log10(F.when(is_valid, density)), F.lit(MAX_SCORE))
        verdict = (
            F.when(F.expr("latitude IS NULL OR longitude IS NULL"), "unreadable")
            .when(~is_valid, "impossible")
            .when(score > 0, "unusual")
            .otherwise("normal")
        )
        new_columns = {
            "outlier_score": score,
            "is_outlier": score > 0,
            "verdict": verdict,
        }
        return scored_df.withColumns(new_columns).select(*points.columns, *new_columns)


def _grid_cell_exprs(degrees: int | str) -> list[str]:
    return [
        f"floor(latitude / {degrees}) AS cell_row",
        f"floor(longitude / {degrees}) AS cell_col",
    ]
