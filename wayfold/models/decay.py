"""Power-law model of how request density decays with distance from a POI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.geometry import DENSITY_PI, binary_exponent


def fit_distance_decay(labelled_df: DataFrame, min_rings: int = 3) -> DataFrame:
    """Fit a least-squares regression of log density on log distance per POI, over rings that double in width.

    A slope of -2 means that every ring contains as many requests as the one inside it.
    """
    ring_counts = (
        labelled_df.filter("distance > 0")
        .groupBy("poi_id", binary_exponent("distance").alias("ring"))
        .count()
    )
    area_expr = f"{DENSITY_PI:e} * 3 * pow(4, ring)"
    log_points = ring_counts.selectExpr(
        "poi_id", "log10(pow(2, ring)) AS x", f"log10(count / ({area_expr})) AS y"
    )
    fits = log_points.groupBy("poi_id").agg(
        F.count("*").alias("ring_count"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.expr("if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"),
    )
    return fits.filter(F.col("ring_count") >= min_rings)
