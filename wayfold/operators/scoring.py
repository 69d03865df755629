"""Popularity scores, derived from the ``density`` column of POI profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.scaling import min_max_scale, soft_scale
from wayfold.operators.ranking import exact_quantiles, with_running_total
from wayfold.operators.skew import join_skewed
from wayfold.sources.results import read_result, write_result
from wayfold.workspace import materialize

# Scores range over [-limit, limit], and reports round them to REPORT_DECIMALS places.
POPULARITY_LIMIT = 10.0
LOG_DENSITY_LIMIT = 1.0
REPORT_DECIMALS = 3


@dataclass(frozen=True)
class DensityScale:
    """Min-max scaler for profile densities. Both bounds are None if the fitted profiles had no densities."""

    least: float | None
    greatest: float | None

    @classmethod
    def fit(cls, profiles_df: DataFrame) -> DensityScale:
        """Fit the scale to the minimum and maximum density of the profiles."""
        return cls(*profiles_df.selectExpr("min(density)", "max(density)").first())

    @classmethod
    def load(
        cls, spark: SparkSession, output_dir: str, name: str = "density_scale"
    ) -> DensityScale:
        """Load the most recently saved scale."""
        return cls(**read_result(spark, output_dir, name).first().asDict())

    def save(
        self, spark: SparkSession, output_dir: str, name: str = "density_scale"
    ) -> None:
        """Save the scale as a single-row table."""
        bounds_df = spark.range(1, numPartitions=1).select(*self._bounds())
        write_result(bounds_df.toDF("least", "greatest"), output_dir, name)

    def transform(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``density_scaled``, ``log_density`` and ``log_density_scaled``. Values are not clipped."""
        return _with_scores(profiles_df, *self._bounds())

    def _bounds(self) -> list[Column]:
        return [F.lit(bound).cast("double") for bound in (self.least, self.greatest)]


def filter_scorable_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return the profiles with a non-null density: those with requests and a positive radius."""
    return profiles_df.filter("density IS NOT NULL")


def score_profiles(profiles_df: DataFrame) -> DataFrame:
    """Fit a density scale to the scorable profiles and apply it to them."""
    scorable_df = materialize(filter_scorable_profiles(profiles_df))
    return DensityScale.fit(scorable_df).transform(scorable_df)


def score_profiles_by_group(
    profiles_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Score the scorable profiles, using a separate density scale for each ``group_cols`` group."""
    scorable_df = materialize(filter_scorable_profiles(profiles_df))
    bounds_df = scorable_df.groupBy(*group_cols).agg(
        F.min("density").alias("_least"), F.max("density").alias("_greatest")
    )
    scored_df = _with_scores(
        join_skewed(scorable_df, bounds_df, group_cols),
        F.col("_least"),
        F.col("_greatest"),
    )
    return scored_df.drop("_least", "_greatest")


def round_for_display(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column to ``decimals`` places, with ties rounded away from zero."""
    return df.withColumns(
        {
            name: F.round(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def score_robust_popularity(profiles_df: DataFrame) -> DataFrame:
    """Compute a popularity score that is most sensitive near the median log density and saturates for outliers."""
    log_density_df = materialize(
        filter_scorable_profiles(profiles_df).select(
            "poi_id", F.log10("density").alias("log_density")
        )
    )
    q1, median, q3 = exact_quantiles(
        log_density_df, "log_density", (0.25, 0.5, 0.75)
    ) or (0.0, 0.0, 0.0)
    spread = q3 - q1 or log_density_df.agg(F.stddev_samp("log_density")).first()[0]
    return log_density_df.withColumn(
        "popularity", soft_scale("log_density", median, spread, POPULARITY_LIMIT)
    )


def score_rank_popularity(profiles_df: DataFrame) -> DataFrame:
    """Scale popularity linearly with ``density_rank``. Tied densities get their average rank."""
    scorable_df = materialize(filter_scorable_profiles(profiles_df))
    density_counts_df = scorable_df.groupBy("density").agg(F.count("*").alias("_tied"))
    cumulative_df = with_running_total(
        density_counts_df, "_last", ["density"], weight="_tied"
    )
    ranked_df = join_skewed(scorable_df, cumulative_df, ["density"], counted_in="_tied")
    ranked_df = ranked_df.selectExpr(
        *scorable_df.columns, "_last - (_tied - 1) / 2 AS density_rank"
    )
    popularity = min_max_scale(
        "density_rank",
        F.lit(1),
        F.lit(scorable_df.count()),
        -POPULARITY_LIMIT,
        POPULARITY_LIMIT,
    )
    return ranked_df.withColumn("popularity", popularity)


def diagnose_densities(profiles_df: DataFrame) -> DataFrame:
    """Report whether each POI is scorable and how many orders of magnitude its density is above the minimum."""
    densities_df = materialize(profiles_df.select("poi_id", "request_count", "density"))
    scorable_count, min_density = densities_df.selectExpr(
        "count(density)", "min(density)"
    ).first()
    status_sql = "CASE WHEN density IS NOT NULL THEN 'usable' WHEN request_count IS NULL THEN 'idle' ELSE 'zero_radius' END"
    return densities_df.select(
        "poi_id",
        F.expr(status_sql).alias("status"),
        F.lit(scorable_count).cast("bigint").alias("usable_pois"),
        F.log10(F.try_divide("density", F.lit(min_density).cast("double"))).alias(
            "orders_above_sparsest"
        ),
    )


def _with_scores(
    profiles_df: DataFrame, min_density: Column, max_density: Column
) -> DataFrame:
    log_values = [F.log10(value) for value in ("density", min_density, max_density)]
    return profiles_df.withColumns(
        {
            "density_scaled": min_max_scale(
                "density", min_density, max_density, -POPULARITY_LIMIT, POPULARITY_LIMIT
            ),
            "log_density": log_values[0],
            "log_density_scaled": min_max_scale(
                *log_values, -LOG_DENSITY_LIMIT, LOG_DENSITY_LIMIT
            ),
        }
    )
