"""Hypotheses on why POIs differ in popularity, each tested as a correlation across POIs.

Popularity is the request count. Each explanatory variable is either a property of the POI's location or a mean
over its requests whose expected value is independent of the request count, so no hypothesis holds by construction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.operators.labelling import label_with_runner_up, filter_located_pois
from wayfold.operators.ranking import top_n_per_group
from wayfold.workspace import materialize

SIGNIFICANCE_LEVEL = 0.05
MIN_POIS = 5

ASSUMPTIONS = (
    "Every cleaned request belongs to its nearest POI, and POIs on one spot count as one. Every POI takes part "
    "for which the measures are defined. POIs count as independent observations, and a correlation shows no cause."
)
FINDING_SCHEMA = (
    "hypothesis string, claim string, assumptions string, testing_steps string, "
    "poi_count bigint, correlation double, p_value double, verdict string, conclusion string"
)
FINDING_TEMPLATE = (
    "Hypothesis: %s\nAssumptions: %s\nTesting steps: %s\nConclusion: %s\n"
)


@dataclass(frozen=True)
class Hypothesis:
    """A claim that ``effect`` increases (``sign`` 1) or decreases (-1) with ``cause``; both are feature columns.

    ``weight`` is a SQL expression for each POI's weight. Means over more requests are less noisy and get more weight.
    """

    name: str
    claim: str
    cause: str
    effect: str
    sign: int
    assumption: str
    weight: str = "1"


HYPOTHESES = (
    Hypothesis(
        "reach_adds_traffic",
        "Busy POIs draw their requests from farther away.",
        "mean_log_distance",
        "log_requests",
        1,
        "The mean logarithm of the distances measures reach; unlike the radius, it doesn't grow with their number.",
        "request_count",
    ),
    Hypothesis(
        "unknown_devices_add_traffic",
        "Busy POIs get a larger share of their requests from senders that give no device.",
        "unknown_share",
        "log_requests",
        1,
        "Automated senders are the likeliest to give no device.",
        "request_count",
    ),
    Hypothesis(
        "neighbours_compete",
        "POIs that lie farther from the next POI draw more requests.",
        "log_isolation",
        "log_requests",
        1,
        "A POI without requests counts too, as the least popular.",
    ),
    Hypothesis(
        "regulars_add_traffic",
        "Busy POIs owe their traffic to a few devices that keep coming back.",
        "same_device_chance",
        "log_requests",
        1,
        "The chance that two requests come from one device measures loyalty, whatever a POI's size.",
        "request_count",
    ),
    Hypothesis(
        "leisure_adds_traffic",
        "Busy POIs get a larger share of their requests at weekends.",
        "weekend_share",
        "log_requests",
        1,
        "The day on which a request was logged is the day on which it was made.",
        "request_count",
    ),
)


def compute_poi_features(labelled_df: DataFrame, pois: DataFrame) -> DataFrame:
    """Compute the features used by the hypotheses for each distinct POI location. Undefined features are null."""
    device_stats = (
        labelled_df.filter("poi_id IS NOT NULL")
        .groupBy("poi_id", "device_id")
        .agg(
            F.count("*").alias("requests"),
            F.count("device_id").cast("double").alias("known"),
            F.sum(F.log10("distance")).alias("log_distances"),
            F.expr("count_if(distance > 0) AS away"),
            F.expr("count_if(weekday(logged_at) >= 5) AS at_weekends"),
        )
    )
    traffic_stats = device_stats.groupBy("poi_id").agg(
        F.sum("requests").alias("request_count"),
        F.expr("try_divide(sum(log_distances), sum(away)) AS mean_log_distance"),
        F.expr("1 - sum(known) / sum(requests) AS unknown_share"),
        F.expr(
            "try_divide(sum(known * (known - 1)), sum(known) * (sum(known) - 1)) AS same_device_chance"
        ),
        F.expr("sum(at_weekends) / sum(requests) AS weekend_share"),
    )
    deduped_pois = top_n_per_group(
        filter_located_pois(pois), ["poi_lat", "poi_lon"], ["poi_order", "poi_id"]
    )
    neighbours = label_with_runner_up(
        deduped_pois.selectExpr("poi_lat AS latitude", "poi_lon AS longitude"),
        deduped_pois,
    )
    isolation = neighbours.selectExpr("poi_id", "log10(next_distance) AS log_isolation")
    features = isolation.join(traffic_stats, "poi_id", "left").fillna(
        {"request_count": 0}
    )
    return features.withColumn("log_requests", F.log10(F.col("request_count") + 1))


def evaluate_hypotheses(
    features: DataFrame, hypotheses: Sequence[Hypothesis] = HYPOTHESES
) -> DataFrame:
    """Return one row per hypothesis with its assumptions, testing steps, statistics and conclusion."""
    features = materialize(features)
    means = features.select(*map(_weighted_means, hypotheses)).first()
    stats_row = features.select(
        *map(_correlation_statistics, hypotheses, means)
    ).first()
    findings = [
        _build_finding(hypothesis, *stats, len(hypotheses))
        for hypothesis, stats in zip(hypotheses, stats_row)
    ]
    return features.sparkSession.createDataFrame(findings, FINDING_SCHEMA)


def format_report(findings: DataFrame) -> DataFrame:
    """Format the findings as a single plain-text report with one paragraph per finding."""
    paragraph = F.format_string(
        FINDING_TEMPLATE, "claim", "assumptions", "testing_steps", "conclusion"
    )
    return findings.select(
        F.array_join(F.sort_array(F.collect_list(paragraph)), "\n").alias("value")
    )


def _poi_weight(hypothesis: Hypothesis) -> Column:
    """Return a POI's weight, or null if either feature is null."""
    return F.expr(
        f"if({hypothesis.effect} + {hypothesis.cause} IS NULL, NULL, {hypothesis.weight})"
    )


def _weighted_means(hypothesis: Hypothesis) -> Column:
    weight = _poi_weight(hypothesis)
    return F.array(
        *[
            F.sum(weight * F.col(name)) / F.sum(weight)
            for name in (hypothesis.effect, hypothesis.cause)
        ]
    )


def _correlation_statistics(
    hypothesis: Hypothesis, means: Sequence[float | None]
) -> Column:
    """Return the POI count, the weighted correlation and its z-score from DiCiccio and Romano's studentized test."""
    columns = (hypothesis.effect, hypothesis.cause)
    weight = _poi_weight(hypothesis)
    effect, cause = (F.col(name) - mean for name, mean in zip(columns, means))
    product = weight * effect * cause
    has_variance = F.regr_sxx(*columns) * F.regr_syy(*columns) > 0
    correlation = F.try_divide(
        F.sum(product), F.sqrt(F.sum(weight * effect**2) * F.sum(weight * cause**2))
    )
    z_score = F.try_divide(F.sum(product), F.sqrt(F.sum(product**2)))
    return F.struct(F.regr_count(*columns), F.when(has_variance, correlation), z_score)


def _build_finding(
    hypothesis: Hypothesis,
    poi_count: int,
    correlation: float | None,
    z_score: float | None,
    num_tests: int,
) -> tuple:
    steps = (
        f"Correlate {hypothesis.effect} with {hypothesis.cause} across POIs, each weighing {hypothesis.weight}. "
        f"Test the studentized covariance on both sides, multiply the p-value by the {num_tests} tests made, "
        f"and compare it with {SIGNIFICANCE_LEVEL}."
    )
    p_value = None
    verdict = "untestable"
    conclusion = f"Untestable: {poi_count} POIs are too few or too alike."
    if poi_count >= MIN_POIS and correlation is not None:
        p_value = min(1.0, num_tests * math.erfc(abs(z_score or 0) / math.sqrt(2)))
        verdict = "supported" if correlation * hypothesis.sign > 0 else "contradicted"
        verdict = verdict if p_value < SIGNIFICANCE_LEVEL else "inconclusive"
        conclusion = (
            f"{verdict.capitalize()}: across {poi_count} POIs the correlation is {correlation:+.2f} (p = {p_value:.2g}), "
            f"so {hypothesis.cause} accounts for {correlation**2:.0%} of the variance of {hypothesis.effect}."
        )
    assumptions = f"{ASSUMPTIONS} {hypothesis.assumption}"
    return (
        hypothesis.name,
        hypothesis.claim,
        assumptions,
        steps,
        poi_count,
        correlation,
        p_value,
        verdict,
        conclusion,
    )
