"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter
from statistics import median

from tests.support import assert_rows, fetch_sql_rows
from wayfold.operators.estimates import estimate_distance_quantiles, sample_per_poi
from wayfold.plans import estimates, estimates_sql, inputs_sql
from wayfold.plans.inputs import load_labelled_requests


def assert_quantiles(estimate, sorted_distances):
    count = len(sorted_distances)
    assert estimate.request_count == count
    for quantile, value in (
        (0.5, estimate.p50),
        (0.9, estimate.p90),
        (0.99, estimate.p99),
    ):
        rank_bounds = math.floor((quantile - 0.002) * count), math.ceil(
            (quantile + 0.002) * count + 1
        )
        low, high = (
            sorted_distances[min(max(rank, 1), count) - 1] for rank in rank_bounds
        )
        assert low <= value <= high


def test_distance_quantiles_are_within_error_bounds(spark, larger_sample_dir):
    distances_by_poi = dict(
        fetch_sql_rows(larger_sample_dir, estimates_sql.SORTED_DISTANCES)
    )
    actual = estimates.approx_distance_quantiles(spark, larger_sample_dir).collect()
    assert len(actual) == len(distances_by_poi)
    for estimate in actual:
        assert_quantiles(estimate, distances_by_poi[estimate.poi_id])


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    count = 300_007
    permuted_distance_expr = f"double(id * 7919 % {count}) AS distance"
    labelled_df = spark.range(count, numPartitions=7).selectExpr(
        "'P' AS poi_id", permuted_distance_expr
    )
    assert_quantiles(estimate_distance_quantiles(labelled_df).first(), range(count))


def test_approx_reach_is_within_error_bounds(spark, larger_sample_dir):
    approx_rows = sorted(estimates.approx_poi_reach(spark, larger_sample_dir).collect())
    exact_rows = sorted(fetch_sql_rows(larger_sample_dir, estimates_sql.EXACT_REACH))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        for approx_count, exact_count in zip(approx_row[3:], exact_row[3:]):
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_hot_locations_match_exact_counts(spark, larger_sample_dir):
    counts = fetch_sql_rows(larger_sample_dir, estimates_sql.LOCATION_COUNTS)
    total = sum(count for *_, count in counts)
    expected = [row for row in counts if row[2] >= 0.0015 * total]
    assert_rows(estimates.approx_hot_locations(spark, larger_sample_dir), expected)


def test_sample_is_correctly_sized_unbiased_and_deterministic(spark, larger_sample_dir):
    rows = fetch_sql_rows(
        larger_sample_dir,
        f"SELECT poi_id, request_id, distance FROM ({inputs_sql.LABELLED_REQUESTS})",
    )
    counts_by_poi = Counter(row[0] for row in rows)
    sample = estimates.sample_requests_per_poi(spark, larger_sample_dir).collect()

    assert len({row[:3] for row in sample} & set(rows)) == len(sample)
    assert Counter(row.poi_id for row in sample) == {
        poi: min(count, 100) for poi, count in counts_by_poi.items()
    }
    assert all(row.weight == max(counts_by_poi[row.poi_id] / 100, 1) for row in sample)
    downsampled = [row for row in sample if row.weight > 1]
    for column in (1, 2):
        medians = {
            poi: median(row[column] for row in rows if row[0] == poi)
            for poi in counts_by_poi
        }
        fraction_below_median = sum(
            row[column] < medians[row.poi_id] for row in downsampled
        ) / len(downsampled)
        assert abs(fraction_below_median - 0.5) <= 2.5 / math.sqrt(len(downsampled))
    assert_rows(
        sample_per_poi(load_labelled_requests(spark, larger_sample_dir).repartition(5)),
        sample,
    )
