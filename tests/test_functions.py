"""Tests for parsing, geometry and scaling expressions. The malformed input strings are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import UNPARSABLE_COORDINATES
from wayfold.functions.geometry import (
    binary_exponent,
    circle_density,
    great_circle_km,
    planar_distance,
)
from wayfold.functions.parsing import (
    device_time,
    poi_coordinate,
    request_coordinate,
    whole_number,
)
from wayfold.functions.scaling import min_max_scale


def evaluate(spark, function, cases):
    columns = [
        function(*map(F.lit, case if isinstance(case, tuple) else (case,)))
        for case in cases
    ]
    return list(spark.range(1).select(*columns).first())


def test_request_coordinates_have_single_precision(spark):
    cases = {
        "-100.123456": -100.12345886230469,
        " +1.50 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "4.5E+01": 45.0,
        "999.0": 999.0,
        "1e-60": 0.0,
        # Just above the midpoint of two floats; casting to double first would give 1.0.
        "1.00000005960464477539062500001": 1.0000001192092896,
    }
    assert evaluate(spark, request_coordinate, cases) == list(cases.values())


def test_unparsable_coordinates_are_null(spark):
    assert set(
        evaluate(
            spark,
            request_coordinate,
            [*UNPARSABLE_COORDINATES, ".", "1e", "--1", "1 2", "١"],
        )
    ) == {None}


def test_poi_coordinates_have_double_precision(spark):
    assert evaluate(spark, poi_coordinate, ["-100.123456", "1e39", "1e400"]) == [
        -100.123456,
        1e39,
        None,
    ]


def test_whole_number_accepts_only_64_bit_integers(spark):
    cases = {
        " 7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "r7": None,
        "": None,
    }
    assert evaluate(spark, whole_number, cases) == list(cases.values())


def test_device_time_parsing_is_strict_and_timezone_naive(spark):
    assert evaluate(spark, device_time, [" 2024-03-10 02:30:00.250 "]) == [
        datetime(2024, 3, 10, 2, 30, 0, 250000)
    ]
    invalid = [
        "2024-02-30 00:00:00.000",
        "2024-03-10 24:00:00.000",
        "2024-03-10 02:30:60.000",
        "2024-03-10 02:30",
        "",
    ]
    assert set(evaluate(spark, device_time, invalid)) == {None}


def test_only_great_circle_distance_wraps_at_antimeridian(spark):
    cases = [(0.0, 179.0, 0.0, -179.0)]
    assert evaluate(spark, planar_distance, cases) == [358.0]
    assert evaluate(spark, great_circle_km, cases) == pytest.approx(
        [6371 * math.radians(2)]
    )


def test_great_circle_distance_for_identical_and_antipodal_points(spark):
    identical, antipodal = evaluate(
        spark, great_circle_km, [(45.1, 7.3, 45.1, 7.3), (45.1, 7.3, -45.1, -172.7)]
    )
    assert (identical, antipodal) == (0.0, pytest.approx(6371 * math.pi))


def test_circle_density_is_null_for_zero_radius(spark):
    assert evaluate(spark, circle_density, [(2, 10.0), (2, 0.0)]) == [2 / 314, None]


def test_binary_exponent_near_powers_of_two(spark):
    powers = (2.0**-29, 1.0, 8.0, 2.0**51)
    values = [
        value
        for power in powers
        for value in (math.nextafter(power, 0), power, power * 1.9)
    ]
    assert evaluate(spark, binary_exponent, values) == [
        math.frexp(value)[1] - 1 for value in values
    ]


def test_min_max_scale_does_not_clip_or_divide_by_zero(spark):
    cases = {(1.0, 1.0, 3.0): -10, (5.0, 1.0, 3.0): 30, (5.0, 2.0, 2.0): 0}
    cases |= {(None, 2.0, 2.0): None, (5.0, None, None): None}
    assert evaluate(spark, lambda *args: min_max_scale(*args, -10, 10), cases) == list(
        cases.values()
    )
