"""Tests for the request cleaning policies, using a log small enough to verify by hand."""

import pytest

from tests.support import assert_rows
from wayfold.operators import cleaning
from wayfold.sources.tables import read_table

SCHEMA = "request_id bigint, ts string, lat string, lon string"


@pytest.fixture(scope="module")
def log(spark):
    time_location_pairs = [
        (1, 1),
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 3),
        (4, 4),
        (5, 5),
        (3, 6),
    ]
    rows = [
        (request_id, f"t{time}", str(location), str(location))
        for request_id, (time, location) in enumerate(time_location_pairs, 1)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def ids(requests_df):
    return sorted(row.request_id for row in requests_df.collect())


def test_each_policy_keeps_expected_rows(log):
    assert ids(cleaning.keep_first(log, cleaning.LOCATION_KEYS)) == [1, 3, 5, 6, 7, 8]
    assert ids(cleaning.keep_first(log, cleaning.TIME_KEYS)) == [1, 3, 4, 5, 7]
    assert ids(cleaning.keep_first(log, cleaning.TIME_LOCATION_KEYS)) == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert ids(cleaning.flag_suspicious(log).filter("NOT suspicious")) == [
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_deduplicates_by_location_before_time(log):
    assert ids(cleaning.clean_requests(log)) == [1, 3, 5, 7, 8]


def test_dedup_keys_use_raw_strings_and_distinguish_null_from_empty(spark):
    raw_latitudes = ["1.5", "1.50", " 1.5", None, None, "", "1.5"]
    requests_df = spark.createDataFrame(
        [(request_id, "t", lat, "0") for request_id, lat in enumerate(raw_latitudes)],
        SCHEMA,
    )
    assert ids(cleaning.keep_first(requests_df, cleaning.LOCATION_KEYS)) == [
        0,
        1,
        2,
        3,
        5,
    ]


def test_cleaning_is_idempotent_and_ignores_row_order(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "requests")
    cleaned_df = cleaning.clean_requests(requests_df)
    assert_rows(cleaning.clean_requests(cleaned_df), cleaned_df.collect())
    assert_rows(
        cleaning.clean_requests(requests_df.repartition(5)), cleaned_df.collect()
    )


def test_audit_reports_drop_reason_and_retained_request(log):
    dropped_df = cleaning.audit_cleaning(log).filter("outcome != 'kept'")
    assert_rows(
        dropped_df,
        [
            (2, "same_location", 1, True),
            (4, "same_location", 3, False),
            (6, "same_time", 5, False),
        ],
    )


def test_preview_returns_distinct_ids_despite_many_duplicates(spark):
    requests_df = spark.range(1000).selectExpr("if(id < 990, id % 2, id) AS request_id")
    assert ids(cleaning.get_lowest_id_requests(requests_df, 4)) == [0, 1, 990, 991]
