"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from contextlib import chdir

import pytest

from tests.awkward import generate_edge_case_tables
from tests.scattered import generate_random_tables
from tests.support import TINY_LIMITS, NO_AUTO_TUNING_SETTINGS, write_tables
from wayfold.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        # These two settings only reduce per-job overhead, since the tests run many tiny jobs.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # This time zone has a DST transition within the synthetic log, which must not affect any result.
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start in an empty directory so that, as on a cluster, the workers cannot import the library.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("wayfold-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scattered"), generate_random_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds to force the large-input code paths, with no broadcasts and with hot keys salted."""
    for name, limit in TINY_LIMITS.items():
        monkeypatch.setattr(name, limit)
    with session_settings(spark, NO_AUTO_TUNING_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test twice: once with the default thresholds and once on the large-input code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
