"""Shared fixtures for the Spark session and source folders."""

import pytest

from playtally.session import build_session
from tests.small_catalog import TABLES
from tests.support import NO_BROADCAST, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a time zone far from UTC to expose time zone dependencies."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # For tables this small, unused success markers, checksums and plan descriptions are much of the write cost.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session("local[*]", options)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins so the test exercises the join strategies used for large tables."""
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def small_source(tmp_path_factory):
    """Create a source folder containing the ``small_catalog`` tables."""
    return write_source(tmp_path_factory.mktemp("small"), **TABLES)
