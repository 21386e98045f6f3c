import os
from pathlib import Path

import pytest

from tests.support import made_up
from tests.support.tables import write_tables
from tidyroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    # An unusual time zone exposes time-zone-dependent results. C1-only JIT compilation suits short jobs.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of medium-sized sample tables (scale factor 0.01)."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic tables with many nulls, duplicates, skewed keys and edge-case strings."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
