"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from hitcurve.features.modelling_table import prepare
from hitcurve.learning.examples import FoldedTable
from hitcurve.session import build_session, session_settings
from hitcurve.sources.tables import chart_entries
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a time zone far from UTC, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test inputs still cross partition boundaries."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_coalesce_conf):
        yield


@pytest.fixture(scope="session")
def generated():
    """Return the root directory of the generated datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(generated):
    """Return a generated data directory with about 2,500 chart rows."""
    return str(generated / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(generated):
    """Return a generated data directory with about 25,000 chart rows, enough to evaluate a model."""
    return str(generated / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with empty tables."""
    return samples.write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(samples.SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def folded(spark, medium_dir):
    """Build the modelling table for the medium dataset, split into folds."""
    return FoldedTable.of(prepare(chart_entries(spark, medium_dir)).rows)
