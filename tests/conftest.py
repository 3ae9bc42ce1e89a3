import os

import pytest
from pyspark.sql import SparkSession

from fechadia.sources.tables import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to one year of generated data with a few thousand sales."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset 10x the sample size, enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )
