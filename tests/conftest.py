"""Shared Spark session and dataset fixtures."""

import pytest

from fieldmark.session import create_session_builder
from fieldmark.sinks.outputs import Outputs
from tests.awkward import generate_edge_case_tables
from tests.support import build_arrow_table, get_dataset_path, write_tables

# Simulate query planning for large inputs: no automatic broadcast joins and no coalescing of shuffle partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    overridden_keys = set()

    def apply_settings(settings):
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def like_a_cluster(spark, configure):
    """Return the Spark session with large-input planner settings and a non-UTC time zone."""
    configure(LARGE_DATA_SETTINGS)
    return spark


@pytest.fixture(scope="session")
def sample_dir():
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        released_models=generate_edge_case_tables()["released_models"],
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Parametrize a test over all datasets; the edge-case dataset runs with cluster-like settings."""
    if request.param == "awkward":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes the given tables as a new dataset and returns its directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a function that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(
        build_arrow_table(schema, rows), schema
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))
