import os

import pytest
from pyspark.sql import SparkSession

from plumbline.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from tests.support.data_folder import DataFolder
from tests.support.odd_tables import make_edge_case_tables

RAW_TABLES = (
    "token_rows",
    "dense_rows",
    "point_rows",
    "device_profiles",
    "article_lines",
)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="a folder under TEST_DATA_DIR to run the queries on, or 'built' for the odd tables",
    )


def pytest_generate_tests(metafunc):
    datasets = metafunc.config.getoption("data", None) or ["built", "sf0.001"]
    for fixture, fixture_datasets in {
        "data": datasets,
        "one_folder": datasets[:1],
    }.items():
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(fixture, fixture_datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC and with DST to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Create a small dataset with edge-case rows and skewed keys."""
    return DataFolder.create(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create a dataset with saved models and topics, but empty raw tables."""
    tables = make_edge_case_tables() | {name: [] for name in RAW_TABLES}
    return DataFolder.create(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def given():
    """Return a function that looks up a dataset under `TEST_DATA_DIR` by name."""
    cache = {}
    root = os.environ["TEST_DATA_DIR"]
    return lambda name: cache.setdefault(name, DataFolder(f"{root}/{name}"))


@pytest.fixture
def data(request, odd, given):
    """Parametrize a test over every selected dataset."""
    return odd if request.param == "built" else given(request.param)


@pytest.fixture
def one_folder(request, odd, given):
    """Return only the first selected dataset, for slow tests."""
    return odd if request.param == "built" else given(request.param)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(settings):
    """Force the code paths for tables too large to broadcast or to process in a single task."""
    settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            TASK_ROWS_SETTING: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
