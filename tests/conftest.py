import os
from contextlib import ExitStack

import pytest

from tallymill.plans.skew import MIN_ROWS_SETTING
from tallymill.session import build_session, changed_setting
from tallymill.sources.datasets import from_rows
from tests.odd_data import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests are short, so favor JVM startup time over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with build_session("tallymill tests", "local[*]", settings=settings) as session:
        yield session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def dirty_dir():
    """Return the path to a copy of the sample tables with nulls and duplicate rows and keys."""
    if not os.path.isdir(path := data_folder("odd")):
        pytest.skip(f"{path} is not there")
    return path


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(tmp_path):
    """Return a factory for string paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: from_rows(spark, rows, schema)


@pytest.fixture
def lines(table):
    """Return a factory that builds a DataFrame of text lines with sequential IDs."""
    return lambda *texts: table("line_id bigint, line string", enumerate(texts))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session config value until the test ends."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_setting(spark, name, value)
        )


@pytest.fixture
def as_if_large(configure):
    """Force large-table code paths: split skewed keys and disable automatic broadcast joins."""
    configure(MIN_ROWS_SETTING, "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
