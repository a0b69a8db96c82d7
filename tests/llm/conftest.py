import pyarrow.parquet as pq
import pytest

from tallymill.sources.datasets import dataset_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from (id, text) pairs."""
    return lambda rows: table(DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="session")
def stored(larger_dir):
    """Return a function that reads a sample corpus table as a list of dicts."""
    return lambda name: pq.read_table(dataset_path(larger_dir, name)).to_pylist()
