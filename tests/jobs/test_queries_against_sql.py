"""Check that every query with a reference SQL statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from importlib import import_module

import pytest

from tallymill.cli import discover_job_functions
from tests.helpers import row_multiset, run_duckdb

QUERIES = discover_job_functions("queries")

# These queries are approximate or depend on the data layout, so they have dedicated tests.
QUERIES_WITHOUT_SQL = {
    "frequent_words_approx",
    "log_sample_seeded",
    "rebalance_rows",
    "site_views_from_sample",
    "site_visitors_approx",
    "stream_bare_text_totals",
    "temperature_forecast",
    "temperature_forecast_error",
    "visitor_identity_groups",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently as small jobs are latency-bound."""

    def run_query(name, data_dir):
        session = spark.newSession()
        result = QUERIES[name](session, data_dir).toArrow()
        assert not session.streams.active
        return result

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for name, data in ((case["name"], case["data"]) for case in cases):
        with suppress(pytest.skip.Exception):
            futures[name, data] = pool.submit(
                run_query, name, request.getfixturevalue(data)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "dirty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(results, request, name, data):
    statement = getattr(
        import_module("..duckdb_sql", QUERIES[name].__module__), name.upper()
    )
    expected = run_duckdb(request.getfixturevalue(data), statement)
    actual = results[name, data].result()

    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert row_multiset(actual) == row_multiset(expected)
    assert expected.num_rows > 0
