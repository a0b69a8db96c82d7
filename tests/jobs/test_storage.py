from collections import Counter

import pytest

from tallymill.jobs.storage import queries
from tests.helpers import row_multiset, collect_rows, run_duckdb


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_rebalance_preserves_rows_and_distributes_them_evenly(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(queries.rebalance_rows(spark, data_dir))
    shard_sizes = Counter(shard for *_, shard in rows)
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        run_duckdb(data_dir, "FROM text_lines")
    )
    assert shard_sizes.keys() == {0, 1, 2}
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 1


def test_sql_over_views_accepts_custom_statements(spark, odd_dir):
    result_df = queries.sql_over_views(spark, odd_dir, ["SELECT max(age) FROM people"])
    assert collect_rows(result_df) == [(2**63 - 1,)]
