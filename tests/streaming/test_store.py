from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymill.streaming.store import BatchStore, TableSpec, merge_by_sum, merge_by_max
from tests.helpers import row_multiset, physical_plan

COUNTS_SCHEMA = "key bigint, n bigint"
TABLES = {
    "sums": TableSpec(
        COUNTS_SCHEMA, merge_by_sum("n"), period="key", periods_per_folder=10
    ),
    "highs": TableSpec(COUNTS_SCHEMA, merge_by_max(["key"], ["n"])),
    "log": TableSpec(COUNTS_SCHEMA),
    "last": TableSpec(COUNTS_SCHEMA, snapshot=True),
}


@pytest.fixture
def open_store(spark, folder):
    def open_store(*table_names, **options):
        return BatchStore(
            spark,
            folder("store"),
            {name: TABLES[name] for name in table_names},
            **options
        )

    return open_store


def test_new_store_has_empty_tables(open_store):
    store = open_store("sums")
    assert store.last_batch == -1
    assert store.read("sums").dtypes == [("key", "bigint"), ("n", "bigint")]
    assert store.read("sums").isEmpty()


def test_commit_is_idempotent_after_reopening(open_store, table):
    for _ in range(2):
        open_store("sums").commit(0, sums=table(COUNTS_SCHEMA, [(1, 5)]))
    assert row_multiset(open_store("sums").read("sums")) == {(1, 5): 1}


def test_commit_is_atomic_across_tables(spark, open_store, table):
    store = open_store("sums", "log")
    batch_df = table(COUNTS_SCHEMA, [(1, 5)])
    failing_df = spark.range(1).select(
        F.col("id").alias("key"), F.raise_error("lost").alias("n")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(0, sums=batch_df, log=failing_df)
    assert open_store("sums", "log").read("sums").isEmpty()
    assert store.obsolete_paths() == []

    store.commit(0, sums=batch_df, log=batch_df)

    assert (
        row_multiset(store.read("sums"))
        == row_multiset(store.read("log"))
        == {(1, 5): 1}
    )
    assert len(store.obsolete_paths()) == 1


def test_compaction_preserves_table_contents_and_limits_active_directories(
    open_store, table
):
    for batch_id in range(5):
        batch_df = table(COUNTS_SCHEMA, [(batch_id % 2, batch_id)])
        open_store(*TABLES, merge_every=2).commit(
            batch_id, **dict.fromkeys(TABLES, batch_df)
        )

    store = open_store(*TABLES)
    assert row_multiset(store.read("sums")) == row_multiset([(0, 6), (1, 4)])
    assert row_multiset(store.read("highs")) == row_multiset([(0, 4), (1, 3)])
    assert row_multiset(store.read("log")) == row_multiset((n % 2, n) for n in range(5))
    assert row_multiset(store.read("last")) == row_multiset([(0, 4)])
    active_dirs = {
        Path(file).parents[1].name for file in store.read("log").inputFiles()
    }
    obsolete_dirs = {Path(path).name for path in store.obsolete_paths()}
    assert (len(active_dirs), len(obsolete_dirs), active_dirs & obsolete_dirs) == (
        2,
        6,
        set(),
    )


def test_read_pushes_down_filter_on_affected_periods(spark, open_store, table):
    store = open_store("sums")
    store.commit(0, sums=spark.range(3000).selectExpr("id AS key", "1 AS n"))

    few_periods_df = store.read("sums", touched_by=table("key bigint", [(2,), (2900,)]))
    many_periods_df = store.read("sums", touched_by=spark.range(300, 2500).toDF("key"))

    assert row_multiset(few_periods_df) == row_multiset([(2, 1), (2900, 1)])
    assert "PushedFilters: [In(_period" in physical_plan(few_periods_df)
    assert row_multiset(many_periods_df) >= row_multiset(
        (key, 1) for key in range(300, 2500)
    )


def test_read_prunes_unaffected_partitions_after_compaction(spark, open_store, table):
    store = open_store("sums", merge_every=2)
    for batch_id in range(2):
        store.commit(
            batch_id, sums=spark.range(-20, 20).selectExpr("id AS key", "1 AS n")
        )

    pruned_df = store.read(
        "sums", touched_by=table("key bigint", [(-1,), (-10,), (19,), (99,)])
    )

    assert row_multiset(pruned_df) == row_multiset([(-1, 2), (-10, 2), (19, 2)])
    assert len({Path(file).parent for file in pruned_df.inputFiles()}) == 2
    assert store.read("sums", touched_by=table("key bigint", [(99,)])).isEmpty()


def test_commit_requires_every_table(open_store, table):
    store = open_store("sums", "log")
    with pytest.raises(ValueError, match="no changes for log"):
        store.commit(0, sums=table(COUNTS_SCHEMA, []))
    assert store.reopened().last_batch == -1
