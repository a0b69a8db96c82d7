import uuid
from contextlib import closing
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tallymill.sources.database import Database, database_from_config
from tallymill.sources.sorted_table import write_sorted_table
from tests.helpers import row_multiset, collect_rows
from tests.odd_data import LONG_MAX

SCORES_SCHEMA = "id bigint, score int"


@pytest.fixture
def database(spark):
    return replace(database_from_config(spark), connections=6, min_rows_per_read=10)


@pytest.fixture
def name():
    return f"t{uuid.uuid4().hex}"


def test_partitioned_read_is_exact_and_balanced_for_sparse_skewed_ids(
    spark, table, database, name
):
    rows = [(1, n % 101) for n in range(300)] + [(n, 50) for n in range(2, 300)]
    rows += [
        (LONG_MAX, 1),
        (-LONG_MAX - 1, 2**31 - 1),
        (None, 1),
        (1, None),
        (None, None),
    ] * 2
    database.create_table(table(SCORES_SCHEMA, rows), name)

    result_df = database.read(spark, name, ["id", "score"])

    assert row_multiset(result_df) == row_multiset(rows)
    partition_sizes = [
        size
        for _, size in collect_rows(result_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 6
    assert max(partition_sizes) < len(rows) / 4


def test_partitioned_read_preserves_fractional_values_and_applies_filters(
    spark, table, database, name
):
    rows = [(n / 7,) for n in range(-200, 200)]
    database.create_table(table("score double", rows), name)
    result_df = database.read(spark, name, ["score"])
    assert row_multiset(result_df) == row_multiset(rows)
    assert row_multiset(result_df.filter("score >= 0")) == row_multiset(rows[200:])


@pytest.mark.parametrize("rows", [[], [(None, None)] * 30, [(7, 7)] * 30 + [(None, 7)]])
def test_unpartitionable_tables_are_read_in_full(spark, table, database, name, rows):
    database.create_table(table(SCORES_SCHEMA, rows), name)
    assert row_multiset(database.read(spark, name, ["id", "score"])) == row_multiset(
        rows
    )


def test_create_table_leaves_no_duplicates_after_task_retry(
    spark, database, name, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_with_one_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(spark.range(2).write, url, table, "append", properties)
        monkeypatch.undo()

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_one_retry)
    database.create_table(spark.range(5), name)
    assert row_multiset(database.read(spark, name)) == row_multiset(zip(range(5)))


def test_url_and_credentials_are_read_from_session_config(spark, configure):
    # The URL and password are dummy values.
    configure("spark.tallymill.database.url", "jdbc:mysql://db.example/school")
    configure("spark.tallymill.database.password", "made-up")
    database = database_from_config(spark)
    assert database == Database(
        "jdbc:mysql://db.example/school", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_sorted_table_lookup_spans_multiple_files(spark, tmp_path):
    df = spark.range(-150_000, 150_000).withColumn("twice", F.col("id") * 2)
    connect = write_sorted_table(df, str(tmp_path / "lookup"))
    keys = list(range(-150_000, 150_000, 97))
    with closing(connect()) as store:
        assert row_multiset(store.look_up([*keys, LONG_MAX])) == row_multiset(
            (key, 2 * key) for key in keys
        )
    assert len(list(tmp_path.glob("lookup/rows/*.parquet"))) > 1
