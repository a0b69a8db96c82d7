"""Tests for operators that run user-defined Python code: UDFs, aggregates and lookups."""

import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallymill.jobs.scores.grading import mean
from tallymill.jobs.words.counting import split_words
from tallymill.operators.lookup import enrich
from tallymill.operators.mergeable import (
    SUM_AND_COUNT,
    AggregateRules,
    aggregate_by_key,
    aggregate_partials,
    register_aggregate,
)
from tallymill.operators.user_functions import flat_map, register_scalar
from tallymill.sources.sorted_table import write_sorted_table
from tests.helpers import row_multiset, collect_rows, skewed_pairs

PAIRS_SCHEMA = "key string, value int"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_scalar_udf_handles_multiple_arguments_and_nulls(spark, table):
    register_scalar(spark, "difference", lambda a, b: pc.subtract(a, b), "int")
    df = table("a int, b int", [(5, 3), (None, 1)])
    assert collect_rows(spark.sql("SELECT difference(a, b) FROM {rows}", rows=df)) == [
        (2,),
        (None,),
    ]


def test_array_udf_can_be_exploded_in_sql(spark, lines):
    register_scalar(spark, "words_of", split_words, "array<string>")
    query = (
        "SELECT line_id, word FROM {rows} LATERAL VIEW explode(words_of(line)) AS word"
    )
    assert row_multiset(spark.sql(query, rows=lines("a b ", " "))) == row_multiset(
        [(0, "a"), (0, "b")]
    )


def test_flat_map_emits_zero_one_or_many_rows(table):
    def make_ranges(limits):
        return pa.array(
            [None if n is None else list(range(1, n + 1)) for n in limits.to_pylist()]
        )

    df = table(PAIRS_SCHEMA, [("a", 2), ("b", 1), ("c", 0), ("d", None)]).coalesce(1)
    steps_df = flat_map(df, "value", make_ranges, "step", "bigint")
    assert steps_df.columns == ["key", "step_no", "step"]
    assert collect_rows(steps_df) == [("a", 0, 1), ("a", 1, 2), ("b", 0, 1)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_aggregate_result_is_independent_of_partitioning(table, configure, partitions):
    configure(ARROW_BATCH_SIZE_KEY, "3")
    edge_case_rows = [("only null", None)] + [("big", 2**31 - 1)] * 3
    df = table(PAIRS_SCHEMA, skewed_pairs(300, seed=7) + edge_case_rows)
    expected_df = (
        df.dropna(subset="value").groupBy("key").agg(F.sum("value"), F.count("value"))
    )
    states_df = aggregate_by_key(
        df.repartition(partitions), ["key"], "value", SUM_AND_COUNT
    )
    assert row_multiset(states_df) == row_multiset(expected_df)


def test_custom_aggregate_computes_top_two_per_composite_key(table):
    def merge(left, right):
        sorted_values = np.sort([*left, *right], axis=0)
        return sorted_values[-1], sorted_values[-2]

    rules = AggregateRules(
        "first int, second int",
        start=lambda values: (values, np.full_like(values, -99)),
        add=lambda state, values: merge(state, [values]),
        merge=merge,
    )
    rows = [("a", 1, v) for v in (3, 9, -1, 7, 8)] + [
        ("a", None, 4),
        (None, 1, 2),
        (None, 1, 2),
    ]
    df = table("x string, y int, value int", rows).coalesce(2)
    assert row_multiset(
        aggregate_by_key(df, ["x", "y"], "value", rules)
    ) == row_multiset([("a", 1, 9, 8), ("a", None, 4, -99), (None, 1, 2, 2)])


def test_struct_inputs_are_not_treated_as_partial_states(table):
    rules = AggregateRules(
        "area bigint, records bigint",
        start=lambda sides: (
            sides["width"] * sides["height"],
            np.ones(len(sides), np.int64),
        ),
        add=lambda state, sides: (
            state[0] + sides["width"] * sides["height"],
            state[1] + 1,
        ),
        merge=SUM_AND_COUNT.merge,
    )
    rows = [("a", (2, 10)), ("a", (3, 20)), ("a", None), ("a", (1, 30))]
    df = table(
        "key string, sides struct<width: bigint, height: bigint>", rows
    ).coalesce(1)
    assert collect_rows(aggregate_by_key(df, ["key"], "sides", rules)) == [
        ("a", 110, 3)
    ]


def test_partial_aggregation_reduces_hot_key_to_few_states(spark):
    df = spark.range(1_200_000, numPartitions=2).select(F.lit("hot").alias("key"), "id")
    partial_counts = collect_rows(
        aggregate_partials(df, ["key"], "id", SUM_AND_COUNT).select("id.count")
    )
    assert len(partial_counts) <= 4
    assert sum(count for (count,) in partial_counts) == 1_200_000


@pytest.mark.parametrize("over_lists", [False, True])
def test_registered_aggregate_accepts_values_or_partial_states(
    spark, table, over_lists
):
    argument = "collect_list(value)" if over_lists else "value"
    query = f"SELECT key, own_mean({argument}) FROM {{rows}} GROUP BY key"
    values_df = table(
        PAIRS_SCHEMA, [("a", 3), ("a", None), ("a", 4), (None, -1), ("only null", None)]
    )
    for df in (
        values_df,
        aggregate_partials(values_df, ["key"], "value", SUM_AND_COUNT),
    ):
        is_preaggregated = df is not values_df
        register_aggregate(
            spark,
            "own_mean",
            SUM_AND_COUNT,
            mean,
            "double",
            over_lists,
            is_preaggregated,
        )
        means_df = spark.sql(query, rows=df)
        assert row_multiset(means_df) == row_multiset(
            [("a", 3.5), (None, -1.0), ("only null", None)]
        )


def make_recording_store(log_dir: Path, fail: bool = False):
    """Return a fake store class that squares even keys and logs each connection's calls to a file."""

    class RecordingStore:
        def __init__(self):
            self.file = log_dir / uuid.uuid4().hex
            self.note("open")

        def note(self, event):
            with self.file.open("a") as file:
                print(event, file=file)

        def look_up(self, keys):
            self.note(sorted(keys))
            if fail:
                raise ConnectionError("the store went away")
            return [(key, key * key or None) for key in keys if key % 2 == 0]

        def close(self):
            self.note("close")

    return RecordingStore


def read_call_logs(log_dir: Path):
    return sorted(file.read_text().splitlines() for file in log_dir.iterdir())


def test_partition_reuses_one_connection_across_batches(table, configure, tmp_path):
    configure(ARROW_BATCH_SIZE_KEY, "3")
    df = table("id int", zip([2, 2, None, 3, 0])).coalesce(1)
    enriched_df = enrich(df, "id", make_recording_store(tmp_path), "square int")
    assert collect_rows(enriched_df) == [
        (2, True, 4),
        (2, True, 4),
        (None, False, None),
        (3, False, None),
        (0, True, None),
    ]
    assert read_call_logs(tmp_path) == [["open", "[2]", "[0, 3]", "close"]]


def test_empty_partitions_do_not_open_connections(spark, tmp_path):
    enrich(
        spark.range(2, numPartitions=6),
        "id",
        make_recording_store(tmp_path),
        "square int",
    ).collect()
    assert len(read_call_logs(tmp_path)) == 2


def test_connection_is_closed_when_lookup_fails(spark, tmp_path):
    failing_store = make_recording_store(tmp_path, fail=True)
    with pytest.raises(PythonException, match="went away"):
        enrich(
            spark.range(1, numPartitions=1), "id", failing_store, "square int"
        ).collect()
    assert read_call_logs(tmp_path) == [["open", "[0]", "close"]]


def test_sorted_table_supports_uris_and_prunes_row_groups(spark, tmp_path, monkeypatch):
    df = spark.range(0, 40_000, 2).selectExpr("id", "string(-id) AS negated")
    store = write_sorted_table(
        df, (tmp_path / "store").as_uri(), row_group_bytes=10_000
    )()
    row_group_sizes = []
    original_read = pq.ParquetFile.read_row_group

    def spy_read_row_group(*args, **kwargs):
        row_group_sizes.append((row_group := original_read(*args, **kwargs)).num_rows)
        return row_group

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", spy_read_row_group)
    assert sorted(store.look_up([39_998, -5, 7, 8, 10**9])) == [
        (8, "-8"),
        (39_998, "-39998"),
    ]
    assert len(row_group_sizes) == 2 and sum(row_group_sizes) < 4000
