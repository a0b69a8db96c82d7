from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators.ranking import (
    ascending,
    descending,
    number_repeated_rows,
    rank_in_groups,
    running_total,
    sort_and_number,
    top_per_group,
    top_rows,
)
from tests.helpers import row_multiset, collect_rows, rows_per_task, skewed_pairs

PAIRS_SCHEMA = "key string, value int"


def get_max_partition_size(df):
    partition_sizes_df = df.checkpoint().groupBy(F.spark_partition_id()).count()
    return partition_sizes_df.agg(F.max("count")).first()[0]


def test_ranks_match_builtin_window_functions(table, either_size):
    tagged_rows = [
        (*pair, index % 3) for index, pair in enumerate(skewed_pairs(400, seed=3))
    ]
    df = table(f"{PAIRS_SCHEMA}, tag int", tagged_rows + [("hot", 1, 0)] * 200)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.rank().over(window.orderBy(F.desc("value"))),
        F.row_number().over(window.orderBy(F.desc("value"), "tag")),
    )
    ranked_df = rank_in_groups(df, ["key"], [descending("value")], [ascending("tag")])
    assert row_multiset(ranked_df) == row_multiset(expected_df)


def test_ranking_distributes_hot_key_duplicates_across_partitions(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(400_000, numPartitions=16).select(
        key.alias("key"), key.alias("value")
    )

    ranked_df = rank_in_groups(df, ["key"], [ascending("value")])

    assert get_max_partition_size(ranked_df) < 80_000
    aggregates = F.max("rank"), F.max("row_no"), F.count_distinct("row_no")
    assert collect_rows(ranked_df.filter("key = 0").agg(*aggregates)) == [
        (1, 200_000, 200_000)
    ]


def test_running_total_skips_nulls_and_respects_sort_order(table, either_size):
    rows = [(*pair, step) for step, pair in enumerate(skewed_pairs(300, seed=4))]
    totals, expected = Counter(), []
    for key, value, step in rows:
        totals[key] += value or 0
        expected.append((key, value, step, totals[key]))
    df = table(f"{PAIRS_SCHEMA}, step int", reversed(rows))
    assert row_multiset(
        running_total(df, ["key"], [ascending("step")], F.col("value"))
    ) == row_multiset(expected)


def test_sort_and_number_returns_sorted_rows_with_global_row_numbers(table):
    df = table(PAIRS_SCHEMA, skewed_pairs(300, seed=5))
    expected = collect_rows(df.orderBy(F.desc("key"), "value"))
    numbered_df = sort_and_number(df, [descending("key"), ascending("value")])
    assert collect_rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]
    assert numbered_df.rdd.getNumPartitions() > 1


def test_sort_and_number_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") * 0).alias("x")
    )
    assert (
        get_max_partition_size(sort_and_number(duplicates_df, [ascending("x")])) <= 2000
    )


def test_sort_and_number_handles_empty_input(table):
    assert sort_and_number(table(PAIRS_SCHEMA, []), [ascending("key")]).isEmpty()


def test_duplicate_rows_get_consecutive_row_numbers(spark, either_size):
    df = spark.range(130_000).selectExpr(
        "id < 7 AS key", "if(id % 10 = 0, id % 30, -1) AS value"
    )
    expected_df = df.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert row_multiset(
        number_repeated_rows(df, ["key"], [ascending("value")])
    ) == row_multiset(expected_df)


def test_top_rows_breaks_ties_at_cutoff(table):
    df = table(PAIRS_SCHEMA, [("c", 1), ("b", 1), ("z", 2), ("a", None)])
    order = [descending("value"), ascending("key")]
    assert collect_rows(top_rows(df, order, 2)) == [(1, "z", 2), (2, "b", 1)]


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_per_group_keeps_all_rows_of_groups_below_limit(
    table, configure, threshold
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = table(PAIRS_SCHEMA, [("a", 1), ("a", 3), ("a", 3), (None, 0)])
    top_df = top_per_group(df, ["key"], [descending("value")], 2)
    assert row_multiset(top_df) == row_multiset(
        [("a", 3, 1), ("a", 3, 2), (None, 0, 1)]
    )


def test_ranking_distributes_millions_of_duplicates_across_partitions(spark, folder):
    duplicates_df = spark.range(2_000_000, numPartitions=1).selectExpr(
        "'a' AS key", "7 AS value"
    )
    duplicates_df.write.parquet(folder("equal"))

    ranked_df = rank_in_groups(
        spark.read.parquet(folder("equal")), ["key"], [descending("value")]
    )

    assert max(rows_per_task(ranked_df)) < 800_000
    summary_df = ranked_df.selectExpr("max(rank)", "max(row_no)", "sum(row_no)")
    assert tuple(summary_df.first()) == (1, 2_000_000, sum(range(2_000_001)))
