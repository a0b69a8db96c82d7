import pytest
from pyspark.sql import functions as F

from tallymill.operators import sets
from tallymill.operators.joins import (
    cogroup,
    join,
    cross_join_values,
    with_group_aggregates,
)
from tests.helpers import row_multiset, physical_plan, rows_per_task, skewed_pairs

PAIRS_SCHEMA = "key string, value int"


def nested_loop_join(left, right, how, null_safe):
    def keys_match(a, b):
        return a == b and (null_safe or a is not None)

    def has_match(key, other_rows):
        return any(keys_match(key, other_key) for other_key, _ in other_rows)

    if how in ("semi", "anti"):
        return [row for row in left if has_match(row[0], right) == (how == "semi")]
    rows = [
        (key, x, y)
        for key, x in left
        for right_key, y in right
        if keys_match(key, right_key)
    ]
    if how in ("left", "full"):
        rows += [(key, x, None) for key, x in left if not has_match(key, right)]
    if how in ("right", "full"):
        rows += [(key, None, y) for key, y in right if not has_match(key, left)]
    return rows


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_join_matches_nested_loop_reference(table, either_size, how, null_safe):
    # Cover keys that are hot on both sides, hot on one side with few matches, and unmatched.
    left = (
        skewed_pairs(90, seed=1) + [("a", 1)] * 20 + [("b", 1), ("left only", 2)] * 20
    )
    right = skewed_pairs(60, seed=8) + [("a", 5)] + [("k2", 3), ("right only", 4)] * 15

    input_dfs = table("key string, x int", left), table("key string, y int", right)

    assert row_multiset(join(*input_dfs, ["key"], how, null_safe)) == row_multiset(
        nested_loop_join(left, right, how, null_safe)
    )


def test_join_on_partially_null_composite_key(table, as_if_large):
    left_df = table("a int, b string, x int", [(1, None, 1)] * 9 + [(1, "b", 2)] * 9)
    right_df = table("b string, a int, y int", [(None, 1, 3), ("b", 1, 4), ("b", 2, 5)])
    assert row_multiset(join(left_df, right_df, ["a", "b"], "full")) == {
        (1, None, 1, None): 9,
        (1, "b", 2, 4): 9,
        (1, None, None, 3): 1,
        (2, "b", None, 5): 1,
    }


@pytest.mark.parametrize("hot_key", [0, None])
def test_full_join_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    left_df = spark.range(1_000_000).withColumn("key", key)
    right_df = spark.range(1000).toDF("key")

    partition_sizes_df = (
        join(left_df, right_df, ["key"], "full").groupBy(F.spark_partition_id()).count()
    )

    assert partition_sizes_df.agg(F.max("count")).first()[0] < 250_000


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "right", "full"])
def test_join_distributes_key_skewed_only_in_output(spark, folder, how, null_safe):
    # The key's 6,000 rows are identical and stored contiguously in one small file.
    key = F.greatest(F.col("id"), F.lit(5999)).alias("key")
    spark.range(300_000, numPartitions=1).select(key).write.parquet(folder("keys"))
    df = spark.read.parquet(folder("keys"))

    partition_sizes = rows_per_task(join(df, df, ["key"], how, null_safe))

    assert sum(partition_sizes) == 6000 * 6000 + 294_000
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_hot_keys_match_across_integer_types(table, as_if_large):
    left_df = table("key int", [(1,)] * 9)
    right_df = table("key bigint", [(1,)] * 5 + [(1 << 40,)] * 20)
    assert row_multiset(join(left_df, right_df, ["key"], "full")) == {
        (1,): 45,
        (1 << 40,): 20,
    }


def test_broadcast_join_can_be_disabled(table):
    df = table("key int", [(1,)])
    assert "Broadcast" in physical_plan(join(df, df, ["key"]))
    assert "Broadcast" not in physical_plan(join(df, df, ["key"], may_broadcast=False))


def test_join_rejects_unsupported_join_type(table):
    with pytest.raises(ValueError, match="cross"):
        join(table(PAIRS_SCHEMA, []), table(PAIRS_SCHEMA, []), ["key"], "cross")


def test_group_aggregates_are_added_to_every_row(table, either_size):
    rows = skewed_pairs(80, seed=2)
    result_df = with_group_aggregates(
        table(PAIRS_SCHEMA, rows), ["key"], F.count("value").alias("n")
    )
    assert row_multiset(result_df) == row_multiset(
        (key, value, sum(k == key and v is not None for k, v in rows))
        for key, value in rows
    )


def test_cogroup_supports_three_inputs(table):
    input_dfs = {
        "x": table(PAIRS_SCHEMA, [("a", 12), ("a", 11), ("a", 12), (None, None)]),
        "y": table(PAIRS_SCHEMA, [("a", None), ("a", 21), ("d", 28)]),
        "z": table(PAIRS_SCHEMA, [(None, 1)]),
    }
    assert row_multiset(cogroup(input_dfs, ["key"], "value")) == row_multiset(
        [
            ("a", [(11, 1), (12, 2)], [(None, 1), (21, 1)], []),
            ("d", [], [(28, 1)], []),
            (None, [(None, 1)], [], [(1, 1)]),
        ]
    )


def test_cross_join_values_avoids_physical_join(table):
    df = table("x int", [(1,), (1,), (None,)])
    result_df = cross_join_values(df, "y", [3, None])
    assert "Join" not in physical_plan(result_df)
    assert row_multiset(result_df) == {
        (1, 3): 2,
        (1, None): 2,
        (None, 3): 1,
        (None, None): 1,
    }
    assert cross_join_values(df, "y", []).isEmpty()


def test_cross_join_values_supports_long_value_lists(spark):
    result_df = cross_join_values(spark.range(2), "y", range(10_001))
    assert row_multiset(result_df) == row_multiset(
        (x, y) for x in range(2) for y in range(10_001)
    )


def test_set_operations_are_null_safe(table, either_size):
    left_df = table("x int", zip([1, 1, 3, 3, None]))
    right_df = table("x int", zip([3, None, None, 0]))
    assert row_multiset(sets.subtract(left_df, right_df)) == {(1,): 2}
    assert row_multiset(sets.intersect(left_df, right_df)) == {(3,): 1, (None,): 1}
    assert row_multiset(sets.stack(left_df, right_df)) == {
        (1,): 2,
        (3,): 3,
        (None,): 3,
        (0,): 1,
    }


def test_set_operations_match_columns_by_name(table):
    left_df = table("x int, y int", [(1, 2), (2, 1)])
    right_df = table("y int, x int", [(2, 1)])
    assert row_multiset(sets.intersect(left_df, right_df)) == {(1, 2): 1}
    assert row_multiset(sets.subtract(left_df, right_df)) == {(2, 1): 1}


def test_precomputed_weights_on_one_key_column_determine_salting(table, as_if_large):
    rows = [(n % 2, n % 3, n) for n in range(600)]
    left_df = table("a int, b int, x int", rows)
    right_df = table("a int, b int, y int", [(0, 0, 7), (1, 1, 8)])
    weights_df = table("a int, weight double", [(0, 5e5), (0, 5e5), (1, 1.0)])

    joined_df = join(
        left_df,
        right_df,
        ["a", "b"],
        "left",
        right_is_unique=True,
        left_weights=weights_df,
    )

    right_values_by_key = {(0, 0): 7, (1, 1): 8}
    assert row_multiset(joined_df) == row_multiset(
        (*row, right_values_by_key.get(row[:2])) for row in rows
    )
    task_counts = row_multiset(
        joined_df.select("y", F.spark_partition_id().alias("task"))
        .distinct()
        .select("y")
    )
    assert task_counts[(7,)] > 4 and task_counts[(8,)] == 1
