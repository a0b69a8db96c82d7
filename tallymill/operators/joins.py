"""Skew-aware joins that handle hot keys in either input or in the output."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.sizing import fits_broadcast, fits_hash_join, shuffle_partitions
from tallymill.plans.skew import (
    NUM_SALTS,
    broadcast_left_join,
    is_joinable_key,
    find_hot_keys_by_weight,
    find_hot_join_keys,
    find_hot_keys,
    row_salt,
)

JoinType = Literal["inner", "left", "right", "full", "semi", "anti"]

# Rows with more matches than this on the broadcast side are repartitioned before the join.
_MAX_LOCAL_FANOUT = 100


def join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    null_safe: bool = False,
    right_is_unique: bool = False,
    may_broadcast: bool = True,
    left_weights: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on `keys`, returning the join keys, then the remaining left and right columns.

    Null keys match each other only if `null_safe` is set. In a shuffle join, hot keys are salted
    and their matching rows are replicated for every salt. Unlike adaptive query execution, this
    also handles skew in outer joins and keys that are skewed only in the output. In a broadcast
    join, high-fanout rows are repartitioned evenly.
    `right_is_unique` assumes one right row per key, which avoids counting keys on both sides.
    If both sides scale with the input, disable `may_broadcast` to get the same plan at any size.
    If left key counts are already known and the right side is unique, pass `left_weights` to skip
    scanning for hot keys. It holds a subset of the keys, with their row counts in the last column.
    """
    if how not in get_args(JoinType):
        raise ValueError(
            f"unknown join type {how!r}; use one of {', '.join(get_args(JoinType))}"
        )
    if how in ("semi", "anti"):
        right, right_is_unique = right.select(*keys).distinct(), True
    value_cols = [
        name for side in (left, right) for name in side.columns if name not in keys
    ]

    salt_cols = []
    can_hash_join = fits_hash_join(right)
    if may_broadcast and how not in ("right", "full") and fits_broadcast(right):
        left = (
            left
            if right_is_unique
            else _repartition_high_fanout(left, right, keys, null_safe)
        )
        right = F.broadcast(right)
    elif may_broadcast and how in ("inner", "right") and fits_broadcast(left):
        right = (
            right
            if right_is_unique
            else _repartition_high_fanout(right, left, keys, null_safe)
        )
        left = F.broadcast(left)
    else:
        left, right, salt_cols = _salt_join_sides(
            left, right, keys, null_safe, right_is_unique, left_weights
        )
        if can_hash_join or not may_broadcast:
            right = right.hint("shuffle_hash" if can_hash_join else "merge")

    aliases = {key: f"_right_key_{key}" for key in keys}
    if salt_cols:
        conditions = [
            F.col("_left_cell") == F.col("_right_cell"),
            is_joinable_key(keys, null_safe),
        ]
    else:
        conditions = [
            _keys_equal(key, alias, null_safe) for key, alias in aliases.items()
        ]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("left", "right", "full"):
        # A replicated row matches under at least one salt, so drop its unmatched replicas.
        for salt_col, replica_col in salt_cols:
            joined = joined.filter(
                F.col(salt_col).isNotNull() | (F.zeroifnull(replica_col) == 0)
            )
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(aliases[key], key) for key in keys}
        )
    return joined.select(*keys, *value_cols)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task."""
    aggregated = df.groupBy(*keys).agg(*aggregates)
    joined = join(df, aggregated, keys, "left", null_safe=True, right_is_unique=True)
    return joined.select(*df.columns, *aggregated.columns[len(keys) :])


def cogroup(
    inputs: Mapping[str, DataFrame], keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key in any input, with one multiset column of values per input.

    A multiset lists each distinct value and its count (`times`) in ascending order, so duplicates
    take no extra space. It is empty if the input lacks the key. Null keys and values are kept.
    """
    tagged = (
        df.select(*keys, value_col, F.lit(index).alias("_side"))
        for index, df in enumerate(inputs.values())
    )
    count_exprs = (
        F.count_if(F.col("_side") == index).alias(name)
        for index, name in enumerate(inputs)
    )
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy(*keys, value_col)
        .agg(*count_exprs)
    )

    def collect_multiset(name: str) -> Column:
        entry = F.when(F.col(name) > 0, F.struct(value_col, F.col(name).alias("times")))
        return F.sort_array(F.collect_list(entry)).alias(name)

    return counts.groupBy(*keys).agg(*map(collect_multiset, inputs))


def cross_join_values(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Cross join `df` with literal `values` as `output_col`, without a shuffle."""
    return df.withColumn(output_col, F.explode(F.lit(list(values))))


def _keys_equal(left: str, right: str, null_safe: bool) -> Column:
    return (
        F.col(left).eqNullSafe(F.col(right))
        if null_safe
        else F.col(left) == F.col(right)
    )


def _repartition_high_fanout(
    df: DataFrame, broadcast_df: DataFrame, keys: Sequence[str], null_safe: bool
) -> DataFrame:
    """Repartition rows with many matches in `broadcast_df` across all shuffle partitions."""
    counts = (
        broadcast_df.filter(is_joinable_key(keys, null_safe))
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
    )
    hot_keys = counts.filter(F.col("_n") > _MAX_LOCAL_FANOUT)
    hot_keys_table = hot_keys.toArrow()
    if not hot_keys_table.num_rows:
        return df
    spark = df.sparkSession
    tagged = broadcast_left_join(
        df, spark.createDataFrame(hot_keys_table, hot_keys.schema), keys
    )
    repartitioned = tagged.filter(F.col("_n").isNotNull()).repartition(
        shuffle_partitions(spark)
    )
    return tagged.filter(F.col("_n").isNull()).unionByName(repartitioned).drop("_n")


def _salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe: bool,
    right_is_unique: bool,
    left_weights: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[tuple[str, str]]]:
    """Salt hot keys and return both sides with the (salt, replica) column name pairs.

    If any key was salted, matching rows have equal `_left_cell` and `_right_cell` values.
    """
    if not right_is_unique:
        hot_left, hot_right = find_hot_join_keys(left, right, keys, null_safe)
    elif left_weights is None:
        hot_left = find_hot_keys(left, keys)
        hot_right = None
    else:
        hot_left = find_hot_keys_by_weight(left_weights)
        hot_right = None
    salt_cols = []
    key_pairs = [(key, key) for key in keys]
    if hot_left is not None:
        left = _salt_hot_keys(left, hot_left, "_left_piece", evenly=not right_is_unique)
        right = _replicate_for_salts(right, hot_left, "_for_left_piece", null_safe)
        salt_cols.append(("_left_piece", "_for_left_piece"))
        key_pairs.append(("_left_piece", "_for_left_piece"))
    if hot_right is not None:
        right = _salt_hot_keys(right, hot_right, "_right_piece", evenly=True)
        left = _replicate_for_salts(left, hot_right, "_for_right_piece", null_safe)
        salt_cols.append(("_right_piece", "_for_right_piece"))
        key_pairs.append(("_for_right_piece", "_right_piece"))
    if not salt_cols:
        return left, right, salt_cols

    left_keys, right_keys = zip(*key_pairs)
    key_schema = left.select(*left_keys).union(right.select(*right_keys)).schema
    left = left.withColumn("_left_cell", F.struct(*left_keys).cast(key_schema))
    right = right.withColumn("_right_cell", F.struct(*right_keys).cast(key_schema))
    # Set an explicit partition count, or Spark would coalesce partitions based on input size.
    num_partitions = shuffle_partitions(left.sparkSession)
    return (
        left.repartition(num_partitions, "_left_cell"),
        right.repartition(num_partitions, "_right_cell"),
        salt_cols,
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, salt_col: str, evenly: bool
) -> DataFrame:
    """Add `salt_col` with a 1-based salt for hot-key rows and 0 for all other rows.

    With `evenly`, duplicate rows within a partition are distinguished by position. Hot-key rows
    are sorted first so that a retried task assigns the same salts.
    """
    tagged = broadcast_left_join(df, hot_keys, hot_keys.drop(NUM_SALTS).columns)
    salt = row_salt(df)
    if evenly:
        tagged = tagged.withColumn(salt_col, F.when(F.col(NUM_SALTS).isNotNull(), salt))
        tagged = tagged.sortWithinPartitions(F.asc_nulls_last(salt_col))
        salt = F.xxhash64(F.monotonically_increasing_id())
    return tagged.withColumn(
        salt_col, F.zeroifnull(F.pmod(salt, F.col(NUM_SALTS)) + 1)
    ).drop(NUM_SALTS)


def _replicate_for_salts(
    df: DataFrame, hot_keys: DataFrame, replica_col: str, null_safe: bool
) -> DataFrame:
    """Replicate hot-key rows once per salt, storing the salt in `replica_col`; other rows get 0."""
    keys = hot_keys.drop(NUM_SALTS).columns
    tagged = broadcast_left_join(
        df, hot_keys.filter(is_joinable_key(keys, null_safe)), keys
    )
    salts = F.coalesce(F.sequence(F.lit(1), F.col(NUM_SALTS)), F.array(F.lit(0)))
    return tagged.withColumn(replica_col, F.explode(salts)).drop(NUM_SALTS)
