"""Hot key detection, so that operators can split skewed keys across tasks.

A key is hot if it produces at least the configured number of rows and more than half the rows of an
average shuffle partition. So there are fewer than two per partition, at any input size. Detection
only affects how work is distributed, never which rows are returned.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType, VariantType

from tallymill.plans.sizing import shuffle_partitions

MIN_ROWS_SETTING = "spark.tallymill.hotKey.minRows"
NUM_SALTS = "_pieces"

# Below this row count, processing a key in one task is faster than splitting it.
_DEFAULT_MIN_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
# Using several salts per partition evens out the random assignment of salted keys to partitions.
_SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys in a sample of `df` with their `NUM_SALTS`, or None if there are none."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _hot_key_min_rows(df.sparkSession))
    sample_df = df.select(*keys).sample(fraction, seed=0)
    return find_hot_keys_by_weight(sample_df.withColumn("_weight", F.lit(1 / fraction)))


def find_hot_keys_by_weight(weights_df: DataFrame) -> DataFrame | None:
    """Like `find_hot_keys`, for key columns followed by a weight (the number of rows represented)."""
    *keys, weight_column = weights_df.columns
    hot_keys = _collect_hot_keys(
        weights_df.groupBy(*keys).agg(F.sum(weight_column).alias("_work"))
    )
    return _keys_to_salt(
        weights_df, hot_keys.select(keys), hot_keys[NUM_SALTS].to_numpy()
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool
) -> tuple[DataFrame | None, DataFrame | None]:
    """Like `find_hot_keys`, for each side of a many-to-many join.

    A key with m left and n right rows produces m * n rows, which can be large even if the key is
    rare in a sample, so both sides are counted exactly. Each hot key is salted into a grid of
    nearly square cells, which minimizes row replication.
    """
    sides = (
        df.select(*keys, F.lit(side).alias("_side"))
        for side, df in enumerate((left, right))
    )
    m, n = (F.count_if(F.col("_side") == side).cast("double") for side in range(2))
    cost = F.greatest(m + n, F.when(is_joinable_key(keys, null_safe), m * n))
    key_counts = DataFrame.unionByName(*sides).groupBy(*keys)
    key_counts = key_counts.agg(
        m.alias("_left"), n.alias("_right"), cost.alias("_work")
    )

    hot_keys = _collect_hot_keys(key_counts)
    num_cells, m, n = (
        hot_keys[name].to_numpy() for name in (NUM_SALTS, "_left", "_right")
    )
    left_salts = np.clip(
        np.ceil(np.sqrt(num_cells * m / np.maximum(n, 1))), 1, num_cells
    )
    left_salts = np.where(n == 0, num_cells, left_salts)
    grid_shape = np.minimum(left_salts, m), np.minimum(
        np.ceil(num_cells / left_salts), n
    )
    return tuple(
        _keys_to_salt(key_counts, hot_keys.select(list(keys)), salts)
        for salts in grid_shape
    )


def is_joinable_key(keys: Sequence[str], null_safe: bool) -> Column:
    """Return a predicate for join keys that can match: any if `null_safe`, else those without nulls."""
    return (
        F.lit(True)
        if null_safe
        else reduce(and_, (F.col(key).isNotNull() for key in keys))
    )


def broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df` using null-safe equality. It must be small enough to broadcast."""
    aliases = {key: f"_bounded_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = df.join(
        F.broadcast(lookup_df.withColumnsRenamed(aliases)), conditions, "left"
    )
    return joined_df.drop(*aliases.values())


def row_salt(df: DataFrame) -> Column:
    """Return a hash-based salt for each row that is stable across task retries.

    Rows share a salt only if they are duplicates within the same partition.
    """
    hash_inputs = []
    for field in df.schema:
        column = F.col(f"`{field.name.replace('`', '``')}`")
        data_type = field.dataType
        is_hashable = isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )
        # xxhash64 skips nulls, so add a null flag to distinguish which column is null.
        hash_inputs += [
            column if is_hashable else column.cast("string"),
            column.isNull(),
        ]
    return F.xxhash64(*hash_inputs, F.spark_partition_id())


def _hot_key_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def _collect_hot_keys(costs_df: DataFrame) -> pa.Table:
    """Collect the hot keys and their `NUM_SALTS`, given one row per key with its cost in `_work`."""
    spark = costs_df.sparkSession
    cost = F.col("_work")
    num_partitions = shuffle_partitions(spark)
    # Every key also adds its cost to a null entry, which holds the grand total and sorts first.
    key_entry = F.struct(*costs_df.columns).cast(costs_df.schema.toNullable())
    entries = F.when(cost >= _hot_key_min_rows(spark), F.array(F.lit(None), key_entry))
    top_entries = (
        costs_df.select(cost, F.explode_outer(entries).alias("entry"))
        .groupBy("entry")
        .agg(F.sum(cost).alias("_total"))
        .orderBy(F.desc("_total"), "entry")
        .limit(2 * num_partitions)
        .select("entry.*", "_total")
        .toArrow()
    )
    total_cost, *key_costs = top_entries["_total"].to_pylist() or [0]
    num_salts = [
        math.ceil(
            min(key_cost, _SALTS_PER_PARTITION * num_partitions * key_cost / total_cost)
        )
        for key_cost in key_costs
        if 2 * num_partitions * key_cost > total_cost
    ]
    return top_entries.slice(1, len(num_salts)).append_column(
        NUM_SALTS, pa.array(num_salts, pa.int64())
    )


def _keys_to_salt(
    df: DataFrame, keys: pa.Table, num_salts: np.ndarray
) -> DataFrame | None:
    """Return the `keys` that need more than one salt, typed as in `df`, or None if there are none."""
    table = keys.append_column(NUM_SALTS, pa.array(num_salts.astype(np.int64))).filter(
        num_salts > 1
    )
    if not table.num_rows:
        return None
    schema = StructType([df.schema[key] for key in keys.column_names]).add(
        NUM_SALTS, "long"
    )
    return df.sparkSession.createDataFrame(table, schema.toNullable())
