"""Sorting, ranking and top-N without moving a whole table or large group into a single task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import row_index_in_partition
from tallymill.plans.reuse import checkpointed, saved
from tallymill.plans.sizing import estimated_bytes, shuffle_partitions
from tallymill.plans.skew import NUM_SALTS, broadcast_left_join, find_hot_keys

_RANGE_ID = "_range"
_COPIES_PER_RUN = 50_000
_BYTES_PER_RANGE = 4 << 20


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    column: str
    descending: bool


def ascending(column: str) -> SortKey:
    """Return an ascending sort key for `column`."""
    return SortKey(column, descending=False)


def descending(column: str) -> SortKey:
    """Return a descending sort key for `column`."""
    return SortKey(column, descending=True)


def top_rows(df: DataFrame, order: Sequence[SortKey], n: int) -> DataFrame:
    """Return the top `n` rows, numbered in `place`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*_sort_columns(order)).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*_sort_columns(order))).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[SortKey], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered in `place`.

    Spark applies the group limit before the shuffle, but only for `n` up to a threshold. Above it,
    the groups are ranked in full, with hot groups split across partitions.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*_sort_columns(order))
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= n)
    top_df = rank_in_groups(df, keys, order).filter(F.col("row_no") <= n)
    return top_df.select(*df.columns, F.col("row_no").cast("int").alias("place"))


def sort_and_number(df: DataFrame, order: Sequence[SortKey]) -> DataFrame:
    """Sort all rows and add `place`, a consecutive row number starting at 1.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the
    preceding ranges. Only those counts are collected to the driver.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(parallelism, estimated_bytes(df) // _BYTES_PER_RANGE)
    ranged_df = _partition_by_range(df, order, num_ranges).sortWithinPartitions(
        *_sort_columns(order)
    )
    position_columns = {
        _RANGE_ID: F.spark_partition_id(),
        "_row": row_index_in_partition(),
    }
    ranged_df = checkpointed(ranged_df.withColumns(position_columns))
    counts = dict(ranged_df.groupBy(_RANGE_ID).count().collect())
    offsets = np.cumsum(
        [1, *(counts.get(range_id, 0) for range_id in range(max(counts, default=0)))]
    )
    row_number = F.lit(offsets)[F.col(_RANGE_ID)] + F.col("_row")
    return ranged_df.select(row_number.alias("place"), *df.columns)


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    tie_break: Sequence[SortKey] = (),
) -> DataFrame:
    """Add `rank` (with gaps after ties) and `row_no` within each group.

    `tie_break` orders tied rows for `row_no` and has no effect on `rank`.
    """
    tie_keys = [*keys, *(sort_key.column for sort_key in order)]
    full_order = [*order, *tie_break]
    ranged_df = _split_hot_groups(
        df, keys, full_order, F.lit(1), _before=keys, _tied=tie_keys
    )
    window = Window.partitionBy(*keys, _RANGE_ID)
    rank = (
        F.rank().over(window.orderBy(*_sort_columns(order)))
        + F.col("_before")
        - F.col("_tied")
    )
    row_number = F.row_number().over(
        window.orderBy(*_sort_columns(full_order))
    ) + F.col("_before")
    ranked_df = ranged_df.withColumn("row_no", row_number).withColumn("rank", rank)
    return ranked_df.select(*df.columns, "rank", "row_no")


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[SortKey], amount: Column
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per group, including the current row."""
    amount = F.zeroifnull(amount)
    ranged_df = _split_hot_groups(df, keys, order, amount, _before=keys)
    cumulative_window = (
        Window.partitionBy(*keys, _RANGE_ID)
        .orderBy(*_sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(amount).over(cumulative_window) + F.col("_before")
    return ranged_df.select(*df.columns, total.alias("running_total"))


def number_repeated_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
) -> DataFrame:
    """Add `place`, the row number within each group, for tables that are mostly duplicates.

    Only the distinct rows are shuffled and sorted. Each is assigned an interval of row numbers,
    which is split into runs so that one row's duplicates are regenerated by many tasks.
    """
    num_copies = F.col("_copies")
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Break all ties so that row numbers are deterministic across task retries.
    ordered_columns = {*keys, *(sort_key.column for sort_key in order)}
    order = [
        *order,
        *(ascending(name) for name in df.columns if name not in ordered_columns),
    ]
    last_row_no = F.col("running_total")
    run_starts = F.sequence(
        last_row_no - num_copies + 1, last_row_no, F.lit(_COPIES_PER_RUN)
    )
    runs_df = (
        running_total(checkpointed(counts_df), keys, order, num_copies)
        .withColumn("_first", F.explode(run_starts))
        .repartition(shuffle_partitions(df.sparkSession), *keys, "_first")
    )
    row_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_RUN - 1), last_row_no)
    )
    return runs_df.select(*df.columns, F.explode(row_numbers).alias("place"))


def _sort_columns(order: Sequence[SortKey]) -> list[Column]:
    return [
        F.desc(key.column) if key.descending else F.asc(key.column) for key in order
    ]


def _partition_by_range(
    df: DataFrame, order: Sequence[SortKey], num_ranges: int
) -> DataFrame:
    """Range-partition by `order`, allowing duplicates of a row to span several partitions.

    Uses `num_ranges` partitions, capped at the shuffle partition count. The count is explicit
    because duplicates compress so well that AQE would coalesce their partitions. Spark resamples
    the range bounds on every run, so materialize the result before reusing it.
    """
    num_partitions = min(num_ranges, shuffle_partitions(df.sparkSession))
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        num_partitions, *_sort_columns(order), "_origin"
    ).drop("_origin")


def _split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey],
    amount: Column,
    **offset_keys: Sequence[str],
) -> DataFrame:
    """Split hot groups into ranges of `order` that a window function can process independently.

    Adds `_RANGE_ID` and one offset column per entry of `offset_keys`: the sum of `amount` over rows
    in preceding ranges that match on the entry's columns. Other groups stay unsplit, with offset 0.
    """
    zero_offsets = dict.fromkeys(offset_keys, F.lit(0).cast("bigint"))
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        return df.withColumns({_RANGE_ID: F.lit(0), **zero_offsets})
    num_partitions = shuffle_partitions(df.sparkSession)
    tagged_df = broadcast_left_join(df, hot_keys_df, keys)
    num_ranges = min(
        num_partitions, sum(row[0] for row in hot_keys_df.select(NUM_SALTS).collect())
    )
    # Repartition first, since one input partition can hold millions of duplicates of a row.
    hot_df = (
        tagged_df.filter(F.col(NUM_SALTS).isNotNull())
        .drop(NUM_SALTS)
        .repartition(num_ranges)
    )
    ranged_df = _partition_by_range(hot_df, [*map(ascending, keys), *order], num_ranges)
    ranged_df = saved(
        ranged_df.withColumn(_RANGE_ID, F.spark_partition_id()), "hot-groups"
    )
    # Each range maps to one partition; unsplit groups are hashed across the same partitions.
    unsplit_columns = {
        _RANGE_ID: F.pmod(F.hash(*keys), F.lit(num_partitions)),
        **zero_offsets,
    }
    unsplit_df = (
        tagged_df.filter(F.col(NUM_SALTS).isNull())
        .drop(NUM_SALTS)
        .withColumns(unsplit_columns)
    )
    combined_df = unsplit_df.unionByName(
        _with_range_offsets(ranged_df, amount, offset_keys)
    )
    return combined_df.repartitionById(num_partitions, _RANGE_ID)


def _with_range_offsets(
    ranged_df: DataFrame, amount: Column, offset_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    result_df = ranged_df
    for name, keys in offset_keys.items():
        window = Window.partitionBy(*keys).orderBy(_RANGE_ID)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        sums_df = ranged_df.groupBy(*keys, _RANGE_ID).agg(F.sum(amount).alias(name))
        # Only a range's first group can start in an earlier range, so at most one row per range remains.
        offsets_df = sums_df.withColumn(name, F.sum(name).over(preceding)).filter(
            F.col(name).isNotNull()
        )
        result_df = broadcast_left_join(result_df, offsets_df, [*keys, _RANGE_ID])
    return result_df.withColumns({name: F.zeroifnull(name) for name in offset_keys})
