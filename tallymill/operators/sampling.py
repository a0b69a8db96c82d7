"""Sampling and approximate aggregations, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_SPACE_SIZE = 1 << 32
# 2^13 HyperLogLog registers: at most 8 KB per group, and a standard error of 1.2%.
_DISTINCT_SKETCH_BITS = 13
_SKETCH_MERGE_TASKS = 256


def sample_by_key(df: DataFrame, key: Column, fraction: float, seed: int) -> DataFrame:
    """Deterministically sample a `fraction` of the keys and return all their rows.

    Keys are selected by the first 32 bits of the MD5 digest of "<seed>:<key>", so the sample is
    reproducible in any tool, and adding rows never changes whether a key is selected.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    key_hash = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.filter(key_hash < _hash_threshold(fraction))


def sample_rows(df: DataFrame, row_id: str, fraction: float, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`, using a seeded hash of its unique `row_id`.

    Unlike `DataFrame.sample`, the result does not depend on how the input is partitioned.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 32)
    return df.filter(row_hash < _hash_threshold(fraction))


def estimate_distinct(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact `row_count` and the `estimated_distinct` count per key, in bounded memory."""
    # Hash the values first, since the sketch would otherwise ignore nulls and empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(column), _DISTINCT_SKETCH_BITS)
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(sketch).alias("estimated_distinct"),
    )


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values found in at least `share` of the rows, with their `estimated_occurrences`.

    Values below half that share are never reported, and the error is less than a quarter of it.
    Tasks keep a fixed-size frequent-items sketch, so the distinct values are never shuffled.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    # A sketch that tracks k items over n values has an error below 3n / k.
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    sketches_df = (
        df.select(F.col(column).alias("item"), F.spark_partition_id().alias("task"))
        .groupBy(F.col("task") % _SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Grouping by a constant returns no rows for empty input, where a global merge would fail.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.select(
            "total", F.expr(f"inline(approx_top_k_estimate(sketch, {top_k}))")
        )
        .filter(F.col("count") >= F.col("total") * (0.75 * share))
        .select(
            F.col("item").alias(column), F.col("count").alias("estimated_occurrences")
        )
    )


def _hash_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    return math.ceil(fraction * _HASH_SPACE_SIZE)
