"""Commands that combine and summarize keyed Parquet tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import sets
from tallymill.operators.grouping import statistics_by_key
from tallymill.operators.joins import JoinType, join
from tallymill.sources.files import read_files


def join_tables(
    spark: SparkSession,
    left: str,
    right: str,
    *,
    keys: Sequence[str],
    how: JoinType = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join two Parquet tables on the given keys, handling data skew."""
    return join(read_files(spark, left), read_files(spark, right), keys, how, null_safe)


def combine_tables(
    spark: SparkSession,
    operation: Literal["stack", "intersect", "subtract"],
    left: str,
    right: str,
) -> DataFrame:
    """Apply a set operation to the rows of two Parquet tables with the same columns."""
    operations = {
        "stack": sets.stack,
        "intersect": sets.intersect,
        "subtract": sets.subtract,
    }
    return operations[operation](read_files(spark, left), read_files(spark, right))


def key_statistics(
    spark: SparkSession, source: str, *, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the count, sum, min, max and mean of an integer column per key."""
    return statistics_by_key(read_files(spark, source), keys, value)
