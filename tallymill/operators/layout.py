"""Repartitioning and file compaction that leave the data unchanged."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rebalanced(NamedTuple):
    """Rows tagged with `source_shard` and `shard`, plus the partition counts before and after."""

    rows: DataFrame
    shards_before: int
    shards_after: int


def rebalance(df: DataFrame, shards: int) -> Rebalanced:
    """Repartition rows evenly into `shards` partitions, regardless of input skew."""
    repartitioned = df.withColumn("source_shard", F.spark_partition_id()).repartition(
        shards
    )
    tagged = repartitioned.withColumn("shard", F.spark_partition_id())
    return Rebalanced(tagged, df.rdd.getNumPartitions(), shards)


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    max_files: int,
    file_format: str = "parquet",
) -> DataFrame:
    """Compact a directory into a new one with at most `max_files` data files and return the copy.

    Files are coalesced without a shuffle, so the file count never increases.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df = spark.read.load(source_path, file_format)
    num_files = max(1, min(max_files, len(df.inputFiles())))
    df.coalesce(num_files).write.save(target_path, file_format, maxRecordsPerFile=0)
    return spark.read.load(target_path, file_format, df.schema)
