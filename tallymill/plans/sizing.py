"""Size checks that read Spark's statistics and settings, without running a job."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= _broadcast_threshold(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether the average shuffle partition of `df` is within the broadcast join threshold.

    If so, `df` can be the in-memory build side of a shuffled hash join, which avoids a sort.
    """
    spark = df.sparkSession
    return estimated_bytes(df) <= _broadcast_threshold(spark) * shuffle_partitions(
        spark
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
