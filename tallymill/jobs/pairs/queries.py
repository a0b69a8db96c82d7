"""Joins, set operations and statistics over the `left_pairs` and `right_pairs` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_mean
from tallymill.jobs.pairs.amounts import (
    KEY_COLUMNS,
    bucket_by_parity,
    join_amounts,
    weight_metrics,
)
from tallymill.operators import grouping, sets
from tallymill.operators.joins import cogroup, cross_join_values
from tallymill.operators.mergeable import SUM_AND_COUNT, aggregate_by_key
from tallymill.operators.metrics import observe_output
from tallymill.plans.reuse import scratch_path
from tallymill.sources.datasets import load
from tallymill.sources.files import write_files


def pair_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the datasets on `pair_key`; null keys never match."""
    return join_amounts(*_load_pair_tables(spark, data_dir), "inner").drop("side")


def pair_join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the datasets with null-safe equality, so null keys match each other."""
    return join_amounts(
        *_load_pair_tables(spark, data_dir), "inner", null_safe=True
    ).drop("side")


def pair_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left outer join the datasets and add a `matched` flag."""
    return _with_matched_flag(join_amounts(*_load_pair_tables(spark, data_dir), "left"))


def pair_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right outer join the datasets and add a `matched` flag."""
    return _with_matched_flag(
        join_amounts(*_load_pair_tables(spark, data_dir), "right")
    )


def pair_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the datasets, with `side` indicating the source of each row."""
    return join_amounts(*_load_pair_tables(spark, data_dir), "full")


def pair_cross_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join `right_pairs` with the `partner` values 3 through 7."""
    return cross_join_values(
        load(spark, data_dir, "right_pairs"), "partner", range(3, 8)
    )


def pair_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the amounts of both datasets by key, including keys present in only one."""
    left_df, right_df = _load_pair_tables(spark, data_dir)
    return cogroup(
        {"left_amounts": left_df, "right_amounts": right_df}, KEY_COLUMNS, "amount"
    )


def pair_union_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the datasets and keep amounts above 3; the filter is pushed down to both scans."""
    return sets.stack(*_load_pair_tables(spark, data_dir)).filter(F.col("amount") > 3)


def pair_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows present in both datasets."""
    return sets.intersect(*_load_pair_tables(spark, data_dir))


def pair_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `left_pairs` that are not in `right_pairs`, preserving duplicates."""
    return sets.subtract(*_load_pair_tables(spark, data_dir))


def pair_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows of `left_pairs`."""
    return load(spark, data_dir, "left_pairs").distinct()


def keyed_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max and integer mean of `amount` per key in `left_pairs`."""
    return grouping.statistics_by_key(
        load(spark, data_dir, "left_pairs"), KEY_COLUMNS, "amount"
    )


def custom_mergeable_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer mean per key in `left_pairs` with a Python sum-and-count aggregator."""
    states_df = aggregate_by_key(
        load(spark, data_dir, "left_pairs"), KEY_COLUMNS, "amount", SUM_AND_COUNT
    )
    means_df = states_df.withColumn(
        "mean", integer_mean(F.col("total"), F.col("count"))
    )
    return means_df.withColumnRenamed("count", "amount_count")


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the amounts in `right_pairs` into one sorted array per key."""
    return grouping.collect_list_by_key(
        load(spark, data_dir, "right_pairs"), KEY_COLUMNS, "amount", "amounts"
    )


def group_values_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect sorted `left_pairs` amounts per key in pages of 1,000 to support any group size."""
    pairs_df = load(spark, data_dir, "left_pairs")
    return grouping.collect_pages_by_key(
        pairs_df, KEY_COLUMNS, "amount", "amounts", page_size=1000
    )


def smallest_two_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two smallest amounts per key in `left_pairs` as an array."""
    return grouping.smallest_list(
        load(spark, data_dir, "left_pairs"), KEY_COLUMNS, "amount", count=2
    )


def smallest_two_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two smallest amounts per key in `left_pairs` as separate rows."""
    return grouping.smallest_rows(
        load(spark, data_dir, "left_pairs"), KEY_COLUMNS, "amount", count=2
    )


def parity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the even and odd amounts in `left_pairs`, and save the labelled amounts."""
    pairs_df = load(spark, data_dir, "left_pairs")
    return bucket_by_parity(pairs_df, scratch_path(spark, "parity-buckets")).summary


def count_with_side_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate `left_pairs` row count and weights in one pass; retries cannot double-count."""
    return load(spark, data_dir, "left_pairs").agg(*weight_metrics())


def export_with_side_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `left_pairs` to files and return the observed row count and weight metrics."""
    pairs_df = load(spark, data_dir, "left_pairs")
    output_dir = scratch_path(spark, "pairs")
    return observe_output(
        pairs_df, lambda df: write_files(df, output_dir), *weight_metrics()
    )


def _load_pair_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "left_pairs"), load(spark, data_dir, "right_pairs")


def _with_matched_flag(joined_df: DataFrame) -> DataFrame:
    return joined_df.withColumn("matched", F.col("side") == "both").drop("side")
