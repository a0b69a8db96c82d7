"""Transformations for DataFrames with `pair_key` and `amount` columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import choose_by_parity
from tallymill.operators.joins import join
from tallymill.sources.files import read_files

KEY_COLUMNS = ["pair_key"]


class ParityBuckets(NamedTuple):
    """Amounts labelled by `bucket`, plus each bucket's row count (`members`) and `caption`."""

    amounts: DataFrame
    summary: DataFrame


def join_amounts(
    left_df: DataFrame, right_df: DataFrame, how: str, null_safe: bool = False
) -> DataFrame:
    """Join on `pair_key`, returning the amounts as `left_amount` and `right_amount`.

    Amounts are nullable, so the `side` column indicates whether a row comes from "both" inputs
    or only from the "left" or "right" one.
    """

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *KEY_COLUMNS,
            F.col("amount").alias(f"{side}_amount"),
            F.lit(True).alias(side),
        )

    joined_df = join(
        tag_side(left_df, "left"),
        tag_side(right_df, "right"),
        KEY_COLUMNS,
        how,
        null_safe,
    )
    side = (
        F.when(F.col("right").isNull(), "left")
        .when(F.col("left").isNull(), "right")
        .otherwise("both")
    )
    return joined_df.select(
        *KEY_COLUMNS, "left_amount", "right_amount", side.alias("side")
    )


def bucket_by_parity(pairs_df: DataFrame, path: str) -> ParityBuckets:
    """Label even amounts "A" and odd ones "B"; write them to a new path, partitioned by bucket.

    Both outputs are read back from `path`, so the input is labelled only once and the result
    survives later failures, including an application crash.
    """
    bucket = choose_by_parity(F.col("amount"), "A", "B").alias("bucket")
    labelled_df = pairs_df.filter(F.col("amount").isNotNull()).select("amount", bucket)
    labelled_df.write.partitionBy("bucket").parquet(path)
    saved_df = read_files(pairs_df.sparkSession, path, schema=labelled_df.schema)
    row_count = F.count("*")
    caption = F.concat(row_count, F.lit(" rows"))
    summary_df = saved_df.groupBy("bucket").agg(
        row_count.alias("members"), caption.alias("caption")
    )
    return ParityBuckets(saved_df, summary_df)


def weight_metrics() -> list[Column]:
    """Return row count and weight aggregates, weighting even amounts 1 and odd amounts 100."""
    weight = choose_by_parity(F.col("amount"), 1, 100)
    return [
        F.count("*").alias("row_count"),
        F.count(weight).alias("weight_count"),
        F.coalesce(F.sum(weight), F.lit(0)).alias("weight_sum"),
        F.avg(weight).alias("weight_mean"),
    ]
