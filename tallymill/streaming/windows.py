"""Time-window aggregations per key, over a table or a single micro-batch.

Measures are columns to sum, with `lit(1)` for a count, so partial aggregates from separate batches
can be merged by summing them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.periods import window_starts


def tumbling_totals(
    rows: DataFrame, time: str, keys: Sequence[str], seconds: int, **measures: Column
) -> DataFrame:
    """Sum `measures` per `window_start` and key over tumbling windows."""
    window = F.window(time, f"{seconds} seconds")
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    totals_df = rows.groupBy(window, *keys).agg(*sums)
    return totals_df.select(
        F.col("window.start").alias("window_start"), *keys, *measures
    )


def explode_sliding_windows(slide_df: DataFrame, seconds: int, slide: int) -> DataFrame:
    """Emit each row once per window containing its `batch_start`, adding `window_start`."""
    starts = window_starts(F.col("batch_start"), seconds, slide)
    return slide_df.select(F.explode(starts).alias("window_start"), "*")


def sliding_totals(
    rows: DataFrame,
    time: str,
    keys: Sequence[str],
    seconds: int,
    slide: int,
    **measures: Column,
) -> DataFrame:
    """Sum `measures` per `window_start` and key over windows of `seconds` starting every `slide`.

    Rows are pre-aggregated once per slide interval, and windows are built from those partial sums.
    """
    slide_df = tumbling_totals(rows, time, keys, slide, **measures)
    slide_df = slide_df.withColumnRenamed("window_start", "batch_start")
    sums = (F.sum(name).alias(name) for name in measures)
    return (
        explode_sliding_windows(slide_df, seconds, slide)
        .groupBy("window_start", *keys)
        .agg(*sums)
    )
