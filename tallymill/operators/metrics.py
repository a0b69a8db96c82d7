"""Observed metrics, collected while a DataFrame is being written."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from tallymill.sources.datasets import from_rows


def observe_output(
    df: DataFrame, write_fn: Callable[[DataFrame], None], *metrics: Column
) -> DataFrame:
    """Write `df` with `write_fn` and return one row of named aggregates, without a second scan.

    `write_fn` should write the rows unchanged, so Spark counts each partition once. Stages before
    a further shuffle may be recomputed, and double-counted, if an executor is lost.
    """
    observation = Observation()
    write_fn(df.observe(observation, *metrics))
    schema = df.agg(*metrics).schema
    values = [observation.get[name] for name in schema.names]
    return from_rows(df.sparkSession, [values], schema.toDDL())
