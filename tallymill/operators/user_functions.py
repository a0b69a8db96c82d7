"""Vectorized Python UDFs that process Arrow batches instead of single rows."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def register_scalar(
    spark: SparkSession, name: str, function: Callable[..., pa.Array], return_type: str
) -> None:
    """Register `function` as a SQL UDF that maps one Arrow array per argument to a result array."""
    spark.udf.register(name, F.arrow_udf(function, return_type))


def flat_map(
    df: DataFrame,
    column: str,
    function: Callable[[pa.Array], pa.Array],
    alias: str,
    element_type: str,
) -> DataFrame:
    """Map `column` to lists with `function` and explode each list into zero or more rows.

    `column` is replaced by the element, `alias`, and its zero-based position, `<alias>_no`. Only
    `column` is sent to Python.
    """
    array_udf = F.arrow_udf(function, f"array<{element_type}>")
    other_columns = [name for name in df.columns if name != column]
    return df.select(
        *other_columns, F.posexplode(array_udf(column)).alias(f"{alias}_no", alias)
    )
