"""Row-level batch and streaming transformations for lines containing a key and a number."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse
from tallymill.functions.text import field


def two_fields(lines: DataFrame) -> DataFrame:
    """Replace `line` with its `first_field` and `second_field` (null if missing)."""
    line = F.col("line")
    field_columns = {
        "first_field": field(line, 0, " "),
        "second_field": field(line, 1, " "),
    }
    return lines.withColumns(field_columns).drop("line")


def parse_keyed_numbers(lines: DataFrame) -> DataFrame:
    """Replace `line` with its `line_key` and `number` (null if missing or malformed)."""
    fields_df = two_fields(lines).withColumnRenamed("first_field", "line_key")
    return fields_df.withColumn("number", parse(F.col("second_field"), "int")).drop(
        "second_field"
    )


def scale_numbers(lines: DataFrame, factor: int) -> DataFrame:
    """Return each line's key, with its number multiplied by `factor` as `scaled`."""
    scaled = F.col("number").cast("bigint") * factor
    return parse_keyed_numbers(lines).withColumn("scaled", scaled).drop("number")


def keep_listed(lines: DataFrame, numbers: Iterable[int]) -> DataFrame:
    """Return the key and number of each line whose number is in `numbers`."""
    return parse_keyed_numbers(lines).filter(F.col("number").isin(list(numbers)))
