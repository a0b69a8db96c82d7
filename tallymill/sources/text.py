"""Read and write text files as a `line` column, and parse delimited lines into typed columns."""

from functools import reduce
from operator import and_

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.numbers import row_index_in_partition
from tallymill.functions.parsing import parse
from tallymill.functions.text import fields
from tallymill.plans.reuse import with_columns_evaluated_once

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text from a file, directory or glob, with one row per `line`."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_lines(df: DataFrame, path: str) -> None:
    """Write the `line` column to a new directory of UTF-8 text files."""
    df.select(escape_leading_bom(F.col("line"))).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def escape_leading_bom(text: Column) -> Column:
    """Duplicate a byte order mark at the start of a task's file, since readers strip the first."""
    needs_escape = (row_index_in_partition() == 0) & text.startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), text)).otherwise(text)


def filter_valid_lines(
    df: DataFrame, is_valid: Column, strict: bool, message: str
) -> DataFrame:
    """Drop invalid lines or, if `strict`, fail with `message` followed by an offending line."""
    if strict:
        error_expr = F.raise_error(F.concat(F.lit(f"{message}: "), "line"))
        is_valid = F.when(is_valid, True).otherwise(error_expr)
    return df.filter(is_valid)


def parse_delimited(
    df: DataFrame, schema: str, separator: str, strict: bool = False
) -> DataFrame:
    """Parse each line into a new `record` struct, mapping fields to `schema` by position.

    Missing or malformed fields become null, or fail the job if `strict`. Extra fields are ignored.
    A schema with an unsupported type is rejected immediately.
    """
    types = _field_types(schema)
    values = (
        parse(F.get("_pieces", index), dtype)
        for index, dtype in enumerate(types.values())
    )
    record = F.struct(*(value.alias(name) for name, value in zip(types, values)))
    split_df = with_columns_evaluated_once(df, _pieces=fields(F.col("line"), separator))
    parsed_df = split_df.withColumn("record", record).drop("_pieces")
    if not strict:
        return parsed_df
    is_complete = reduce(and_, (F.col("record")[name].isNotNull() for name in types))
    return filter_valid_lines(
        parsed_df, is_complete, strict, f"line does not fit ({schema})"
    )


def _field_types(schema: str) -> dict[str, str]:
    try:
        struct = StructType.fromDDL(schema)
    except ParseException as error:
        raise ValueError(f"not a valid schema: {schema!r}") from error
    if not isinstance(struct, StructType) or len(set(struct.names)) < len(struct):
        raise ValueError(f"a schema needs fields with distinct names: {schema!r}")
    return {field.name: field.dataType.simpleString() for field in struct}
