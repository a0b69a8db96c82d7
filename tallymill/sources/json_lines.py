"""Field extraction and schema inference for JSON Lines data (one JSON object per line)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import json_objects
from tallymill.plans.reuse import with_columns_evaluated_once
from tallymill.sources.screening import Screened

_BLANK = r"^\s*\z"


def parse_json_lines(lines: DataFrame, **field_types: str) -> Screened:
    """Parse each line that is a JSON object into a row with the fields named in `field_types`.

    A field is null unless its value has the given type: string, bigint, double or boolean.
    Blank lines are skipped, and all other lines that are not JSON objects are rejected.
    """
    parsed = F.col("_parsed")
    fields = {
        name: json_objects.member_value(parsed, name, dtype)
        for name, dtype in field_types.items()
    }
    parsed_df = _parsed(lines.filter(~F.col("line").rlike(_BLANK))).withColumns(fields)
    return Screened(
        parsed_df, json_objects.is_object(parsed), list(field_types), lines.columns
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Return each top-level `field_name` with its inferred `field_type` and non-null count, `filled`.

    A mix of bigint and double widens to double; any other mix, or only nulls, falls back to string.
    Unlike Spark's schema inference, the fields stay in a DataFrame and are never collected.
    """
    parsed, member = F.col("_parsed"), F.col("member")
    counts_df = (
        _parsed(lines)
        .filter(json_objects.is_object(parsed))
        .select(F.explode(json_objects.distinct_members(parsed)).alias("member"))
        .groupBy(
            json_objects.member_name(member).alias("field_name"),
            json_objects.member_kind(member).alias("kind"),
        )
        .count()
    )
    dtype, num_types = F.col("kind"), F.count("kind")
    field_type = (
        F.when(num_types == 1, F.max(dtype))
        .when((num_types == 2) & F.every(dtype.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    non_nulls = F.sum(F.when(dtype.isNotNull(), F.col("count")).otherwise(0))
    return counts_df.groupBy("field_name").agg(
        field_type.alias("field_type"), non_nulls.alias("filled")
    )


def _parsed(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    first_pass_df = with_columns_evaluated_once(
        lines, _first=json_objects.parse_object(line)
    )
    parsed_with_fallback = json_objects.with_fallback_parser(F.col("_first"), line)
    return with_columns_evaluated_once(
        first_pass_df, _parsed=parsed_with_fallback
    ).drop("_first")
