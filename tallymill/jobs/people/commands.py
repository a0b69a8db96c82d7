"""Commands that parse the text or JSON files at `source` into typed tables."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.people import loading
from tallymill.sources.json_lines import infer_field_types
from tallymill.sources.text import parse_delimited, read_lines


def load_people(
    spark: SparkSession, layout: Literal["text", "json"], source: str, folder: str
) -> None:
    """Load person records from space-delimited text or JSON Lines, quarantining invalid lines.

    Writes Parquet to a new directory, partitioned into outcome=accepted and outcome=rejected.
    """
    parser = {"text": loading.people_from_text, "json": loading.people_from_json}[
        layout
    ]
    loading.publish_people(parser(read_lines(spark, source)), "people", folder)


def parse_text(
    spark: SparkSession,
    source: str,
    schema: str,
    separator: str = " ",
    strict: bool = False,
) -> DataFrame:
    """Parse delimited text by a schema such as "name string, age int"."""
    return parse_delimited(read_lines(spark, source), schema, separator, strict).select(
        "record.*"
    )


def infer_json_fields(spark: SparkSession, source: str) -> DataFrame:
    """List the fields in JSON Lines files with their inferred types and non-null counts."""
    return infer_field_types(read_lines(spark, source))
