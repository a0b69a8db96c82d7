"""Queries over person records in the `person_lines`, `person_json` and `db_users` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.people import loading
from tallymill.operators.sets import stack
from tallymill.plans.reuse import scratch_path
from tallymill.sources.datasets import load, load_text_files
from tallymill.sources.json_lines import infer_field_types
from tallymill.sources.text import parse_delimited


def people_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load person records from text into the `text_people` view, quarantining invalid lines."""
    lines_df = load_text_files(spark, data_dir, "person_lines")
    output_dir = scratch_path(spark, "people")
    people_df = loading.publish_people(
        loading.people_from_text(lines_df), "text_people", output_dir
    )
    return people_df.select("name", "age")


def people_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load person records from JSON into the `json_people` view, quarantining invalid lines."""
    lines_df = load_text_files(spark, data_dir, "person_json")
    output_dir = scratch_path(spark, "people")
    return loading.publish_people(
        loading.people_from_json(lines_df), "json_people", output_dir
    )


def people_runtime_schema(
    spark: SparkSession, data_dir: str, schema: str = "name string, age int, sex int"
) -> DataFrame:
    """Parse every line of the text files using `schema`; missing or invalid fields become null."""
    lines_df = load_text_files(spark, data_dir, "person_lines")
    return parse_delimited(lines_df, schema, " ").select("record.*")


def people_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in `person_json` with their inferred types and non-null counts."""
    return infer_field_types(load(spark, data_dir, "person_json"))


def people_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected text and JSON lines, tagged by `source`, so they can be corrected."""
    text_df = loading.people_from_text(load(spark, data_dir, "person_lines")).rejected
    json_df = loading.people_from_json(load(spark, data_dir, "person_json")).rejected
    return stack(
        text_df.withColumn("source", F.lit("text")),
        json_df.withColumn("source", F.lit("json")),
    )


def people_sources_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each name in the text, JSON and database sources."""
    source_dfs = (
        load(spark, data_dir, name)
        for name in ("person_lines", "person_json", "db_users")
    )
    return loading.reconcile_names(*source_dfs)
