"""Parse, publish and reconcile person records (name and age) from multiple sources."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.text import field
from tallymill.operators.sets import stack
from tallymill.sources.json_lines import parse_json_lines
from tallymill.sources.screening import Screened
from tallymill.sources.text import parse_delimited

logger = logging.getLogger(__name__)


def people_from_text(lines: DataFrame) -> Screened:
    """Parse lines such as "Ada 36" into `name`, `age` and a `person` struct containing both.

    Lines whose second field is missing or not an integer are rejected.
    """
    parsed_df = parse_delimited(lines, "name string, age int", " ")
    people_df = parsed_df.select(
        *lines.columns, "record.*", F.col("record").alias("person")
    )
    return Screened(
        people_df, F.col("age").isNotNull(), ["name", "age", "person"], lines.columns
    )


def people_from_json(lines: DataFrame) -> Screened:
    """Parse `name` and `age` from each JSON object; missing or wrongly typed fields become null."""
    return parse_json_lines(lines, name="string", age="bigint")


def publish_people(people: Screened, view_name: str, path: str) -> DataFrame:
    """Write accepted and rejected rows to `path`, and register the accepted rows as a temp view."""
    accepted_df = people.save(path).accepted
    accepted_df.createOrReplaceTempView(view_name)
    logger.info(
        "view %s has the schema %s", view_name, accepted_df.schema.simpleString()
    )
    return accepted_df.sparkSession.table(view_name)


def reconcile_names(
    text_df: DataFrame, json_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    """Count the rows per non-empty name in each of the three sources."""
    sources = {
        "text_rows": text_df.select(field(F.col("line"), 0, " ").alias("name")),
        "json_rows": people_from_json(json_df).accepted,
        "db_rows": users_df,
    }
    tagged_dfs = (
        df.select("name", F.lit(tag).alias("source")) for tag, df in sources.items()
    )
    count_exprs = (F.count_if(F.col("source") == tag).alias(tag) for tag in sources)
    return (
        stack(*tagged_dfs).filter(F.col("name") != "").groupBy("name").agg(*count_exprs)
    )
