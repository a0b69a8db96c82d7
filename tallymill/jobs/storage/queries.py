"""Queries that move datasets through databases, warehouse tables and files.

Each run uses its own tables and directories. The database connection comes from the session
config; see `database_from_config`.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.people.loading import people_from_json
from tallymill.operators.layout import compact, rebalance
from tallymill.operators.lookup import Connection, enrich
from tallymill.operators.sets import stack
from tallymill.plans.reuse import scratch_path
from tallymill.sources import warehouse
from tallymill.sources.database import Database, database_from_config
from tallymill.sources.datasets import SCHEMAS, from_rows, load
from tallymill.sources.files import read_files, write_files
from tallymill.sources.sorted_table import write_sorted_table

# Pre-aggregate each side to one row per name so that common names cause no join fan-out.
STUDENT_REPORT_STATEMENTS = (
    """
    CREATE OR REPLACE TEMPORARY VIEW mentions AS
    SELECT word AS name, count(*) AS mentions
    FROM lines LATERAL VIEW explode(split(line, ' ')) AS word GROUP BY word
    """,
    """
    SELECT name, scores, best_score, oldest_age, coalesce(mentions, 0) AS mentions
    FROM (SELECT name, count(score) AS scores, max(score) AS best_score FROM scores GROUP BY name)
    LEFT JOIN (SELECT name, max(age) AS oldest_age FROM people GROUP BY name) USING (name)
    LEFT JOIN mentions USING (name)
    """,
)

logger = logging.getLogger(__name__)


def database_row_lookup(
    spark: SparkSession, data_dir: str, connect: Callable[[], Connection] | None = None
) -> DataFrame:
    """Enrich each score with the user's name and age, looked up by id in an external store.

    If `connect` is omitted, the store is a sorted copy of the users in the shared directory.
    Scores are then range-partitioned by id so that each task reads only part of that copy.
    """
    scores = load(spark, data_dir, "db_scores")
    if connect is None:
        connect = write_sorted_table(
            load(spark, data_dir, "db_users"), scratch_path(spark, "users")
        )
        with_partition_id = scores.withColumn("origin", F.spark_partition_id())
        scores = with_partition_id.orderBy("id", "origin").drop("origin")
    return enrich(scores, "id", connect, "name string, age int")


def warehouse_database_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table by unqualified name in each of two databases and summarize the catalog."""
    table_specs = {
        "first": ("table01", "db_users"),
        "second": ("table02", "class_scores"),
    }
    databases = {
        role: warehouse.create_scratch_database(spark, role) for role in table_specs
    }
    for role, (table, dataset) in table_specs.items():
        with warehouse.current_database(spark, databases[role]):
            warehouse.create_table(spark, table, "name string")
            warehouse.insert_into(load(spark, data_dir, dataset), table)

    catalog_objects = warehouse.list_catalog_objects(
        spark, list(databases.values())
    ).collect()
    logger.info(
        "the catalog has %d functions",
        sum(obj.kind == "function" for obj in catalog_objects),
    )
    role_by_database = {database: role for role, database in databases.items()}
    summaries = (
        spark.table(f"{obj.database}.{obj.name}").select(
            F.lit(role_by_database[obj.database]).alias("database_role"),
            F.lit(obj.name).alias("table_name"),
            F.lit(obj.columns).alias("column_list"),
            F.count("*").alias("row_count"),
        )
        for obj in catalog_objects
        if obj.kind == "table"
    )
    return stack(*summaries)


def warehouse_save_and_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save score ids and user names as tables, insert three more ids, and return their union."""
    with warehouse.current_database(
        spark, warehouse.create_scratch_database(spark, "saved")
    ):
        load(spark, data_dir, "db_scores").select("id").write.saveAsTable(
            "ids", "parquet"
        )
        warehouse.insert_into(from_rows(spark, [(3,), (6,), (7,)], "id bigint"), "ids")
        load(spark, data_dir, "db_users").select("name").write.saveAsTable(
            "names", "parquet"
        )
        ids, names = (
            spark.table(table).select(F.lit(table).alias("table_role"), "*")
            for table in ("ids", "names")
        )
    return ids.unionByName(names, allowMissingColumns=True)


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = STUDENT_REPORT_STATEMENTS,
) -> DataFrame:
    """Run SQL statements against the `people`, `lines` and `scores` views and return the result.

    The default statements report each student's scores, age and number of mentions in the text.
    """
    views = {
        "people": people_from_json(load(spark, data_dir, "person_json")).accepted,
        "lines": load(spark, data_dir, "text_lines"),
        "scores": load(spark, data_dir, "class_scores"),
    }
    return warehouse.run_sql(spark, views, statements)


def users_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users to CSV and read them back with their declared schema."""
    output_path = scratch_path(spark, "users-csv")
    write_files(load(spark, data_dir, "db_users"), output_path, "csv")
    return read_files(spark, output_path, "csv", SCHEMAS["db_users"])


def scores_orc_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class scores to ORC and read them back with the embedded schema."""
    output_path = scratch_path(spark, "scores-orc")
    write_files(load(spark, data_dir, "class_scores"), output_path, "orc")
    return read_files(spark, output_path, "orc")


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the temperature lines to at least eight files, then compact them into three."""
    lines = load(spark, data_dir, "temperature_lines")
    small_files_path = scratch_path(spark, "small-files")
    write_files(
        lines.repartition(max(8, lines.rdd.getNumPartitions())), small_files_path
    )
    return compact(
        spark, small_files_path, scratch_path(spark, "compacted"), max_files=3
    )


def rebalance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the text lines evenly across three shards, reporting their old and new shards."""
    result = rebalance(load(spark, data_dir, "text_lines"), shards=3)
    logger.info(
        "rebalanced %d shards into %d", result.shards_before, result.shards_after
    )
    return result.rows


def _upload_dataset(
    spark: SparkSession, data_dir: str, database: Database, dataset: str
) -> str:
    table = f"{dataset}_{uuid.uuid4().hex[:12]}"
    database.create_table(load(spark, data_dir, dataset), table)
    return table
