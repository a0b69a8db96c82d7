"""Commands for SQL databases, the warehouse and file storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.storage import transfers
from tallymill.operators.layout import compact
from tallymill.sources import warehouse
from tallymill.sources.database import database_from_url
from tallymill.sources.datasets import from_rows
from tallymill.sources.files import read_files
from tallymill.sources.text import read_lines
from tallymill.streaming.store import BatchStore


def copy_table(
    spark: SparkSession,
    url: str,
    table: str,
    new_table: str,
    split_on: Sequence[str] = (),
    properties_file: str | None = None,
) -> None:
    """Copy a table to a new table in the same database, given its JDBC URL.

    --split-on specifies numeric partition columns for parallel reads. --properties-file is a JSON
    file containing an object of connection properties, such as user and password.
    """
    transfers.copy_table(
        spark, database_from_url(url, properties_file), table, new_table, split_on
    )


def join_users_and_scores(
    spark: SparkSession,
    url: str,
    users_table: str,
    scores_table: str,
    new_table: str,
    properties_file: str | None = None,
) -> None:
    """Join scores with users and write the result to a new table in the database at a JDBC URL.

    --properties-file holds a JSON object of connection properties, such as user and password.
    """
    database = database_from_url(url, properties_file)
    transfers.join_users_and_scores(
        spark, database, users_table, scores_table, new_table
    )


def sql(
    spark: SparkSession, *, statements: Sequence[str], views: Sequence[str] = ()
) -> DataFrame:
    """Run SQL statements against the catalog and file-backed views, and return the last result.

    Specify each view as NAME=FORMAT:PATH, where FORMAT is text, parquet, orc, json or csv.
    """
    tables = {}
    for view_spec in views:
        name, _, location = view_spec.partition("=")
        file_format, _, path = location.partition(":")
        is_text = file_format == "text"
        tables[name] = (
            read_lines(spark, path) if is_text else read_files(spark, path, file_format)
        )
    return warehouse.run_sql(spark, tables, statements)


def list_catalog(spark: SparkSession) -> DataFrame:
    """List the databases, tables (with their columns) and functions in the catalog."""
    return warehouse.list_catalog_objects(spark)


def read_text_table(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the bare files of a Hive text table under a schema such as "name string, age int"."""
    return warehouse.read_hive_text(spark, folder, schema)


def compact_files(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files: int,
    file_format: str = "parquet",
) -> None:
    """Compact a directory of small files into fewer files in a new directory."""
    compact(spark, source, folder, max_files, file_format)


def list_obsolete(spark: SparkSession, store: str) -> DataFrame:
    """List the obsolete paths in a stream's batch store for a retention job to delete."""
    return from_rows(
        spark, zip(BatchStore(spark, store, {}).obsolete_paths()), "path string"
    )
