"""Databases, managed tables and views in the catalog, with or without a Hive metastore."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallymill.functions.text import fields
from tallymill.plans.reuse import scratch_path
from tallymill.sources.datasets import from_rows
from tallymill.sources.folders import Folder
from tallymill.sources.screening import Screened
from tallymill.sources.text import escape_leading_bom, read_lines

# Hive text format: one line per row, this delimiter and null marker, and no quoting.
TEXT_SEPARATOR = "\x01"
TEXT_NULL = "\\N"

_HIVE_TEXT_CSV_OPTIONS = {
    "sep": TEXT_SEPARATOR,
    "nullValue": TEXT_NULL,
    # The CSV source requires quote and comment characters, so use ones that no field contains.
    "quote": "\r",
    "comment": "\n",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Read files whole, because the CSV source strips a byte order mark at the start of any split.
    "multiLine": "true",
    "lineSep": "\n",
}


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database with managed tables under `location` (default: the warehouse directory)."""
    statement = "CREATE DATABASE IDENTIFIER(:name)" + (
        " LOCATION :location" if location else ""
    )
    spark.sql(
        statement, {"name": name, "location": location and Folder(spark, location).uri}
    )


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database in the shared scratch directory and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    create_database(spark, name, scratch_path(spark, prefix))
    return name


@contextmanager
def current_database(spark: SparkSession, name: str) -> Iterator[None]:
    """Temporarily set the current database, which resolves unqualified table names, to `name`."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def create_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty managed table stored as Parquet."""
    spark.catalog.createTable(
        table, source="parquet", schema=StructType.fromDDL(schema)
    )


def create_text_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty managed table in Hive text format, with or without Hive support."""
    struct = StructType.fromDDL(schema)
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        spark.catalog.createTable(
            table, source="hive", schema=struct, fileFormat="textfile"
        )
    else:
        spark.catalog.createTable(
            table, source="csv", schema=struct, **_HIVE_TEXT_CSV_OPTIONS
        )


def read_hive_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Hive text table's data files directly, bypassing the metastore."""
    split_df = read_lines(spark, path).select(
        fields(F.col("line"), TEXT_SEPARATOR).alias("pieces")
    )
    columns = (
        F.nullif(F.get("pieces", i), F.lit(TEXT_NULL))
        .try_cast(field.dataType)
        .alias(field.name)
        for i, field in enumerate(StructType.fromDDL(schema))
    )
    return split_df.select(*columns)


def insert_into(df: DataFrame, table: str) -> None:
    """Append `df` to a table, matching columns by name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def insert_into_text_table(df: DataFrame, table: str) -> None:
    """Append `df` to a text table, preserving any byte order mark at the start of a row."""
    first_field = df.sparkSession.table(table).schema[0]
    if isinstance(first_field.dataType, StringType):
        df = df.withColumn(
            first_field.name, escape_leading_bom(F.col(first_field.name))
        )
    insert_into(df, table)


def validate_for_hive_text(df: DataFrame) -> Screened:
    """Reject rows with a string that contains a delimiter or line break, or is the null marker.

    Empty strings are first normalized to null, because readers handle them inconsistently.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    is_invalid = F.lit(False)
    for name in string_cols:
        is_invalid |= F.col(name).rlike(f"[{TEXT_SEPARATOR}\r\n]") | (
            F.col(name) == TEXT_NULL
        )
    if len(string_cols) == len(df.columns):
        # An all-whitespace row would be written as a blank line, which the CSV source skips.
        is_invalid |= F.forall(
            F.array(*string_cols), lambda text: text.rlike(r"^[\x00-\x20]+\z")
        )
    normalized_df = df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_cols}
    )
    return Screened(normalized_df, ~is_invalid.eqNullSafe(True), df.columns, df.columns)


def get_table_schemas(spark: SparkSession, database: str) -> dict[str, str]:
    """The tables of a database with their columns, as in "name string, age int"."""
    tables_df = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    )
    names = sorted(row.tableName for row in tables_df.collect() if not row.isTemporary)
    return {
        name: ", ".join(map(" ".join, spark.table(f"{database}.{name}").dtypes))
        for name in names
    }


def list_catalog_objects(
    spark: SparkSession, databases: Sequence[str] | None = None
) -> DataFrame:
    """List `databases` (all by default), their tables and all functions, one row per object."""
    existing = [row[0] for row in spark.sql("SHOW DATABASES").collect()]
    rows = []
    for database in (
        existing if databases is None else sorted(set(existing) & set(databases))
    ):
        rows.append(("database", None, database, None))
        schemas = get_table_schemas(spark, database)
        rows += [("table", database, name, schema) for name, schema in schemas.items()]
    objects_df = from_rows(
        spark, rows, "kind string, database string, name string, columns string"
    )
    functions_df = (
        spark.sql("SHOW FUNCTIONS").toDF("name").withColumn("kind", F.lit("function"))
    )
    return objects_df.unionByName(functions_df, allowMissingColumns=True)


def run_sql(
    spark: SparkSession, views: Mapping[str, DataFrame], statements: Sequence[str]
) -> DataFrame:
    """Register `views` as temp views, run the statements in order and return the last result."""
    if not statements:
        raise ValueError("there is no statement to run")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return [spark.sql(statement) for statement in statements][-1]
