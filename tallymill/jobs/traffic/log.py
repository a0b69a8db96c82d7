"""Access log parsing, validation and ingestion into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import parse
from tallymill.functions.periods import period_start
from tallymill.functions.text import field, fields
from tallymill.operators.sampling import sample_by_key
from tallymill.plans.reuse import with_columns_evaluated_once
from tallymill.sources.folders import Folder
from tallymill.sources.screening import ACCEPTED_FOLDER, Screened
from tallymill.sources.text import filter_valid_lines

# The tab-separated fields of a line, in order, with their types.
LOG_FIELDS = {
    "ip": "string",
    "region": "string",
    "day": "date",
    "time_ms": "bigint",
    "user_id": "bigint",
    "site": "string",
    "action": "string",
}
_MIN_PAGE_VIEW_FIELDS = 6
_EPOCH_MILLIS_PATTERN = "[0-9]{1,13}"


def parse_page_views(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add the log fields as unvalidated string columns.

    Lines with no site field are not page views. They are dropped, or fail the job if `strict`.
    """
    parsed = _with_fields(lines)
    has_site = F.col("field_count") >= _MIN_PAGE_VIEW_FIELDS
    return filter_valid_lines(parsed, has_site, strict, "log line has no site").drop(
        "field_count"
    )


def dated(views: DataFrame) -> DataFrame:
    """Parse `day` as a date, dropping page views where it is invalid."""
    raw = views.withColumnRenamed("day", "day_text")
    parsed = with_columns_evaluated_once(raw, day=parse(F.col("day_text"), "date"))
    return parsed.filter(F.col("day").isNotNull()).drop("day_text")


def parse_event_time(views: DataFrame) -> DataFrame:
    """Parse `time_ms` as epoch milliseconds, dropping page views where it is invalid."""
    raw = views.withColumnRenamed("time_ms", "time_text")
    parsed = with_columns_evaluated_once(
        raw, time_ms=parse(F.col("time_text"), "bigint", _EPOCH_MILLIS_PATTERN)
    )
    return parsed.filter(F.col("time_ms").isNotNull()).drop("time_text")


def hourly(views: DataFrame) -> DataFrame:
    """Add `hour_start`, the event time truncated to the UTC hour, dropping invalid times."""
    return parse_event_time(views).withColumn(
        "hour_start", period_start(F.timestamp_millis("time_ms"), 3600)
    )


def sample_visitors(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all page view lines for a seeded `fraction` of IPs, parsing only sampled lines."""
    sampled = sample_by_key(lines, field(F.col("line"), 0, "\t"), fraction, seed)
    return parse_page_views(sampled).select(*lines.columns)


def validate_lines(lines: DataFrame) -> Screened:
    """Split lines into valid typed records and rejected lines with their first validation error.

    An empty user id is allowed and becomes null. String fields are not validated.
    """
    typed = F.struct(
        *(parse(F.col(name), dtype).alias(name) for name, dtype in LOG_FIELDS.items())
    )
    reason = (
        F.when(F.col("field_count") != len(LOG_FIELDS), "wrong number of fields")
        .when(F.col("typed.day").isNull(), "bad day")
        .when(F.col("typed.time_ms").isNull(), "bad time")
        .when(F.col("typed.user_id").isNull() & (F.col("user_id") != ""), "bad user id")
    )
    parsed = with_columns_evaluated_once(_with_fields(lines), typed=typed)
    validated = parsed.select("typed.*", "line", reason.alias("reason"))
    return Screened(
        validated, F.col("reason").isNull(), list(LOG_FIELDS), ["line", "reason"]
    )


def ingest(lines: DataFrame, table: str, location: str) -> Screened:
    """Write valid lines to a new table partitioned by day, and quarantine the rest.

    Both outputs are written under the new directory `location`. Returns the saved records.
    """
    spark = lines.sparkSession
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    stored = validate_lines(lines).save(location, partition_by=["day"])
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({stored.accepted.schema.toDDL()}) "
        "USING parquet PARTITIONED BY (day) LOCATION :location",
        {
            "table": table,
            "location": Folder(spark, f"{location}/{ACCEPTED_FOLDER}").uri,
        },
    )
    spark.catalog.recoverPartitions(table)
    return stored


def _with_fields(lines: DataFrame) -> DataFrame:
    tokenized = with_columns_evaluated_once(lines, pieces=fields(F.col("line"), "\t"))
    field_cols = {name: F.get("pieces", index) for index, name in enumerate(LOG_FIELDS)}
    return tokenized.withColumns({**field_cols, "field_count": F.size("pieces")}).drop(
        "pieces"
    )
