"""Filter a stream by an allowlist of numbers that can be replaced while the stream runs."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.line_streams.lines import parse_keyed_numbers
from tallymill.jobs.line_streams.numbering import NumberedLines
from tallymill.operators.joins import join
from tallymill.sources.datasets import from_rows
from tallymill.streaming.live import LiveTable
from tallymill.streaming.store import BatchStore, TableSpec

_ENTRY_SCHEMA = "number int, list_no int, valid_from timestamp, valid_until timestamp"


class Allowlist:
    """Versioned allowlist stored at `path`, so late lines use the version valid at `received_at`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._store = BatchStore(
            spark, path, {"entries": TableSpec(_ENTRY_SCHEMA, snapshot=True)}
        )

    def publish(self, numbers: Iterable[int], valid_from: datetime) -> int:
        """Publish a version for lines received at or after `valid_from` and return its `list_no`.

        Lines that have already been filtered are not reprocessed.
        """
        if valid_from.tzinfo is None:
            raise ValueError("valid_from needs a time zone")
        self._store.refresh()
        batch_id = self._store.last_batch + 1
        list_no = batch_id + 1
        valid_until = F.least("valid_until", F.lit(valid_from))
        existing_df = self._store.read("entries").withColumn("valid_until", valid_until)
        entries = [(number, list_no, valid_from, None) for number in set(numbers)]
        new_df = from_rows(self._spark, entries, _ENTRY_SCHEMA)
        self._store.commit(batch_id, entries=existing_df.unionByName(new_df))
        return list_no

    def filter(self, lines: DataFrame) -> DataFrame:
        """Return each allowed line's key, number and `list_no`, using a point-in-time join."""
        parsed_df = parse_keyed_numbers(lines)
        entries = self._store.reopened().read("entries")
        received_at = F.col("received_at")
        valid_until = F.col("valid_until")
        is_active = (received_at >= F.col("valid_from")) & (
            valid_until.isNull() | (received_at < valid_until)
        )
        allowed_df = join(parsed_df, entries, ["number"]).filter(is_active)
        return allowed_df.select(*parsed_df.columns, "list_no")

    def allowed_lines(self, path: str) -> LiveTable:
        """Return a live table of allowed lines that reloads the allowlist before every batch."""
        table = TableSpec("line_id bigint, line_key string, number int, list_no int")
        return NumberedLines(self._spark, path, table, self.filter)
