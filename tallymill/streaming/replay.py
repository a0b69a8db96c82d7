"""Backfill a streaming job by replaying an archived table in batches."""

import math
from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.plans.reuse import scratch_path
from tallymill.plans.sizing import estimated_bytes
from tallymill.sources.folders import Folder
from tallymill.sources.text import write_lines
from tallymill.streaming.control import running
from tallymill.streaming.sources import (
    MAX_BYTES_PER_BATCH,
    read_file_stream,
    read_text_stream,
)

MIN_DELIVERIES = 3
MAX_DELIVERIES = 1000


def delivery_boundaries(
    rows: DataFrame, order_col: Column, count: int = MIN_DELIVERIES
) -> list[int]:
    """Return values of the integer `order_col` that split `rows` into `count` similar-size batches."""
    if count < 2:
        return []
    quantiles = [i / count for i in range(1, count)]
    return (
        rows.agg(F.percentile_approx(order_col, quantiles, 100 * count)).first()[0]
        or []
    )


class Replay:
    """Stages rows in numbered batches and moves them to a landing directory (`inbox`) on demand.

    Each batch is moved as one directory, so it arrives atomically if renames are atomic. On object
    stores they are not, so only deliver there while no order-sensitive job is running.
    """

    def __init__(self, rows: DataFrame, batch_number: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._held = scratch_path(self._spark, "held-deliveries")
        rows.withColumn("delivery", batch_number).write.partitionBy("delivery").parquet(
            self._held
        )
        partition_dirs = Folder(self._spark, self._held).names()
        self.waiting = sorted(
            int(name.removeprefix("delivery=")) for name in partition_dirs
        )
        self._inbox = Folder(self._spark, scratch_path(self._spark, "inbox"))
        self._inbox.create()

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_col: Column, size: int = MAX_BYTES_PER_BATCH
    ) -> Self:
        """Split by the integer `order_col`, targeting one batch per `size` bytes (at least three)."""
        count = min(
            MAX_DELIVERIES, max(MIN_DELIVERIES, math.ceil(estimated_bytes(rows) / size))
        )
        boundaries = F.lit(delivery_boundaries(rows, order_col, count))
        return cls(
            rows, F.size(F.filter(boundaries, lambda boundary: order_col > boundary))
        )

    @property
    def inbox(self) -> str:
        """The URI of the landing directory, where batch names sort in arrival order."""
        return self._inbox.uri

    def stream(self) -> DataFrame:
        """Stream the delivered rows. A batch is never split, because its files are unordered."""
        return read_file_stream(self._spark, self.inbox, self._schema, max_bytes=None)

    def deliver(self, query: StreamingQuery | None = None) -> None:
        """Move the next staged batch, if any, to `inbox` and wait for `query` to process it."""
        if self.waiting:
            number = self.waiting.pop(0)
            self._inbox.move_in(
                self._packed(f"{self._held}/delivery={number}"), f"{number:012d}"
            )
        if query is not None:
            query.processAllAvailable()

    def play(self, query: StreamingQuery) -> None:
        """Replay each remaining batch as a separate micro-batch, then stop the running query."""
        with running(query):
            query.processAllAvailable()
            while self.waiting:
                self.deliver(query)

    def play_with_restart(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Like `play`, but stop and restart the query after the first batch."""
        with running(start_query()) as query:
            self.deliver(query)
        self.deliver()
        self.play(start_query())

    def _packed(self, staged_path: str) -> str:
        """Return the directory to deliver for the batch at `staged_path`."""
        return staged_path


class TextReplay(Replay):
    """A replay that delivers only the `line` column, as plain text files."""

    def stream(self) -> DataFrame:
        return read_text_stream(self._spark, self.inbox)

    def _packed(self, staged_path: str) -> str:
        text_path = scratch_path(self._spark, "text-delivery")
        write_lines(
            self._spark.read.schema(self._schema).parquet(staged_path), text_path
        )
        return text_path
