"""Sink configuration and lifecycle management for streaming queries."""

import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.sources.files import read_files

Sink = Callable[[DataStreamWriter], DataStreamWriter]

ZERO_TRIGGER_INTERVAL = "0 seconds"

_POLL_SECONDS = 0.02


def to_files(path: str, file_format: str = "parquet") -> Sink:
    """Return a sink that appends to `path`. Spark's metadata log deduplicates replayed batches."""
    return lambda writer: writer.format(file_format).option("path", path)


def to_console(num_rows: int = 10) -> Sink:
    """Return a sink that prints the first `num_rows` rows of each batch."""
    return lambda writer: writer.format("console").options(
        numRows=num_rows, truncate=False
    )


def to_callback(handler: Callable[[DataFrame, int], None]) -> Sink:
    """Return a `foreachBatch` sink. After a failure, `handler` may receive the last batch again."""
    return lambda writer: writer.foreachBatch(handler)


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint` and triggers every `interval`.

    Without an interval, the query processes all available input and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return sink(writer.trigger(**trigger)).start()


def write_available_to_files(stream_df: DataFrame, path: str) -> DataFrame:
    """Append the currently available rows under `path` and return all rows stored there."""
    start(stream_df, to_files(f"{path}/rows"), f"{path}/checkpoint").awaitTermination()
    return read_files(stream_df.sparkSession, f"{path}/rows", schema=stream_df.schema)


def await_first_batch(query: StreamingQuery) -> None:
    """Wait until a newly started query completes a batch or terminates."""
    while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
        pass


def await_event(query: StreamingQuery, event: threading.Event) -> None:
    """Wait until `event` is set or the query terminates."""
    while not event.is_set() and not query.awaitTermination(_POLL_SECONDS):
        pass


def stop_gracefully(query: StreamingQuery) -> None:
    """Stop the query after the current batch, leaving pending input for the next run."""
    last_batch = _last_completed_batch(query)
    while (
        query.status["isTriggerActive"] and _last_completed_batch(query) == last_batch
    ):
        if query.awaitTermination(_POLL_SECONDS):
            break
    query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield a started query and stop it gracefully on exit."""
    try:
        yield query
    finally:
        stop_gracefully(query)


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop_gracefully(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _last_completed_batch(query: StreamingQuery) -> tuple[int, str] | None:
    progress = query.lastProgress
    return None if progress is None else (progress["batchId"], progress["timestamp"])
