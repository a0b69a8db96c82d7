"""Commands for line streams from socket://HOST:PORT, feed:LOCATION or a directory of text files."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.line_streams import counts
from tallymill.jobs.line_streams.history import NumberHistory
from tallymill.jobs.line_streams.lines import two_fields
from tallymill.streaming import control
from tallymill.streaming.sources import read_line_stream

_TABLES = {
    "words": counts.word_counts,
    "tumbling": counts.tumbling_counts,
    "sliding": counts.SlidingCounts,
    "sliding-sums": counts.SlidingSums,
    "partials": counts.WindowPartials,
    "top-keys": counts.WindowTopKeys,
    "running-counts": counts.RunningCounts,
    "running-totals": counts.RunningTotals,
    "text-totals": partial(counts.RunningTotals, with_text=True),
    "updates": counts.CountUpdates,
    "history": NumberHistory,
}
TableKind = Literal[*_TABLES]


def parse_lines(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    folder: str | None = None,
    interval: str = "5 seconds",
    drain: bool = False,
) -> StreamingQuery:
    """Split each line of a stream into two fields and write each batch to the console or files.

    The source is socket://HOST:PORT, feed:LOCATION or a directory monitored for text files.
    """
    sink = control.to_files(folder) if folder else control.to_console()
    parsed_df = two_fields(read_line_stream(spark, source))
    return control.start(parsed_df, sink, checkpoint, None if drain else interval)


def count_lines(
    spark: SparkSession,
    kind: TableKind,
    source: str,
    store: str,
    show: bool = False,
    interval: str = "1 second",
    drain: bool = False,
) -> StreamingQuery:
    """Maintain a table of counts over a stream of lines.

    The source is socket://HOST:PORT, feed:LOCATION or a directory monitored for text files.
    Lines without IDs are numbered in read order. --show prints each batch's updates.
    """
    table = _TABLES[kind](spark, store)
    on_update = (lambda updates, _: updates.show(truncate=False)) if show else None
    return table.start(
        read_line_stream(spark, source), None if drain else interval, on_update
    )


def read_line_counts(spark: SparkSession, kind: TableKind, store: str) -> DataFrame:
    """Read the table maintained by count-lines."""
    return _TABLES[kind](spark, store).read()
