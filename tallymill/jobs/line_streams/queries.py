"""Streaming queries that process the `socket_lines` dataset to completion."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.line_streams import counts, lines
from tallymill.jobs.line_streams.allowlist import Allowlist
from tallymill.jobs.line_streams.history import PREVIOUS_AND_MAX, NumberHistory
from tallymill.operators.mergeable import SUM_AND_COUNT
from tallymill.operators.ranking import ascending, sort_and_number
from tallymill.plans.reuse import scratch_path
from tallymill.sources.datasets import load
from tallymill.sources.files import read_files
from tallymill.streaming import control
from tallymill.streaming.control import ZERO_TRIGGER_INTERVAL
from tallymill.streaming.feed import read_feed_stream
from tallymill.streaming.live import LiveTable, keyed_state_table, idempotent_sink
from tallymill.streaming.replay import MIN_DELIVERIES, Replay, TextReplay
from tallymill.streaming.sources import read_dataset_stream
from tallymill.streaming.stepping import StateFunction

TableFactory = Callable[[SparkSession, str], LiveTable]


def stream_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first two fields of each line."""
    return _run_stream_transform(spark, data_dir, lines.two_fields)


def stream_scale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's key and its number times 10, using a batch-compatible transform."""
    return _run_stream_transform(
        spark, data_dir, partial(lines.scale_numbers, factor=10)
    )


def stream_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stream to lines whose number is between 1 and 5 inclusive."""
    return _run_stream_transform(
        spark, data_dir, partial(lines.keep_listed, numbers=range(1, 6))
    )


def stream_allowlist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by an allowlist that changes from 1-5 to 6-15 after the stream's first second."""
    lines_df = load(spark, data_dir, "socket_lines")
    epoch_second = F.unix_seconds("received_at")
    first_second = lines_df.agg(F.min(epoch_second)).first()[0] or 0
    replay = Replay(lines_df, (epoch_second > first_second).cast("int"))
    allowlist = Allowlist(spark, scratch_path(spark, "allowlist"))
    allowlist.publish(range(1, 6), datetime.fromtimestamp(first_second, UTC))
    table = allowlist.allowed_lines(scratch_path(spark, "allowed-lines"))
    with control.running(table.start(replay.stream(), ZERO_TRIGGER_INTERVAL)) as query:
        replay.deliver(query)
        allowlist.publish(range(6, 16), datetime.fromtimestamp(first_second + 1, UTC))
        replay.deliver(query)
    return table.read()


def stream_custom_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from a growing feed through the custom Python streaming source."""
    replay = _build_replay(spark, data_dir)
    feed_df = read_feed_stream(spark, replay.inbox)
    base_dir = scratch_path(spark, "feed-lines")
    sink = control.to_files(f"{base_dir}/rows")
    replay.deliver()
    replay.play(
        control.start(feed_df, sink, f"{base_dir}/checkpoint", ZERO_TRIGGER_INTERVAL)
    )
    return read_files(spark, f"{base_dir}/rows", schema=feed_df.schema)


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in each five-second interval."""
    return _drain_into_table(spark, data_dir, counts.word_counts)


def stream_tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per key in five-second tumbling windows."""
    return _drain_into_table(spark, data_dir, counts.tumbling_counts)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per key in five-second windows that slide every second."""
    return _drain_into_table(spark, data_dir, counts.SlidingCounts)


def stream_sliding_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum numbers per key in five-second windows that slide every second."""
    return _drain_into_table(spark, data_dir, counts.SlidingSums)


def stream_window_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each key's per-second partial count for all five windows containing that second."""
    return _drain_into_table(spark, data_dir, counts.WindowPartials)


def stream_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keys by count per five-second window, updated as batches arrive."""
    return _replay_into_table(spark, data_dir, counts.WindowTopKeys)


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and positive numbers per key, across batches and a restart."""
    return _replay_into_table(spark, data_dir, counts.RunningCounts)


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running count per key for each line, across batches and a restart."""
    return _replay_into_table(spark, data_dir, counts.RunningTotals)


def stream_running_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running sum of `number` per key for each line, across batches and a restart."""
    return _replay_into_table(
        spark, data_dir, partial(counts.RunningTotals, amount=F.col("number"))
    )


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count numbers per key with a Python aggregator, across batches and a restart."""
    replay = _build_replay(spark, data_dir)
    table_dir = scratch_path(spark, "live-table")
    table = keyed_state_table(
        spark, table_dir, "line_key string", "number", SUM_AND_COUNT
    )
    numbers_df = lines.parse_keyed_numbers(replay.stream())
    replay.play_with_restart(lambda: table.start(numbers_df, ZERO_TRIGGER_INTERVAL))
    return table.read()


def stream_bare_text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals that a plain-text file stream sends to a sink across a restart."""
    replay = TextReplay.in_order(
        load(spark, data_dir, "socket_lines"), F.col("line_id")
    )
    table = counts.RunningTotals(
        spark, scratch_path(spark, "live-table"), with_text=True
    )
    sink = idempotent_sink(spark, scratch_path(spark, "received"), table.schema)
    replay.play_with_restart(
        lambda: table.start(replay.stream(), ZERO_TRIGGER_INTERVAL, sink.apply)
    )
    return sink.read().drop("line_id")


def stream_batch_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated window counts and full totals sent to a sink in each of three batches."""
    lines_df = load(spark, data_dir, "socket_lines")
    batch_index = F.expr(
        f"{MIN_DELIVERIES} * (place - 1) div {max(lines_df.count(), 1)}"
    )
    replay = Replay(sort_and_number(lines_df, [ascending("line_id")]), batch_index)
    table = counts.CountUpdates(spark, scratch_path(spark, "live-table"))
    sink = idempotent_sink(spark, scratch_path(spark, "received"), table.UPDATES)
    replay.play(table.start(replay.stream(), ZERO_TRIGGER_INTERVAL, sink.apply))
    return sink.read()


def stream_state_function(
    spark: SparkSession, data_dir: str, function: StateFunction = PREVIOUS_AND_MAX
) -> DataFrame:
    """Emit the key's previous and maximum number for each line, using a Python state function."""
    return _replay_into_table(
        spark, data_dir, partial(NumberHistory, function=function)
    )


def _run_stream_transform(
    spark: SparkSession, data_dir: str, transformation: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    stream_df = read_dataset_stream(spark, data_dir, "socket_lines").drop("received_at")
    return control.write_available_to_files(
        transformation(stream_df), scratch_path(spark, "stream-output")
    )


def _drain_into_table(
    spark: SparkSession, data_dir: str, table_factory: TableFactory
) -> DataFrame:
    table = table_factory(spark, scratch_path(spark, "live-table"))
    table.start(read_dataset_stream(spark, data_dir, "socket_lines")).awaitTermination()
    return table.read()


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(load(spark, data_dir, "socket_lines"), F.col("line_id"))


def _replay_into_table(
    spark: SparkSession, data_dir: str, table_factory: TableFactory
) -> DataFrame:
    replay = _build_replay(spark, data_dir)
    table = table_factory(spark, scratch_path(spark, "live-table"))
    replay.play_with_restart(
        lambda: table.start(replay.stream(), ZERO_TRIGGER_INTERVAL)
    )
    return table.read()
