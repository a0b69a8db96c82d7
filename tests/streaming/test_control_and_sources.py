import os
import signal
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.sources.datasets import SCHEMAS, dataset_path
from tallymill.streaming import control
from tallymill.streaming.feed import read_feed_stream
from tallymill.streaming.replay import Replay
from tallymill.streaming.sources import read_dataset_stream, read_line_stream
from tallymill.streaming.windows import sliding_totals
from tests.helpers import utc_timestamp, row_multiset, collect_rows, write_text


@pytest.fixture
def slow_query(spark, folder):
    """Yield a query with a micro-batch in progress and a list of row counts for completed batches."""
    batch_started = threading.Event()
    batch_row_counts = []

    def process_batch(batch_df, batch_id):
        batch_started.set()
        time.sleep(1.5)
        batch_row_counts.append(batch_df.count())

    stream = read_line_stream(spark, write_text(folder("inbox/1.txt"), "a", "b"))
    query = control.start(
        stream, control.to_callback(process_batch), folder("checkpoint"), "1 hour"
    )
    assert batch_started.wait(60)
    yield query, batch_row_counts
    query.stop()


def test_graceful_stop_finishes_running_batch(slow_query):
    query, batch_row_counts = slow_query
    control.stop_gracefully(query)
    assert (batch_row_counts, query.isActive, query.exception()) == ([2], False, None)


def test_sigterm_stops_query_gracefully(slow_query):
    query, batch_row_counts = slow_query
    previous_handler = signal.getsignal(signal.SIGTERM)
    threading.Timer(0.3, os.kill, (os.getpid(), signal.SIGTERM)).start()
    control.run_until_stopped(query)
    assert (batch_row_counts, query.isActive) == ([2], False)
    assert signal.getsignal(signal.SIGTERM) == previous_handler


def test_write_available_to_files_appends_only_new_data_on_rerun(spark, folder):
    stream = read_line_stream(spark, write_text(folder("inbox/1.txt"), "a")).select(
        "line"
    )
    control.write_available_to_files(stream, folder("out"))
    write_text(folder("inbox/2.txt"), "a", "")
    assert row_multiset(control.write_available_to_files(stream, folder("out"))) == {
        ("a",): 2,
        ("",): 1,
    }


def test_late_arriving_file_with_old_mtime_is_read(spark, folder):
    stream = read_line_stream(spark, write_text(folder("inbox/new.txt"), "new")).select(
        "line"
    )
    control.write_available_to_files(stream, folder("out"))
    write_text(folder("inbox/old.txt"), "old")
    os.utime(folder("inbox/old.txt"), (86400, 86400))
    assert row_multiset(control.write_available_to_files(stream, folder("out"))) == {
        ("new",): 1,
        ("old",): 1,
    }


def test_dataset_stream_reads_directory_of_files(spark, table, folder):
    pairs_df = table(SCHEMAS["left_pairs"], [("a", 1), ("b", 2)])
    pairs_df.write.parquet(dataset_path(folder("data"), "left_pairs"))
    stream = read_dataset_stream(spark, folder("data"), "left_pairs")
    assert row_multiset(
        control.write_available_to_files(stream, folder("out"))
    ) == row_multiset(pairs_df)


def test_socket_and_file_streams_have_same_schema(spark, folder):
    socket_stream = read_line_stream(spark, "socket://feed.example:9999")
    file_stream = read_line_stream(spark, write_text(folder("inbox/1.txt")))
    assert socket_stream.isStreaming
    assert (
        socket_stream.dtypes
        == file_stream.dtypes
        == [("received_at", "timestamp"), ("line", "string")]
    )


def test_replay_preserves_batch_order_across_restart(spark, folder):
    replay = Replay.in_order(spark.range(9).repartition(4), F.col("id"))
    batches = {}

    def capture_batch(batch_df, batch_id):
        batches[batch_id] = sorted(row_id for (row_id,) in collect_rows(batch_df))

    sink = control.to_callback(capture_batch)
    checkpoint = folder("checkpoint")
    replay.play_with_restart(
        lambda: control.start(
            replay.stream(), sink, checkpoint, control.ZERO_TRIGGER_INTERVAL
        )
    )
    assert batches == {0: [0, 1, 2], 1: [3, 4, 5], 2: [6, 7, 8]}


def test_replay_uses_more_batches_for_larger_input(spark):
    replay = Replay.in_order(spark.range(2**31 - 50, 2**31 + 50), F.col("id"), size=100)
    assert replay.waiting == list(range(8))


def test_feed_resumes_after_last_processed_segment(spark, tmp_path, folder):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def add_segment(name, line_id):
        row = {
            "line": [" é "],
            "line_id": [line_id],
            "received_at": [utc_timestamp(0.000001)],
        }
        pq.write_table(pa.table(row), feed_dir / name)

    add_segment("001.parquet", 1)
    add_segment("_unfinished.parquet", 99)
    control.write_available_to_files(
        read_feed_stream(spark, str(feed_dir)), folder("out")
    )
    add_segment("002.parquet", 2)
    result_df = control.write_available_to_files(
        read_line_stream(spark, f"feed:{feed_dir}"), folder("out")
    )

    assert row_multiset(result_df) == row_multiset(
        (line_id, utc_timestamp(0.000001), " é ") for line_id in (1, 2)
    )


def test_out_of_order_segment_is_not_silently_skipped(spark, tmp_path, folder):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    def add_segments_and_ingest(*segment_ids):
        for segment_id in segment_ids:
            row = {
                "line_id": [segment_id],
                "received_at": [utc_timestamp(0)],
                "line": [""],
            }
            pq.write_table(pa.table(row), feed_dir / f"{segment_id}.parquet")
        return control.write_available_to_files(
            read_feed_stream(spark, str(feed_dir)), folder("out")
        )

    add_segments_and_ingest(1, 3)
    with pytest.raises(StreamingQueryException, match="out of order"):
        add_segments_and_ingest(2, 4)
    (feed_dir / "2.parquet").rename(feed_dir / "5.parquet")
    assert row_multiset(add_segments_and_ingest().select("line_id")) == row_multiset(
        zip([1, 2, 3, 4])
    )


@pytest.mark.parametrize(("seconds", "slide"), [(5, 1), (6, 2), (3, 3)])
def test_sliding_totals_match_builtin_sliding_windows(table, seconds, slide):
    rows = [
        (utc_timestamp(n * 0.7 - 9), n % 3, n % 5 - 2)
        for n in range(60)
        if not 20 < n < 35
    ]
    df = table("time timestamp, key int, amount int", rows)
    window = F.window("time", f"{seconds} seconds", f"{slide} seconds")
    expected_df = df.groupBy(window["start"], "key").sum("amount")
    totals_df = sliding_totals(
        df, "time", ["key"], seconds, slide, total=F.col("amount")
    )
    assert row_multiset(totals_df) == row_multiset(expected_df)
