from dataclasses import replace
from functools import partial
from typing import get_args

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.jobs.line_streams import commands, counts
from tallymill.jobs.line_streams.allowlist import Allowlist
from tallymill.jobs.line_streams.history import PREVIOUS_AND_MAX, NumberHistory
from tallymill.jobs.line_streams.lines import parse_keyed_numbers, scale_numbers
from tallymill.jobs.line_streams.queries import stream_bare_text_totals
from tallymill.operators.mergeable import SUM_AND_COUNT
from tallymill.sources.datasets import SCHEMAS
from tallymill.streaming import control
from tallymill.streaming.live import keyed_state_table, idempotent_sink
from tallymill.streaming.sources import read_file_stream, read_text_stream
from tests.helpers import (
    utc_timestamp,
    row_multiset,
    delete_last_commit,
    collect_rows,
    run_duckdb,
    write_text,
)

LINES_SCHEMA = SCHEMAS["socket_lines"]


@pytest.fixture
def stream(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return read_file_stream(spark, str(tmp_path / "inbox"), LINES_SCHEMA)


@pytest.fixture
def send(table, folder):
    """Return a function that appends a file of (line ID, epoch second, line) rows to the stream."""

    def send(*records):
        df = table(
            LINES_SCHEMA,
            [
                (line_id, utc_timestamp(second), line)
                for line_id, second, line in records
            ],
        )
        df.coalesce(1).write.parquet(folder("inbox"), mode="append")

    return send


def make_timed_lines(first, last):
    """Generate one "x n" and two "y n" lines at second n - 1, for n from `first` through `last`."""
    return [
        (3 * n + index, n - 1, f"{key} {n}")
        for n in range(first, last + 1)
        for index, key in enumerate("xyy")
    ]


@pytest.mark.parametrize(
    ("table_at", "rows_of_x"),
    [
        (
            counts.tumbling_counts,
            [(utc_timestamp(0), "x", 5), (utc_timestamp(5), "x", 5)],
        ),
        (
            counts.SlidingCounts,
            [(utc_timestamp(s), "x", min(s + 5, 5, 10 - s)) for s in range(-4, 10)],
        ),
        (counts.RunningCounts, [("x", 10, 10)]),
        (counts.RunningTotals, [(3 * n, "x", n) for n in range(1, 11)]),
    ],
)
def test_restart_after_crash_processes_records_exactly_once(
    spark, stream, send, folder, table_at, rows_of_x
):
    send(*make_timed_lines(1, 3))
    table_at(spark, folder("table")).start(stream).awaitTermination()
    delete_last_commit(folder("table/checkpoint"))
    send(*make_timed_lines(4, 10))
    table_at(spark, folder("table")).start(stream).awaitTermination()

    assert row_multiset(
        table_at(spark, folder("table")).read().filter("line_key = 'x'")
    ) == row_multiset(rows_of_x)


def test_resume_fails_when_checkpoint_is_missing(spark, table, stream, folder):
    window_table = counts.tumbling_counts(spark, folder("table"))
    window_table.apply(table(LINES_SCHEMA, [(1, utc_timestamp(0), "k")]), 0)
    with pytest.raises(ValueError, match="checkpoint is missing"):
        window_table.start(stream)


def test_every_known_key_is_published_after_each_batch(spark, stream, send, folder):
    running_counts = counts.RunningCounts(spark, folder("table"))
    with control.running(
        running_counts.start(stream, control.ZERO_TRIGGER_INTERVAL)
    ) as query:
        send((1, 0, "early 1"), (2, 0, "early 0"))
        query.processAllAvailable()
        assert row_multiset(running_counts.read()) == row_multiset([("early", 2, 1)])
        send((3, 9, "late"))
        query.processAllAvailable()
        assert row_multiset(running_counts.read()) == row_multiset(
            [("early", 2, 1), ("late", 1, 0)]
        )


def test_late_data_updates_ranking_only_in_affected_window(spark, table, folder):
    top_keys = counts.WindowTopKeys(spark, folder("table"), size=1)
    batches = [
        [(0, "a"), (0, "a"), (0, "a"), (1, "b"), (1, "b")],
        [(9e5, "c")],
        [(2, "b")] * 2,
    ]
    rankings = []
    for batch_id, lines in enumerate(batches):
        top_keys.apply(
            table(
                LINES_SCHEMA,
                [(0, utc_timestamp(second), line) for second, line in lines],
            ),
            batch_id,
        )
        rankings.append(row_multiset(top_keys.read()))
    assert rankings[1:] == [
        row_multiset([(utc_timestamp(0), 1, "a", 3), (utc_timestamp(9e5), 1, "c", 1)]),
        row_multiset([(utc_timestamp(0), 1, "b", 4), (utc_timestamp(9e5), 1, "c", 1)]),
    ]


def test_running_sums_of_skewed_key_accumulate_across_batches(
    spark, table, folder, as_if_large
):
    sums = counts.RunningTotals(spark, folder("table"), F.col("number"))
    for batch_id, ids in enumerate([range(1, 60), range(60, 100)]):
        sums.apply(
            table(
                LINES_SCHEMA, [(n, utc_timestamp(0), f"hot {n}") for n in reversed(ids)]
            ),
            batch_id,
        )
    assert row_multiset(sums.read()) == row_multiset(
        (n, "hot", n * (n + 1) // 2) for n in range(1, 100)
    )


def test_allowlist_update_applies_by_event_time_without_restart(
    spark, stream, send, folder
):
    Allowlist(spark, folder("list")).publish([1, 1], valid_from=utc_timestamp(0))
    allowed_table = Allowlist(spark, folder("list")).allowed_lines(folder("table"))
    with control.running(
        allowed_table.start(stream, control.ZERO_TRIGGER_INTERVAL)
    ) as query:
        send((1, 0, "k 1"), (2, 0, "k 6"))
        query.processAllAvailable()
        Allowlist(spark, folder("list")).publish([6], valid_from=utc_timestamp(10))
        send((3, 10, "k 1"), (4, 10, "k 6"), (5, 9.999, "k 1"), (6, 9.999, "k 6"))
        query.processAllAvailable()
    assert row_multiset(allowed_table.read()) == row_multiset(
        [(1, "k", 1, 1), (4, "k", 6, 2), (5, "k", 1, 1)]
    )


def test_transform_gives_same_result_in_streaming_and_batch(
    spark, stream, send, folder
):
    send(*make_timed_lines(1, 2), (9, 0, "short"))
    transform = partial(scale_numbers, factor=10)
    streamed_df = control.write_available_to_files(transform(stream), folder("out"))
    assert row_multiset(streamed_df) == row_multiset(
        transform(spark.read.parquet(folder("inbox")))
    )


# Three batches of (epoch second, line); the last contains a late-arriving record.
BATCHES = [[(0, "x 1"), (0.5, "x")], [(2, "x 2"), (2, "y 2")], [(1, "x 4")]]
TWO_SECOND_WINDOW_CASES = {
    "words": (
        counts.word_counts,
        [(0, "x", 3), (0, "1", 1), (0, "4", 1), (2, "x", 1), (2, "y", 1), (2, "2", 2)],
        [(0, "x", 3), (0, "4", 1)],
    ),
    "tumbling": (
        counts.tumbling_counts,
        [(0, "x", 3), (2, "x", 1), (2, "y", 1)],
        [(0, "x", 3)],
    ),
    "sliding": (
        counts.SlidingCounts,
        [(-1, "x", 2), (0, "x", 3), (1, "x", 2), (2, "x", 1), (1, "y", 1), (2, "y", 1)],
        [(0, "x", 3), (1, "x", 2)],
    ),
    "sums": (
        counts.SlidingSums,
        [(-1, "x", 1, 1), (0, "x", 2, 5), (1, "x", 2, 6), (2, "x", 1, 2)]
        + [(1, "y", 1, 2), (2, "y", 1, 2)],
        [(0, "x", 2, 5), (1, "x", 2, 6)],
    ),
    "partials": (
        counts.WindowPartials,
        [(start, utc_timestamp(0), "x", 2) for start in (-1, 0)]
        + [(start, utc_timestamp(1), "x", 1) for start in (0, 1)]
        + [(start, utc_timestamp(2), key, 1) for start in (1, 2) for key in "xy"],
        [
            (0, utc_timestamp(0), "x", 2),
            (0, utc_timestamp(1), "x", 1),
            (1, utc_timestamp(1), "x", 1),
            (1, utc_timestamp(2), "x", 1),
        ],
    ),
}


@pytest.fixture
def batches(table):
    return [
        table(
            LINES_SCHEMA, [(0, utc_timestamp(second), line) for second, line in lines]
        )
        for lines in BATCHES
    ]


@pytest.mark.parametrize("kind", TWO_SECOND_WINDOW_CASES)
def test_late_data_is_counted_and_updates_only_affected_windows(
    spark, batches, folder, kind
):
    table_factory, expected_rows, expected_updates = TWO_SECOND_WINDOW_CASES[kind]
    window_table = table_factory(spark, folder("table"), seconds=2)
    for batch_id, batch_df in enumerate(batches):
        window_table.apply(batch_df, batch_id)
    assert row_multiset(window_table.read()) == row_multiset(
        (utc_timestamp(start), *rest) for start, *rest in expected_rows
    )
    assert row_multiset(window_table.updates()) == row_multiset(
        (utc_timestamp(start), *rest) for start, *rest in expected_updates
    )


def test_sliding_window_range_is_computed_from_slide_aggregates(spark, table, folder):
    sliding_counts = counts.SlidingCounts(spark, folder("table"))
    sliding_counts.apply(
        table(LINES_SCHEMA, [(n, utc_timestamp(n), "x") for n in range(10)]), 0
    )
    assert sliding_counts.store.read("result").count() == 10
    assert row_multiset(
        sliding_counts.read(since=utc_timestamp(5), until=utc_timestamp(7))
    ) == row_multiset([(utc_timestamp(5), "x", 5), (utc_timestamp(6), "x", 4)])


def test_keyed_state_persists_across_batches(spark, batches, folder):
    state = keyed_state_table(
        spark, folder("table"), "line_key string", "number", SUM_AND_COUNT
    )
    for batch_id, batch_df in enumerate(batches):
        state.apply(parse_keyed_numbers(batch_df), batch_id)
    assert row_multiset(state.read()) == row_multiset([("x", 7, 3), ("y", 2, 1)])
    assert collect_rows(state.updates()) == [("x", 7, 3)]


def test_batch_is_redelivered_after_sink_failure(spark, folder):
    def failing_sink(updates, batch_id):
        raise ConnectionError("the output is down")

    stream = read_text_stream(
        spark, write_text(folder("inbox/1.txt"), "k a", "", "k a")
    )
    totals = counts.RunningTotals(spark, folder("table"), with_text=True)
    sink = idempotent_sink(spark, folder("output"), totals.schema)
    with pytest.raises(StreamingQueryException, match="output is down"):
        totals.start(stream, forward=failing_sink).awaitTermination()
    write_text(folder("inbox/2.txt"), "k b")
    totals.start(stream, forward=sink.apply).awaitTermination()

    assert row_multiset(sink.read()) == row_multiset(
        [
            (0, "k", 1, 0, "k a"),
            (1, "", 1, 0, ""),
            (2, "k", 2, 0, "k a"),
            (3, "k", 3, 1, "k b"),
        ]
    )


@pytest.mark.parametrize("kind", get_args(commands.TableKind))
def test_count_lines_accepts_plain_text_and_prints_batches(spark, folder, capsys, kind):
    input_dir = write_text(folder("inbox/1.txt"), "otter 1", "otter 2")
    commands.count_lines(
        spark, kind, input_dir, folder("t"), show=True, drain=True
    ).awaitTermination()
    assert "otter" in capsys.readouterr().out
    stored_df = commands.read_line_counts(spark, kind, folder("t"))
    assert any("otter" in row for row in collect_rows(stored_df))


def test_allowed_lines_assigns_ids_to_plain_text(spark, folder):
    allowlist = Allowlist(spark, folder("list"))
    allowlist.publish([1], valid_from=utc_timestamp(0))
    stream = read_text_stream(
        spark, write_text(folder("inbox/1.txt"), "a 1", "b 2", "c 1")
    )
    allowed_table = allowlist.allowed_lines(folder("table"))
    allowed_table.start(stream).awaitTermination()
    assert row_multiset(allowed_table.read()) == row_multiset(
        [(0, "a", 1, 1), (2, "c", 1, 1)]
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_plain_text_totals_increment_by_one_across_three_batches(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = sorted(collect_rows(stream_bare_text_totals(spark, data_dir)))
    last_by_key = {}
    for key, total, batch_id, line in rows:
        prev_total, prev_batch_id = last_by_key.get(key, (0, 0))
        assert (key, total) == (
            line.split(" ")[0],
            prev_total + 1,
        ) and batch_id >= prev_batch_id
        last_by_key[key] = total, batch_id
    assert {row[2] for row in rows} == {0, 1, 2}
    input_lines = run_duckdb(data_dir, "SELECT line FROM socket_lines")
    assert row_multiset(row[3:] for row in rows) == row_multiset(input_lines)


@pytest.mark.parametrize("shared", [True, False])
def test_state_function_processes_skewed_key_in_order(
    spark, table, folder, configure, shared
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    state_function = (
        PREVIOUS_AND_MAX if shared else replace(PREVIOUS_AND_MAX, follow=None)
    )
    history = NumberHistory(spark, folder("table"), state_function)
    records = [
        (n, "hhhaz"[n % 5], None if 40 < n < 90 else n * 37 % 101) for n in range(150)
    ]
    for batch_id, batch in enumerate([records[:60], records[60:]]):
        rows = [
            (n, utc_timestamp(0), f"{key} {number}")
            for n, key, number in reversed(batch)
        ]
        history.apply(table(LINES_SCHEMA, rows), batch_id)

    def get_values_before(key, end):
        return [
            value
            for _, row_key, value in records[:end]
            if row_key == key and value is not None
        ]

    assert row_multiset(history.read()) == row_multiset(
        (
            n,
            key,
            number,
            [None, *get_values_before(key, n)][-1],
            max(get_values_before(key, n + 1)),
        )
        for n, key, number in records
    )
