"""Live tables of counts and totals over a stream of lines, using `received_at` as event time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymill.jobs.line_streams.lines import parse_keyed_numbers
from tallymill.jobs.line_streams.numbering import NumberedLines
from tallymill.jobs.words.counting import explode_words
from tallymill.operators.joins import join
from tallymill.operators.ranking import (
    ascending,
    descending,
    running_total,
    top_per_group,
)
from tallymill.plans.reuse import cached
from tallymill.session import changed_setting
from tallymill.streaming import windows
from tallymill.streaming.live import BatchHandler, LiveTable
from tallymill.streaming.store import (
    TableSpec,
    WriteFunction,
    merge_by_sum,
    merge_by_max,
)

TIME_COLUMN = "received_at"
KEY_COLUMNS = ["line_key"]
WINDOW_SECONDS = 5
SLIDE_SECONDS = 1

_WINDOW_COUNTS_SCHEMA = "window_start timestamp, line_key string, line_count bigint"


def word_counts(
    spark: SparkSession, path: str, seconds: int = WINDOW_SECONDS
) -> LiveTable:
    """Count words in tumbling windows of length `seconds`, identified by `batch_start`."""

    def summarize(lines: DataFrame) -> DataFrame:
        words = explode_words(lines)
        counts = windows.tumbling_totals(
            words, TIME_COLUMN, ["word"], seconds, occurrences=F.lit(1)
        )
        return counts.withColumnRenamed("window_start", "batch_start")

    schema = "batch_start timestamp, word string, occurrences bigint"
    return LiveTable(spark, path, _build_totals_table(schema, "occurrences"), summarize)


def tumbling_counts(
    spark: SparkSession, path: str, seconds: int = WINDOW_SECONDS
) -> LiveTable:
    """Count lines per key in tumbling windows."""
    table = _build_totals_table(_WINDOW_COUNTS_SCHEMA, "line_count")
    return LiveTable(spark, path, table, lambda lines: _count_by_window(lines, seconds))


class SlidingCounts(LiveTable):
    """Line counts per key in sliding windows of length `seconds`, starting every `slide` seconds.

    Only per-slide partial aggregates are stored. They are combined into windows at read time.
    """

    measures = ("line_count",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
        **side_tables: TableSpec,
    ):
        self._seconds, self._slide = seconds, slide
        measures_ddl = ", ".join(f"{name} bigint" for name in self.measures)
        table = _build_totals_table(
            f"batch_start timestamp, line_key string, {measures_ddl}", *self.measures
        )

        def summarize(lines: DataFrame) -> DataFrame:
            slide_totals = self._slide_totals(parse_keyed_numbers(lines))
            return slide_totals.withColumnRenamed("window_start", "batch_start")

        super().__init__(spark, path, table, summarize, **side_tables)

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return windows starting in [`since`, `until`), reading only the slides they cover."""
        slide_totals = super().read()
        in_range = F.lit(True)
        if since is not None:
            slide_totals = slide_totals.filter(F.col("batch_start") >= since)
            in_range &= F.col("window_start") >= since
        if until is not None:
            slide_totals = slide_totals.filter(
                F.col("batch_start") < until + timedelta(seconds=self._seconds)
            )
            in_range &= F.col("window_start") < until
        return self._windows(slide_totals).filter(in_range)

    def updates(self) -> DataFrame:
        changes = self.store.last_changes("result")
        affected_windows = windows.explode_sliding_windows(
            changes, self._seconds, self._slide
        )
        start = F.unix_seconds("batch_start")
        max_offset = self._seconds - self._slide
        candidate_starts = F.transform(
            F.sequence(start - max_offset, start + max_offset), F.timestamp_seconds
        )
        slides_to_read = changes.select("batch_start").distinct()
        slides_to_read = slides_to_read.select(
            F.explode(candidate_starts).alias("batch_start")
        )
        current_df = self._windows(
            self.store.read(
                "result", slides_to_read, matching=changes.select(*KEY_COLUMNS)
            )
        )
        return current_df.join(
            affected_windows, ["window_start", *KEY_COLUMNS], "semi"
        ).select(*current_df.columns)

    def _slide_totals(self, parsed_df: DataFrame) -> DataFrame:
        return windows.tumbling_totals(
            parsed_df, TIME_COLUMN, KEY_COLUMNS, self._slide, line_count=F.lit(1)
        )

    def _windows(self, slide_totals: DataFrame) -> DataFrame:
        exploded_df = windows.explode_sliding_windows(
            slide_totals, self._seconds, self._slide
        )
        return exploded_df.drop("batch_start").transform(merge_by_sum(*self.measures))


class SlidingSums(SlidingCounts):
    """Count and `total` of each key's numbers in sliding windows, skipping non-numeric lines."""

    measures = ("line_count", "total")

    def _slide_totals(self, parsed_df: DataFrame) -> DataFrame:
        valid_df = parsed_df.filter(F.col("number").isNotNull())
        measures = {"line_count": F.lit(1), "total": F.col("number")}
        return windows.tumbling_totals(
            valid_df, TIME_COLUMN, KEY_COLUMNS, self._slide, **measures
        )


class WindowPartials(SlidingCounts):
    """Partial counts per key and slide within each sliding window."""

    def _windows(self, slide_totals: DataFrame) -> DataFrame:
        return windows.explode_sliding_windows(slide_totals, self._seconds, self._slide)


class CountUpdates(SlidingCounts):
    """Sliding counts whose `updates` contain the changed windows and every key's running total."""

    UPDATES = "batch_no bigint, kind string, window_start timestamp, line_key string, line_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = WINDOW_SECONDS,
        slide: int = SLIDE_SECONDS,
    ):
        totals = TableSpec(
            "line_key string, line_count bigint", merge_by_sum("line_count")
        )
        super().__init__(spark, path, seconds, slide, totals=totals)

    def write_changes(
        self, batch: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        slide_totals = write("result", self.summarize(batch))
        write(
            "totals",
            slide_totals.drop("batch_start").transform(merge_by_sum("line_count")),
        )

    def updates(self) -> DataFrame:
        window_updates = super().updates().withColumn("kind", F.lit("window"))
        totals = self.store.read("totals").withColumn("kind", F.lit("total"))
        combined_df = window_updates.unionByName(totals, allowMissingColumns=True)
        updates_df = combined_df.withColumn("batch_no", F.lit(self.store.last_batch))
        had_lines = not self.store.last_changes("totals").isEmpty()
        return updates_df.filter(F.lit(had_lines)).to(StructType.fromDDL(self.UPDATES))


class WindowTopKeys(LiveTable):
    """Top `size` keys by line count in each window, with ties broken by ascending key.

    Late data can move any key to the top, so all counts are kept in a side table. Each batch
    re-ranks only the windows it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size: int = 5,
        seconds: int = WINDOW_SECONDS,
    ):
        self._size = size
        super().__init__(
            spark,
            path,
            TableSpec(
                "window_start timestamp, place int, line_key string, line_count bigint, "
                "batch_id bigint",
                merge_by_max(["window_start", "place"], ["batch_id"]),
                keys=["window_start", "place"],
            ),
            lambda lines: _count_by_window(lines, seconds),
            counts=_build_totals_table(_WINDOW_COUNTS_SCHEMA, "line_count"),
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def updates(self) -> DataFrame:
        return self.store.last_changes("result").drop("batch_id")

    def write_changes(
        self, batch: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        batch_counts = write("counts", self.summarize(batch))
        previous_counts = self.store.read("counts", touched_by=batch_counts)
        counts = previous_counts.unionByName(batch_counts).transform(
            merge_by_sum("line_count")
        )
        sort_order = [descending("line_count"), ascending("line_key")]
        top_keys = top_per_group(counts, ["window_start"], sort_order, self._size)
        write("result", top_keys.withColumn("batch_id", F.lit(batch_id)))


class RunningCounts(LiveTable):
    """Running `line_count` and `positive_count` per key, published in full after each batch.

    State is one entry per key regardless of stream duration, so it is kept in Spark's state store.
    Each state partition costs one task per batch, so `state_partitions` defaults to one per core.
    The partition count is fixed on first start; set it explicitly if the cluster autoscales.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int | None = None
    ):
        self._partitions = str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
        table = TableSpec(
            "line_key string, line_count bigint, positive_count bigint", snapshot=True
        )
        super().__init__(spark, path, table, lambda counts: counts)

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        forward: BatchHandler | None = None,
    ) -> StreamingQuery:
        counts = (
            parse_keyed_numbers(stream)
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(F.col("number") > 0).alias("positive_count"),
            )
        )
        with changed_setting(
            stream.sparkSession, "spark.sql.shuffle.partitions", self._partitions
        ):
            return super().start(counts, interval, forward)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.last_batch:
            # State only advances when the batch is computed, so a replayed batch cannot be skipped.
            batch.write.save(format="noop", mode="append")
        super().apply(batch, batch_id)


class RunningTotals(NumberedLines):
    """Running total of `amount` for each line, partitioned by key and ordered by `line_id`.

    `amount` defaults to 1 per line but can be any expression, such as the `number` column. A state
    function would process all of a hot key's lines in one task; instead, each batch is summed in
    parallel and then offset by the previous batches' totals, stored in a side table. Lines may be
    in any order within a batch, but the batches must arrive in `line_id` order.

    `with_text` adds each line's `batch_no` and text, to identify lines that arrive without IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        amount: Column | int = 1,
        with_text: bool = False,
    ):
        self.schema = "line_id bigint, line_key string, running_total bigint"
        columns = ["line_id", *KEY_COLUMNS, F.lit(amount).alias("amount")]
        if with_text:
            self.schema += ", batch_no bigint, line string"
            columns.append(F.col("text").alias("line"))
        super().__init__(
            spark,
            path,
            TableSpec(self.schema),
            lambda lines: parse_keyed_numbers(
                lines.withColumn("text", F.col("line"))
            ).select(*columns),
            totals=TableSpec(
                "line_key string, carried bigint", merge_by_sum("carried")
            ),
        )

    def write_changes(
        self, batch: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        with cached(self.summarize(batch)) as amounts:
            batch_totals = write(
                "totals",
                amounts.groupBy(*KEY_COLUMNS).agg(F.sum("amount").alias("carried")),
            )
            previous_totals = self.store.read(
                "totals", matching=batch_totals.select(*KEY_COLUMNS)
            )
            batch_running_totals = running_total(
                amounts, KEY_COLUMNS, [ascending("line_id")], F.col("amount")
            )
            joined_df = join(
                batch_running_totals,
                previous_totals,
                KEY_COLUMNS,
                "left",
                right_is_unique=True,
            )
            total = F.col("running_total") + F.zeroifnull("carried")
            columns = {"running_total": total, "batch_no": F.lit(batch_id)}
            write("result", joined_df.withColumns(columns))


def _build_totals_table(schema: str, *measures: str) -> TableSpec:
    """Build a table spec that sums `measures` on merge. The first column must be a timestamp."""
    keys = [name for name in StructType.fromDDL(schema).names if name not in measures]
    period = f"unix_seconds({keys[0]})"
    return TableSpec(
        schema,
        merge_by_sum(*measures),
        period=period,
        periods_per_folder=3600,
        keys=keys,
    )


def _count_by_window(lines: DataFrame, seconds: int) -> DataFrame:
    return windows.tumbling_totals(
        parse_keyed_numbers(lines),
        TIME_COLUMN,
        KEY_COLUMNS,
        seconds,
        line_count=F.lit(1),
    )
