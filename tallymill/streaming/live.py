"""Streaming results maintained incrementally in persistent tables instead of executor state.

Spark's state store must either drop late rows behind a watermark or retain every window forever.
Here each batch is aggregated independently and merged into a table, so arbitrarily late rows are
included and the query holds no unbounded state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymill.operators.mergeable import AggregateRules, aggregate_by_key
from tallymill.sources.folders import Folder
from tallymill.streaming import control
from tallymill.streaming.store import BatchStore, TableSpec, WriteFunction

BatchHandler = Callable[[DataFrame, int], None]


class LiveTable:
    """A `result` table at `path` into which each batch's summary is merged exactly once.

    The query checkpoint is stored in the same directory, because the table's batch IDs are only
    valid for that checkpoint. Subclasses with `side_tables` override `write_changes`.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        result: TableSpec,
        summarize: Callable[[DataFrame], DataFrame],
        **side_tables: TableSpec,
    ):
        self.store = BatchStore(spark, path, {"result": result, **side_tables})
        self.summarize = summarize

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.store.reopened().read("result")

    def updates(self) -> DataFrame:
        """Return the current values of the result rows that the last batch inserted or updated."""
        return self.store.last_updated("result")

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        forward: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without `interval`, process the available input and stop.

        `forward` is called with each batch's `updates` and ID before the next batch begins. After
        a failure, it may receive the last batch's updates again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            if forward is not None:
                forward(self.updates(), batch_id)

        self.store.refresh()
        sink = control.to_callback(process_batch)
        checkpoint = f"{self.store.path}/checkpoint"
        if (
            self.store.last_batch >= 0
            and not Folder(stream_df.sparkSession, checkpoint).exists()
        ):
            raise ValueError(
                f"{checkpoint} is missing, so new batches would pass for repeats"
            )
        return control.start(stream_df, sink, checkpoint, interval, self.output_mode)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, skipping it if it is already committed."""
        if batch_id > self.store.last_batch:
            with self.store.committing(batch_id) as write:
                self.write_changes(batch_df, batch_id, write)

    def write_changes(
        self, batch_df: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        """Write the changes that a new batch makes to each table."""
        write("result", self.summarize(batch_df))


def keyed_state_table(
    spark: SparkSession,
    path: str,
    key_schema: str,
    value_col: str,
    rules: AggregateRules,
) -> LiveTable:
    """Create a table of per-key state, updated by aggregating `value_col` with `rules`."""
    keys = StructType.fromDDL(key_schema).names
    state = F.struct(*StructType.fromDDL(rules.state_schema).names)

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return aggregate_by_key(df, keys, value_col, rules)

    def merge_states(df: DataFrame) -> DataFrame:
        return aggregate_by_key(
            df.withColumn(value_col, state), keys, value_col, rules, of_states=True
        )

    table_spec = TableSpec(
        f"{key_schema}, {rules.state_schema}", merge_states, keys=keys
    )
    return LiveTable(spark, path, table_spec, aggregate_batch)


def idempotent_sink(spark: SparkSession, path: str, schema: str) -> LiveTable:
    """Create a sink that stores each batch exactly once. Pass its `apply` method as `forward`."""
    return LiveTable(spark, path, TableSpec(schema), lambda df: df)
