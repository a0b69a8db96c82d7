"""Ordered, per-key stateful stream processing with a user-defined function."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans.reuse import cached, checkpointed
from tallymill.streaming.live import LiveTable
from tallymill.streaming.store import TableSpec, WriteFunction, merge_by_max

# Partition ID -> (last key, its state after the preceding partitions), for keys spanning partitions.
_PartitionStartStates = dict[int, tuple[Any, tuple]]


@dataclass(frozen=True)
class StateFunction:
    """A state transition: `step(key, value, state)` returns new state and output row tuples.

    New keys start from `initial`. The optional `follow(earlier, later)` merges the state after some
    rows with the state computed from `initial` over the next rows, giving the state after all of
    them. With it, a hot key can be split across tasks; without it, one task processes all its rows.
    """

    state_schema: str
    output_schema: str
    initial: tuple
    step: Callable[[Any, Any, tuple], tuple[tuple, tuple]]
    follow: Callable[[tuple, tuple], tuple] | None = None


class StatefulTable(LiveTable):
    """A table holding each input row's position, key and state function output.

    `prepare` maps a batch to the columns of `input_schema`: an increasing, non-null position, a key
    and a value. State is stored in a side table, from which each batch reads only its own keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: str,
        prepare: Callable[[DataFrame], DataFrame],
        function: StateFunction,
    ):
        position, key, _ = StructType.fromDDL(input_schema)
        self._function = function
        self._position = position.name
        self._key = key.name
        self._latest = merge_by_max(["key"], ["position"])
        result_spec = TableSpec(
            f"{StructType([position, key]).toDDL()}, {function.output_schema}"
        )
        state_spec = TableSpec(
            f"key {key.dataType.simpleString()}, position {position.dataType.simpleString()}, "
            f"state struct<{function.state_schema}>",
            self._latest,
        )
        super().__init__(spark, path, result_spec, prepare, states=state_spec)

    def write_changes(
        self, batch_df: DataFrame, batch_id: int, write: WriteFunction
    ) -> None:
        with cached(
            self.summarize(batch_df).toDF("position", "key", "value")
        ) as input_df:
            # Stored state has a null position, so it sorts before its key's input rows.
            state_df = self.store.read("states", matching=input_df.select("key")).drop(
                "position"
            )
            df = input_df.unionByName(state_df, allowMissingColumns=True)
            range_cols = ["key", "position"] if self._function.follow else ["key"]
            sorted_df = df.repartitionByRange(*range_cols).sortWithinPartitions(
                "key", "position"
            )
            sorted_df = checkpointed(sorted_df)

        schema = sorted_df.drop("value").schema.toNullable()
        schema = schema.add("output", StructType.fromDDL(self._function.output_schema))
        map_fn = partial(
            _process_range,
            self._function,
            self._carries(sorted_df),
            to_arrow_schema(schema),
        )
        with cached(sorted_df.mapInArrow(map_fn, schema)) as processed_df:
            id_cols = F.col("position").alias(self._position), F.col("key").alias(
                self._key
            )
            write("result", processed_df.select(*id_cols, "output.*"))
            write(
                "states",
                self._latest(processed_df.drop("output").dropna(subset="state")),
            )

    def _carries(self, sorted_df: DataFrame) -> _PartitionStartStates:
        """Compute partition start states by collecting each partition's last key and state."""
        if not self._function.follow:
            return {}
        schema = sorted_df.select(
            F.lit(0).alias("range_no"), "key", "state"
        ).schema.toNullable()
        get_final_state = partial(
            _range_final_state, self._function, to_arrow_schema(schema)
        )
        states_df = sorted_df.mapInArrow(get_final_state, schema)
        start_states, previous = {}, None
        for partition_id, key, state in sorted(
            states_df.collect(), key=lambda row: row.range_no
        ):
            if previous is not None:
                start_states[partition_id] = previous
                state = (
                    self._function.follow(previous[1], state)
                    if previous[0] == key
                    else state
                )
            previous = key, tuple(state)
        return start_states


def _process_batch(
    function: StateFunction, batch: pa.RecordBatch, key_state: tuple[Any, tuple] | None
) -> tuple[list[dict], tuple[Any, tuple]]:
    """Return output rows, with state only on each key's last row, and the final (key, state)."""
    rows = []
    for position, key, value, stored_state in zip(*batch.to_pydict().values()):
        if position is None:
            key_state = key, tuple(stored_state.values())
            continue
        state = key_state[1] if key_state and key_state[0] == key else function.initial
        state, output = function.step(key, value, state)
        if rows and rows[-1]["key"] == key:
            rows[-1]["state"] = None
        rows.append(
            {"position": position, "key": key, "state": state, "output": output}
        )
        key_state = key, state
    return rows, key_state


def _process_range(
    function: StateFunction,
    carries: _PartitionStartStates,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    key_state = carries.get(TaskContext.get().partitionId())
    for batch in batches:
        rows, key_state = _process_batch(function, batch, key_state)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _range_final_state(
    function: StateFunction, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_state = None
    for batch in batches:
        keys = batch["key"].to_pylist()
        _, key_state = _process_batch(
            function, batch[keys.index(keys[-1]) :], key_state
        )
    if key_state is not None:
        state_row = dict(
            zip(schema.names, (TaskContext.get().partitionId(), *key_state))
        )
        yield pa.RecordBatch.from_pylist([state_row], schema)
