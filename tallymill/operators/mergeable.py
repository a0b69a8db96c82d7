"""User-defined aggregates built from start, add and merge functions.

Spark's Python aggregates shuffle every row and hold an entire group in memory. These operators use
map-side partial aggregation instead, so only small states are shuffled and merged.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

State = tuple[np.ndarray, ...]

_ROWS_PER_FOLD = 500_000


@dataclass(frozen=True)
class AggregateRules:
    """The functions that define an aggregate, applied element-wise to NumPy arrays of many groups.

    A state is a tuple with one array per field of `state_schema`. `start` initializes states from
    first values, `add` updates each with one value, and `merge` combines two states. Input order
    is not guaranteed, and nulls are skipped. Structs are passed as record arrays with named fields.
    """

    state_schema: str
    start: Callable[[np.ndarray], State]
    add: Callable[[State, np.ndarray], State]
    merge: Callable[[State, State], State]


# For integer values.
SUM_AND_COUNT = AggregateRules(
    state_schema="total bigint, count bigint",
    start=lambda values: (
        values.astype(np.int64, casting="safe"),
        np.ones(len(values), np.int64),
    ),
    add=lambda state, values: (state[0] + values, state[1] + 1),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
)


def aggregate_partials(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rules: AggregateRules,
    of_states: bool = False,
) -> DataFrame:
    """Partially aggregate by key without a shuffle, leaving a few rows per key in each partition.

    In the output, `value_col` holds a partial state, or null if all inputs were null. With
    `of_states`, the input already holds states, which are merged.
    """
    state_schema = StructType.fromDDL(rules.state_schema)
    reducer = _Reducer(rules, to_arrow_type(state_schema), of_states)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _ROWS_PER_FOLD:
                yield reducer.fold_by_key(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield reducer.fold_by_key(pa.concat_batches(buffer))

    schema = StructType([df.schema[key] for key in keys]).add(value_col, state_schema)
    return df.select(*keys, value_col).mapInArrow(aggregate_partition, schema)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rules: AggregateRules,
    of_states: bool = False,
) -> DataFrame:
    """Return one row of final state fields for each key with a non-null value in `value_col`.

    With `of_states`, `value_col` is a struct column of partial states to merge.
    """
    partials = aggregate_partials(
        df.where(F.col(value_col).isNotNull()), keys, value_col, rules, of_states
    )
    reducer = _Reducer(
        rules, to_arrow_type(partials.schema[value_col].dataType), of_states=True
    )

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            merged = reducer.fold_by_key(pa.concat_batches([*carryover, batch]))
            carryover = [merged[-1:]]
            yield merged[:-1]
        yield from carryover

    sorted_df = partials.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(merge_sorted, partials.schema).select(
        *keys, f"{value_col}.*"
    )


def register_aggregate(
    spark: SparkSession,
    name: str,
    rules: AggregateRules,
    finalize: Callable[[State], np.ndarray],
    return_type: str,
    over_lists: bool = False,
    of_states: bool = True,
) -> None:
    """Register the rules as the SQL aggregate `name(x)`; `finalize` converts states to results.

    Spark passes the UDF an entire group, so `x` should come from `aggregate_partials`. Pass raw
    values, with `of_states` disabled, only if all groups are known to be small. A group with no
    values returns null. Spark calls `name(x)` once per group; for millions of groups, set
    `over_lists` and use `name(collect_list(x))`, which finalizes thousands of groups per call.
    """
    reducer = _Reducer(
        rules, to_arrow_type(StructType.fromDDL(rules.state_schema)), of_states
    )

    def aggregate_lists(lists: pa.Array) -> pa.Array:
        group_ids = lists.value_parent_indices().to_numpy()
        state, state_indices = reducer.fold_groups(
            group_ids, lists.flatten(), len(lists)
        )
        return pa.array(finalize(state)).take(state_indices)

    def aggregate_group(items: pa.Array) -> Any:
        items = items.drop_null() if items.null_count else items
        return finalize(reducer.fold_group(items)).tolist()[0] if len(items) else None

    function = aggregate_lists if over_lists else aggregate_group
    spark.udf.register(name, F.arrow_udf(function, return_type))


@dataclass(frozen=True)
class _Reducer:
    """A vectorized tree reduction that combines adjacent rows, halving every group at each step."""

    rules: AggregateRules
    state_type: pa.StructType
    of_states: bool

    def fold_by_key(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Aggregate the last column, grouped by the others. Keys stay in first-seen order."""
        *keys, items = batch.columns
        group_ids = _factorize_keys(keys)
        first_rows = np.flatnonzero(
            np.diff(np.maximum.accumulate(group_ids), prepend=-1)
        )
        state, state_indices = self.fold_groups(group_ids, items, len(first_rows))
        fields = [
            pa.array(array, field.type) for array, field in zip(state, self.state_type)
        ]
        states = pa.StructArray.from_arrays(fields, type=self.state_type).take(
            state_indices
        )
        return batch.take(first_rows).set_column(
            len(keys), batch.schema.names[-1], states
        )

    def fold_groups(
        self, group_ids: np.ndarray, items: pa.Array, num_groups: int
    ) -> tuple[State, pa.Array]:
        """Return states for groups with non-null items, and each group's state index or null."""
        valid_rows = np.flatnonzero(items.is_valid().to_numpy(zero_copy_only=False))
        valid_rows = valid_rows[np.argsort(group_ids[valid_rows])]
        has_state = np.bincount(group_ids[valid_rows], minlength=num_groups) > 0
        state_indices = pa.array(np.cumsum(has_state) - 1, mask=~has_state)
        return (
            self._fold_sorted(group_ids[valid_rows], items.take(valid_rows)),
            state_indices,
        )

    def fold_group(self, items: pa.Array) -> State:
        """Reduce one non-empty group with no nulls. Most groups already consist of one state."""
        if self.of_states and len(items) == 1:
            return _fields(items)
        return self._fold_sorted(np.zeros(len(items), np.int64), items)

    def _fold_sorted(self, group_ids: np.ndarray, items: pa.Array) -> State:
        """Reduce values or states, already sorted by group, to one state per group."""
        if self.of_states:
            state = _fields(items)
        else:
            values = _to_numpy(items)
            left_indices, paired = _pair_adjacent_rows(group_ids)
            state = self.rules.start(values[left_indices])
            state = _combine(
                state, paired, self.rules.add, values[left_indices[paired] + 1]
            )
            group_ids = group_ids[left_indices]
        while (group_ids[1:] == group_ids[:-1]).any():
            left_indices, paired = _pair_adjacent_rows(group_ids)
            right_state = _select(state, left_indices[paired] + 1)
            state = _combine(
                _select(state, left_indices), paired, self.rules.merge, right_state
            )
            group_ids = group_ids[left_indices]
        return state


def _fields(structs: pa.StructArray) -> State:
    return tuple(array.to_numpy(zero_copy_only=False) for array in structs.flatten())


def _to_numpy(items: pa.Array) -> np.ndarray:
    if pa.types.is_struct(items.type):
        return np.rec.fromarrays(_fields(items), names=items.type.names)
    return items.to_numpy(zero_copy_only=False)


def _factorize_keys(keys: Sequence[pa.Array]) -> np.ndarray:
    """Assign a group id to each distinct key combination, in first-seen order."""

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    group_ids = factorize(keys[0])
    for key in keys[1:]:
        group_ids = factorize(pa.array(group_ids * len(key) + factorize(key)))
    return group_ids


def _pair_adjacent_rows(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of every other row per group, and whether the next row shares its group."""
    indices = np.arange(len(group_ids))
    left_indices = indices[(indices - np.searchsorted(group_ids, group_ids)) % 2 == 0]
    return left_indices, np.append(group_ids[1:] == group_ids[:-1], False)[left_indices]


def _select(state: State, rows: np.ndarray) -> State:
    return tuple(array[rows] for array in state)


def _combine(
    state: State, paired: np.ndarray, combine_fn: Callable, right: Any
) -> State:
    """Return a copy of `state` with the `paired` rows combined with `right` using `combine_fn`."""
    result = []
    for array, combined in zip(state, combine_fn(_select(state, paired), right)):
        result.append(array.astype(np.result_type(array, combined)))
        result[-1][paired] = combined
    return tuple(result)
