"""Apply a user-defined state function to each line's number, maintaining state per key."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.line_streams.lines import parse_keyed_numbers
from tallymill.jobs.line_streams.numbering import NumberedLines
from tallymill.streaming.stepping import StateFunction, StatefulTable

_HistoryState = tuple[int | None, int | None]


def _merge_states(earlier: _HistoryState, later: _HistoryState) -> _HistoryState:
    if later[0] is None:
        return earlier
    return later if earlier[0] is None else (later[0], max(earlier[1], later[1]))


def _update_state(
    key: str, number: int | None, state: _HistoryState
) -> tuple[_HistoryState, tuple]:
    last, highest = _merge_states(state, (number, number))
    return (last, highest), (number, state[0], highest)


PREVIOUS_AND_MAX = StateFunction(
    state_schema="last int, highest int",
    output_schema="number int, previous int, highest int",
    initial=(None, None),
    step=_update_state,
    follow=_merge_states,
)


class NumberHistory(NumberedLines, StatefulTable):
    """Stateful table of each line's ID, key and state function output.

    The default output is the line's number, the key's `previous` number and its `highest` so far.
    """

    def __init__(
        self, spark: SparkSession, path: str, function: StateFunction = PREVIOUS_AND_MAX
    ):
        def prepare(lines: DataFrame) -> DataFrame:
            return parse_keyed_numbers(lines).select("line_id", "line_key", "number")

        schema = "line_id bigint, line_key string, number int"
        super().__init__(spark, path, schema, prepare, function)
