"""Parsing and monthly ranking of temperature readings. Ties are broken by earliest day."""

from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import UNPADDED_DATE_PATTERN, parse
from tallymill.functions.text import field
from tallymill.operators.mergeable import AggregateRules, State, aggregate_by_key
from tallymill.operators.ranking import (
    ascending,
    descending,
    number_repeated_rows,
    top_per_group,
)
from tallymill.plans.reuse import with_columns_evaluated_once
from tallymill.sources.text import filter_valid_lines

MONTH_COLUMNS = ["year", "month"]
HOTTEST_FIRST = [descending("temperature"), ascending("day")]

_MAX_DAYS_PER_MONTH = 31
_NO_DAY = 0


def _init_hottest_state(readings: np.ndarray) -> State:
    day = readings["day"]
    high = readings["temperature"]
    return day, high, np.full_like(day, _NO_DAY), high


def _merge_hottest_states(left: State, right: State) -> State:
    days, highs = (np.array([*left[i::2], *right[i::2]], np.int64) for i in (0, 1))
    scores = np.where(
        days == _NO_DAY, -np.inf, highs - days / (_MAX_DAYS_PER_MONTH + 1)
    )
    month_idx, state = np.arange(days.shape[1]), []
    for _ in range(2):
        best_idx = scores.argmax(axis=0), month_idx
        day = np.where(np.isfinite(scores[best_idx]), days[best_idx], _NO_DAY)
        state += [day, highs[best_idx]]
        scores[days == day] = -np.inf
    return tuple(state)


# Top-2 aggregator for (day, temperature) records. `second_day` is `_NO_DAY` if a month has one day.
TWO_HOTTEST_DAYS = AggregateRules(
    state_schema="first_day int, first_high int, second_day int, second_high int",
    start=_init_hottest_state,
    add=lambda state, readings: _merge_hottest_states(
        state, _init_hottest_state(readings)
    ),
    merge=_merge_hottest_states,
)


def parse_readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines such as "2021-3-7<tab>-4" into `reading_date` and `temperature`.

    Extra fields are ignored. Malformed lines are skipped, or fail the job if `strict` is set.
    """
    line = F.col("line")
    parsed_df = with_columns_evaluated_once(
        lines,
        reading_date=parse(field(line, 0, "\t"), "date", UNPADDED_DATE_PATTERN),
        temperature=parse(field(line, 1, "\t"), "int"),
    )
    is_valid = F.col("reading_date").isNotNull() & F.col("temperature").isNotNull()
    return filter_valid_lines(parsed_df, is_valid, strict, "not a reading").select(
        "reading_date", "temperature"
    )


def compute_daily_highs(readings: DataFrame) -> DataFrame:
    """Return the maximum `temperature` for each `year`, `month` and `day`."""
    highs_df = readings.groupBy("reading_date").agg(
        F.max("temperature").alias("temperature")
    )
    return _extract_date_parts(highs_df)


def hottest_days(readings: DataFrame, count: int = _MAX_DAYS_PER_MONTH) -> DataFrame:
    """Return each month's top `count` daily highs (all by default), with their rank in `place`."""
    return top_per_group(
        compute_daily_highs(readings), MONTH_COLUMNS, HOTTEST_FIRST, count
    )


def aggregate_hottest_days(
    readings: DataFrame, rules: AggregateRules = TWO_HOTTEST_DAYS
) -> DataFrame:
    """Build each month's `hottest` array using `rules`, whose state must be (day, high) pairs."""
    records_df = _extract_date_parts(readings).withColumn(
        "reading", F.struct("day", "temperature")
    )
    states_df = aggregate_by_key(records_df, MONTH_COLUMNS, "reading", rules)
    entries = (
        F.struct(F.col(day_col).alias("day"), F.col(high_col).alias("temperature"))
        for day_col, high_col in batched(states_df.columns[len(MONTH_COLUMNS) :], 2)
    )
    hottest = F.filter(F.array(*entries), lambda entry: entry["day"] != _NO_DAY)
    return states_df.select(*MONTH_COLUMNS, hottest.alias("hottest"))


def rank_readings(readings: DataFrame) -> DataFrame:
    """Rank each month's readings, including duplicates, from hottest to coldest in `place`."""
    return number_repeated_rows(
        _extract_date_parts(readings), MONTH_COLUMNS, HOTTEST_FIRST
    )


def build_month_lookups(readings: DataFrame, day: int, default: int) -> DataFrame:
    """Return each month's `day_highs`, sorted hottest first.

    `looked_up` holds the high for `day`, or `default` if that day has no readings.
    """
    entries = F.collect_list(F.struct("day", "temperature"))
    high = F.try_element_at(F.map_from_entries(entries), F.lit(day))
    highs_by_month = compute_daily_highs(readings).groupBy(*MONTH_COLUMNS)
    return highs_by_month.agg(
        F.array_sort(entries, _compare_daily_highs).alias("day_highs"),
        F.coalesce(high, F.lit(default)).alias("looked_up"),
    )


def _compare_daily_highs(a: Column, b: Column) -> Column:
    return (
        F.when(a["temperature"] > b["temperature"], -1)
        .when(a["temperature"] < b["temperature"], 1)
        .otherwise(a["day"] - b["day"])
    )


def _extract_date_parts(readings: DataFrame) -> DataFrame:
    date = F.col("reading_date")
    return readings.select(
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        "temperature",
    )
