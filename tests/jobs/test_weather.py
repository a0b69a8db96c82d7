import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.jobs.weather import duckdb_sql, queries, readings
from tallymill.jobs.weather.forecast import SeasonalForecast
from tallymill.sources.datasets import load
from tests.helpers import row_multiset, collect_rows, run_duckdb

READINGS_SCHEMA = "reading_date date, temperature int"
CUTOFF_DATE = date(2020, 1, 1)


def test_hottest_days_deduplicates_and_allows_negative_temperatures(lines):
    texts = [
        "2020-1-1\t-5",
        "2020-1-2\t0",
        "2020-01-02\t0",
        "2020-1-4\t-1",
        "2020-1-3\t-1",
    ]
    hottest_df = readings.hottest_days(
        readings.parse_readings(lines(*texts, "2019-1-21\t33")), 2
    )
    assert row_multiset(hottest_df) == row_multiset(
        [(2020, 1, 2, 0, 1), (2020, 1, 3, -1, 2), (2019, 1, 21, 33, 1)]
    )


@pytest.mark.parametrize("bad_line", ["2021-2-29\t3", "2021-2-1\t3.5", "2021-2-1"])
def test_strict_mode_raises_on_malformed_line(lines, bad_line):
    parsed_df = readings.parse_readings(lines("2021-2-1\t3", bad_line), strict=True)
    with pytest.raises(SparkRuntimeException, match="not a reading"):
        readings.hottest_days(parsed_df).collect()


@pytest.mark.parametrize("data", ["sample_dir", "larger_dir"])
def test_forecast_beats_monthly_mean_baseline_and_reports_rmse(spark, request, data):
    data_dir = request.getfixturevalue(data)
    temps_by_month, held_out = defaultdict(list), []
    for day, temperature in collect_rows(run_duckdb(data_dir, duckdb_sql.READINGS)):
        if day < CUTOFF_DATE:
            temps_by_month[day.month].append(temperature)
        else:
            held_out.append((day, temperature))
    forecast = collect_rows(queries.temperature_forecast(spark, data_dir))
    predictions = {day: temperature for day, _, temperature in forecast}

    def rmse(predict):
        return math.sqrt(
            fmean((predict(day) - temperature) ** 2 for day, temperature in held_out)
        )

    errors = rmse(predictions.get), rmse(lambda day: fmean(temps_by_month[day.month]))
    assert errors[0] < errors[1]
    assert {day: count for day, count, _ in forecast} == Counter(
        day for day, _ in held_out
    )
    (metrics,) = collect_rows(queries.temperature_forecast_error(spark, data_dir))
    assert metrics == pytest.approx((len(held_out), *errors))


def test_forecast_learns_seasonality_without_leaking_held_out_readings(table):
    days = [CUTOFF_DATE - timedelta(offset) for offset in range(1, 1500, 3)]
    history = [
        (day, round(10 - 20 * math.cos((CUTOFF_DATE - day).days / 58.13)))
        for day in days
    ]

    def predict(held_out_temp):
        readings_df = table(
            READINGS_SCHEMA, [*history, (date(2020, 7, 2), held_out_temp)]
        )
        return (
            SeasonalForecast(readings_df, CUTOFF_DATE).predictions().first().predicted
        )

    assert predict(held_out_temp=0) == pytest.approx(30, abs=0.5)
    assert predict(held_out_temp=0) == pytest.approx(predict(held_out_temp=2**31 - 1))


@pytest.mark.parametrize(
    ("past", "expected"), [([], 0.0), ([(date(1990, 5, 5), 12)], 12.0)]
)
def test_forecast_handles_empty_or_single_row_training_set(table, past, expected):
    forecast = SeasonalForecast(
        table(READINGS_SCHEMA, [*past, (CUTOFF_DATE, 3)]), CUTOFF_DATE
    )
    assert forecast.predictions().first().predicted == pytest.approx(expected)
    assert forecast.errors().first().monthly_mean_rmse == pytest.approx(
        abs(expected - 3)
    )


def test_forecast_is_finite_for_extreme_dates_and_readings(spark, odd_dir):
    held_out_sql = f"""
        SELECT reading_date, count(*) FROM ({duckdb_sql.READINGS})
        WHERE year(reading_date) >= 2020 GROUP BY reading_date
    """
    forecast = collect_rows(queries.temperature_forecast(spark, odd_dir))
    assert row_multiset(row[:2] for row in forecast) == row_multiset(
        run_duckdb(odd_dir, held_out_sql)
    )
    assert all(math.isfinite(predicted) for *_, predicted in forecast)


def test_forecast_is_robust_to_heavily_duplicated_reading(table):
    history = [(CUTOFF_DATE - timedelta(offset), 10) for offset in range(1, 8000)]
    duplicates = [(date(2010, 7, 4), 20)] * 4000
    forecast = SeasonalForecast(
        table(READINGS_SCHEMA, [*history, *duplicates, (date(2020, 7, 4), 10)]),
        CUTOFF_DATE,
    )
    assert forecast.predictions().first().predicted == pytest.approx(10, abs=1)


@pytest.mark.parametrize("degrees", [9999, 99_999, -(2**31)])
def test_forecast_is_robust_to_single_outlier(spark, lines, larger_dir, degrees):
    with_outlier_df = load(spark, larger_dir, "temperature_lines").union(
        lines(f"2019-7-4\t{degrees}")
    )
    errors = (
        SeasonalForecast(readings.parse_readings(with_outlier_df), CUTOFF_DATE)
        .errors()
        .first()
    )
    assert errors.model_rmse < min(errors.monthly_mean_rmse, 4)


@pytest.mark.parametrize("partitions", [1, 5])
def test_aggregate_hottest_days_returns_top_two_distinct_days(lines, partitions):
    texts = [
        "2020-1-1\t-5",
        "2020-1-2\t0",
        "2020-1-2\t-1",
        "2020-1-4\t-1",
        "2020-1-3\t-1",
    ]
    parsed_df = readings.parse_readings(lines(*texts, "2019-6-1\t38", "2019-6-1\t39"))
    assert row_multiset(
        readings.aggregate_hottest_days(parsed_df.repartition(partitions))
    ) == row_multiset([(2020, 1, [(2, 0), (3, -1)]), (2019, 6, [(1, 39)])])
