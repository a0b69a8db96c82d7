"""Ranking and forecast queries over the `temperature_lines` dataset."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.weather import readings
from tallymill.jobs.weather.forecast import SeasonalForecast
from tallymill.operators.mergeable import AggregateRules
from tallymill.sources.datasets import load, load_text_files

FORECAST_FROM = date(2020, 1, 1)

logger = logging.getLogger(__name__)


def hottest_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two hottest distinct days of each month, reading from the text files."""
    lines = load_text_files(spark, data_dir, "temperature_lines")
    hottest_df = readings.hottest_days(readings.parse_readings(lines), count=2)
    return hottest_df.select("year", "month", "place", "day", "temperature")


def custom_record_combiner(
    spark: SparkSession,
    data_dir: str,
    rules: AggregateRules = readings.TWO_HOTTEST_DAYS,
) -> DataFrame:
    """List each month's two hottest days using a Python aggregator on (day, temperature) pairs."""
    return readings.aggregate_hottest_days(_load_readings(spark, data_dir), rules)


def ranked_days_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily high with its rank within the month."""
    return readings.hottest_days(_load_readings(spark, data_dir))


def readings_sorted_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its rank within the month."""
    ranked_df = readings.rank_readings(_load_readings(spark, data_dir))
    return ranked_df.select("year", "month", "place", "day", "temperature")


def month_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's array of daily highs and the high for day 1 (0 if missing)."""
    return readings.build_month_lookups(
        _load_readings(spark, data_dir), day=1, default=0
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings before 2020, predict each day from 2020 onward and log the error."""
    forecast = SeasonalForecast(_load_readings(spark, data_dir), FORECAST_FROM)
    logger.info(
        "error on the held-out readings: %s", forecast.errors().first().asDict()
    )
    return forecast.predictions()


def temperature_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE of the forecast and a monthly mean baseline on readings from 2020 onward."""
    return SeasonalForecast(_load_readings(spark, data_dir), FORECAST_FROM).errors()


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.parse_readings(load(spark, data_dir, "temperature_lines"))
