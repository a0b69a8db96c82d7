"""CLI commands that process the temperature reading text files at `source`."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.weather import readings
from tallymill.jobs.weather.forecast import SeasonalForecast
from tallymill.sources.text import read_lines

logger = logging.getLogger(__name__)


def hottest_days(
    spark: SparkSession, source: str, count: int = 2, strict: bool = False
) -> DataFrame:
    """Find the hottest days of each month. With --strict, a malformed line fails the job."""
    return readings.hottest_days(
        readings.parse_readings(read_lines(spark, source), strict), count
    )


def forecast_temperature(spark: SparkSession, source: str, cutoff: str) -> DataFrame:
    """Train on readings before the cutoff (yyyy-mm-dd) and predict the dates on or after it."""
    readings_df = readings.parse_readings(read_lines(spark, source))
    forecast = SeasonalForecast(readings_df, date.fromisoformat(cutoff))
    logger.info(
        "error on the held-out readings: %s", forecast.errors().first().asDict()
    )
    return forecast.predictions()
