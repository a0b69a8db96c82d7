"""Time windows aligned to the Unix epoch, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the tumbling window of length `seconds` that contains `timestamp`."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def window_starts(timestamp: Column, length_seconds: int, slide_seconds: int) -> Column:
    """Return an array of the start times of all sliding windows that contain `timestamp`."""
    if slide_seconds <= 0 or length_seconds <= 0 or length_seconds % slide_seconds:
        raise ValueError("a window's length must be a positive multiple of its slide")
    latest_start = F.unix_seconds(period_start(timestamp, slide_seconds))
    offsets = range(0, length_seconds, slide_seconds)
    return F.array(*(F.timestamp_seconds(latest_start - offset) for offset in offsets))
