"""Commands that process the access log files at `source`."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.jobs.traffic import journeys, log, reports
from tallymill.jobs.traffic.identity import resolve_identities
from tallymill.jobs.traffic.incremental import DailyTraffic, HourlyTraffic
from tallymill.sources.text import read_lines
from tallymill.streaming.sources import read_text_stream

logger = logging.getLogger(__name__)


def top_sites(
    spark: SparkSession,
    source: str,
    by: Literal["views", "visitors", "views-per-region"] = "views",
    count: int = 5,
    strict: bool = False,
) -> DataFrame:
    """Rank the sites in an access log. With --strict, a line with no site field fails the job."""
    report_fn = {
        "views": reports.most_viewed,
        "visitors": reports.most_visited,
        "views-per-region": reports.most_viewed_per_region,
    }[by]
    return report_fn(log.parse_page_views(read_lines(spark, source), strict), count)


def visitor_changes(spark: SparkSession, source: str) -> DataFrame:
    """Count each site's retained, gained and lost visitors day over day."""
    return reports.visitor_changes(
        log.dated(log.parse_page_views(read_lines(spark, source)))
    )


def cut_visits(spark: SparkSession, source: str, gap_minutes: float = 30) -> DataFrame:
    """Sessionize page views per site and visitor, splitting on inactivity longer than the gap."""
    views = log.parse_event_time(log.parse_page_views(read_lines(spark, source)))
    return journeys.sessionize_views(views, round(gap_minutes * 60_000))


def funnel(spark: SparkSession, source: str, *, actions: Sequence[str]) -> DataFrame:
    """Count the visitors per site who reach each step of an action funnel."""
    return journeys.build_action_funnel(
        log.parse_event_time(log.parse_page_views(read_lines(spark, source))), actions
    )


def group_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Group the IP addresses in an access log that are linked by shared user ids."""
    return resolve_identities(log.parse_page_views(read_lines(spark, source)))


def sample_visitors(
    spark: SparkSession, source: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all log lines for a deterministic sample of visitors."""
    return log.sample_visitors(read_lines(spark, source), fraction, seed)


def ingest_log(
    spark: SparkSession, source: str, table: str, location: str
) -> DataFrame:
    """Load an access log into a new table at a new location, and count the quarantined lines."""
    return (
        log.ingest(read_lines(spark, source), table, location)
        .rejected.groupBy("reason")
        .count()
    )


def merge_log_delivery(spark: SparkSession, source: str, store: str, name: str) -> None:
    """Idempotently merge a named delivery of log files into the daily traffic table."""
    if not DailyTraffic(spark, store).load_delivery(name, read_lines(spark, source)):
        logger.info("delivery %s was loaded before; nothing changed", name)


def follow_log(
    spark: SparkSession,
    source: str,
    store: str,
    interval: str = "1 minute",
    drain: bool = False,
) -> StreamingQuery:
    """Incrementally update the hourly traffic table as log files arrive."""
    lines = read_text_stream(spark, source)
    return HourlyTraffic(spark, store).start(lines, None if drain else interval)


def read_traffic(
    spark: SparkSession, period: Literal["daily", "hourly"], store: str
) -> DataFrame:
    """Read the table that merge-log-delivery or follow-log keeps."""
    return {"daily": DailyTraffic, "hourly": HourlyTraffic}[period](spark, store).read()
