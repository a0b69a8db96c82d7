"""Reports, samples and tables built from the `access_log` dataset."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.traffic import journeys, log, reports
from tallymill.jobs.traffic.identity import resolve_identities
from tallymill.jobs.traffic.incremental import DailyTraffic, HourlyTraffic
from tallymill.operators.sampling import sample_rows
from tallymill.plans.reuse import saved, scratch_path
from tallymill.sources.datasets import load, load_text_files
from tallymill.sources.warehouse import create_scratch_database
from tallymill.streaming.control import ZERO_TRIGGER_INTERVAL
from tallymill.streaming.replay import Replay, delivery_boundaries

TOP_SITES = 5
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 222
PURCHASE_ACTIONS = ("Open", "Search", "Checkout")


def top_sites_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sites in the log files by page views."""
    return reports.most_viewed(
        log.parse_page_views(_load_log_files(spark, data_dir)), TOP_SITES
    )


def top_sites_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sites in the log files by distinct IP count."""
    return reports.most_visited(
        log.parse_page_views(_load_log_files(spark, data_dir)), TOP_SITES
    )


def top_sites_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five most viewed sites, with view and visitor counts."""
    return reports.most_viewed_per_region(_load_page_views(spark, data_dir), TOP_SITES)


def top_site_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared visitors for each pair of the five most visited sites."""
    return reports.compute_audience_overlap(
        _load_page_views(spark, data_dir), TOP_SITES
    )


def visit_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of page views per visitor for each site."""
    return reports.count_visit_frequencies(_load_page_views(spark, data_dir))


def visitors_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's retained, gained and lost visitors day over day."""
    return reports.visitor_changes(log.dated(_load_page_views(spark, data_dir)))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each IP to the group of IPs linked to it by shared user ids."""
    return resolve_identities(_load_page_views(spark, data_dir))


def site_visit_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = journeys.SESSION_GAP_MS
) -> DataFrame:
    """Sessionize the log files and save the result. The inactivity gap defaults to 30 minutes."""
    views = log.parse_event_time(log.parse_page_views(_load_log_files(spark, data_dir)))
    return saved(journeys.sessionize_views(views, gap_ms), "visits")


def site_action_funnel(
    spark: SparkSession, data_dir: str, actions: Sequence[str] = PURCHASE_ACTIONS
) -> DataFrame:
    """Count visitors per site at each funnel step (by default Open, Search, Checkout)."""
    return journeys.build_action_funnel(
        log.parse_event_time(_load_page_views(spark, data_dir)), actions
    )


def site_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's view count and approximate distinct visitor count."""
    return reports.estimated_visitors(_load_page_views(spark, data_dir))


def log_sample_seeded(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a seeded random sample of log lines, 10% by default."""
    return sample_rows(load(spark, data_dir, "access_log"), "line_id", fraction, seed)


def site_views_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page views per site from a 10% sample of the log, parsing only sampled lines."""
    sampled = log.parse_page_views(log_sample_seeded(spark, data_dir))
    return reports.estimated_views(sampled, SAMPLE_FRACTION)


def sample_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines for a deterministic 10% sample of visitors."""
    return log.sample_visitors(
        load(spark, data_dir, "access_log"), SAMPLE_FRACTION, SAMPLE_SEED
    )


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines from the log files into a typed warehouse table and return it."""
    table = f"{create_scratch_database(spark, 'traffic')}.access_log"
    log.ingest(
        _load_log_files(spark, data_dir), table, scratch_path(spark, "access-log")
    )
    return spark.table(table).select(*log.LOG_FIELDS)


def access_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion would quarantine, each with its first validation error."""
    return log.validate_lines(load(spark, data_dir, "access_log")).rejected


def site_traffic_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log in three deliveries and return daily views and visitors per site."""
    lines = load(spark, data_dir, "access_log")
    line_id = F.col("line_id")
    table = DailyTraffic(spark, scratch_path(spark, "daily-traffic"))
    boundary_filters = [
        F.lit(True),
        *(line_id > bound for bound in delivery_boundaries(lines, line_id)),
        F.lit(False),
    ]
    for index, (after_start, after_end) in enumerate(pairwise(boundary_filters)):
        table.load_delivery(f"part-{index}", lines.filter(after_start & ~after_end))
    return table.read()


def stream_site_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly views and visitors per site with a streaming query restarted mid-run."""
    replay = Replay.in_order(load(spark, data_dir, "access_log"), F.col("line_id"))
    table = HourlyTraffic(spark, scratch_path(spark, "hourly-traffic"))
    replay.play_with_restart(
        lambda: table.start(replay.stream(), ZERO_TRIGGER_INTERVAL)
    )
    return table.read()


def _load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_text_files(spark, data_dir, "access_log")


def _load_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return log.parse_page_views(load(spark, data_dir, "access_log"))
