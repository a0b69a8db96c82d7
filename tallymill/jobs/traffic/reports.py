"""Page view reports. Visitors are identified by IP, and ties are broken by site, ascending.

Visitor counts use a two-stage aggregation, first by site and IP, so that a popular site's rows
are spread across all tasks instead of causing skew.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ranking import ascending, descending, top_per_group, top_rows
from tallymill.operators.sampling import estimate_distinct
from tallymill.plans.reuse import saved
from tallymill.sources.datasets import from_rows

_DAYS_PER_BITMAP = 30


def visits(views: DataFrame, *keys: str) -> DataFrame:
    """Count `views` grouped by IP and `keys`."""
    return views.groupBy("ip", *keys).agg(F.count("*").alias("views"))


def count_views_and_visitors(views: DataFrame, *keys: str) -> DataFrame:
    """Return exact counts of `views` and distinct `visitors`, grouped by `keys`."""
    aggregates = F.sum("views").alias("views"), F.count("*").alias("visitors")
    return visits(views, *keys).groupBy(*keys).agg(*aggregates)


def most_viewed(views: DataFrame, count: int) -> DataFrame:
    """Return the top `count` sites by page views."""
    totals = views.groupBy("site").agg(F.count("*").alias("views"))
    return top_rows(totals, [descending("views"), ascending("site")], count)


def most_visited(views: DataFrame, count: int) -> DataFrame:
    """Return the top `count` sites by distinct visitors."""
    totals = count_views_and_visitors(views, "site").drop("views")
    return top_rows(totals, [descending("visitors"), ascending("site")], count)


def most_viewed_per_region(views: DataFrame, count: int) -> DataFrame:
    """Return each region's top `count` sites by page views, with regional visitor counts."""
    totals = count_views_and_visitors(views, "region", "site")
    top_sites = top_per_group(
        totals, ["region"], [descending("views"), ascending("site")], count
    )
    return top_sites.select("region", "place", "site", "views", "visitors")


def count_visit_frequencies(views: DataFrame) -> DataFrame:
    """Count the `visitors` who viewed each site exactly `views_each` times."""
    views_per_visitor = visits(views, "site").withColumnRenamed("views", "views_each")
    return views_per_visitor.groupBy("site", "views_each").agg(
        F.count("*").alias("visitors")
    )


def visitor_changes(dated_views: DataFrame) -> DataFrame:
    """Count visitors `kept`, `gained` and `lost` day over day, for each site and day with views.

    Each visitor's active days on a site are shuffled as a bitmap, which avoids a self-join.
    """
    active_today = F.bit_get("days", F.col("bit")) == 1
    active_yesterday = F.bit_get("days", F.col("bit") - 1) == 1
    day = F.date_from_unix_date(F.col("first_day") + F.col("bit") - 1)
    changes = (
        _build_activity_bitmaps(dated_views)
        .withColumn("bit", F.explode(F.sequence(F.lit(1), F.lit(_DAYS_PER_BITMAP))))
        .filter(active_today | active_yesterday)
        .groupBy("site", day.alias("day"))
        .agg(
            F.count_if(active_today & active_yesterday).alias("kept"),
            F.count_if(~active_yesterday).alias("gained"),
            F.count_if(~active_today).alias("lost"),
        )
    )
    return changes.filter(F.col("kept") + F.col("gained") > 0)


def compute_audience_overlap(views: DataFrame, count: int) -> DataFrame:
    """Count shared and exclusive visitors for each pair of the `count` most visited sites.

    Visitors are first aggregated by their set of top sites to avoid exploding pairs per visitor.
    """
    site_visitors = saved(views.select("ip", "site").distinct(), "site-visitors")
    totals = site_visitors.groupBy("site").agg(F.count("*").alias("visitors"))
    top_counts = dict(totals.orderBy(F.desc("visitors"), "site").limit(count).collect())
    sites = F.col("sites")
    overlap = (
        site_visitors.filter(F.col("site").isin(*top_counts))
        .groupBy("ip")
        .agg(F.sort_array(F.collect_list("site")).alias("sites"))
        .groupBy(sites)
        .count()
        .select("*", F.posexplode(sites).alias("index", "site_a"))
        .withColumn(
            "site_b", F.explode(F.slice(sites, F.col("index") + 2, F.size(sites)))
        )
        .groupBy("site_a", "site_b")
        .agg(F.sum("count").alias("shared"))
    )
    pairs = [
        (a, b, top_counts[a], top_counts[b])
        for a, b in combinations(sorted(top_counts), 2)
    ]
    shared_count = F.zeroifnull("shared")
    return (
        from_rows(
            views.sparkSession,
            pairs,
            "site_a string, site_b string, a bigint, b bigint",
        )
        .join(overlap, ["site_a", "site_b"], "left")
        .withColumns(
            {
                "shared": shared_count,
                "only_a": F.col("a") - shared_count,
                "only_b": F.col("b") - shared_count,
            }
        )
        .drop("a", "b")
    )


def estimated_visitors(views: DataFrame) -> DataFrame:
    """Return each site's exact `views` and its `estimated_visitors`, typically accurate to 2%."""
    column_mapping = {"row_count": "views", "estimated_distinct": "estimated_visitors"}
    return estimate_distinct(views, ["site"], "ip").withColumnsRenamed(column_mapping)


def estimated_views(sampled_views: DataFrame, fraction: float) -> DataFrame:
    """Estimate each sampled site's page views by dividing its count by the sampling `fraction`."""
    estimate = F.round(F.count("*") / fraction).cast("bigint")
    return sampled_views.groupBy("site").agg(estimate.alias("estimated_views"))


def _build_activity_bitmaps(dated_views: DataFrame) -> DataFrame:
    """Build a bitmap of active `days` per site, IP and date bucket.

    Bit 1 marks a view on the bucket's `first_day`, and higher bits mark the following days. Bit 0
    carries over the last day of the previous bucket.
    """
    epoch_day = F.unix_date("day")
    bucket_start = epoch_day - F.pmod(epoch_day, F.lit(_DAYS_PER_BITMAP))
    is_last_day = epoch_day - bucket_start == _DAYS_PER_BITMAP - 1
    buckets = F.when(is_last_day, F.array(bucket_start, epoch_day + 1)).otherwise(
        F.array(bucket_start)
    )
    return (
        dated_views.withColumn("first_day", F.explode(buckets))
        .groupBy("ip", "site", "first_day")
        .agg(
            F.expr("bit_or(shiftleft(1, unix_date(day) - first_day + 1))").alias("days")
        )
    )
