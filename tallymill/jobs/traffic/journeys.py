"""Sessionization and funnel analysis for site visitors.

Both require page views with a numeric `time_ms`. To limit skew, neither shuffles all raw rows of
a high-volume visitor, such as a crawler, to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import join
from tallymill.operators.sets import stack
from tallymill.plans.reuse import saved

SESSION_GAP_MS = 30 * 60 * 1000

_VISITOR_KEY = ["site", "ip"]


def sessionize_views(views: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per session for each site and IP, splitting on gaps longer than `gap_ms`.

    Views in a time bucket one gap wide always share a session, so each bucket is pre-aggregated to
    one row before the shuffle. Only those rows are sorted.
    """
    if gap_ms < 0:
        raise ValueError("gap_ms must not be negative")
    time_buckets = views.groupBy(
        *_VISITOR_KEY, F.expr(f"time_ms div {gap_ms + 1}")
    ).agg(
        F.min("time_ms").alias("start_ms"),
        F.max("time_ms").alias("end_ms"),
        F.count("*").alias("views"),
    )
    visitor_window = Window.partitionBy(*_VISITOR_KEY).orderBy("start_ms")
    is_new_session = F.col("start_ms") - F.lag("end_ms").over(visitor_window) > gap_ms
    sessionized = time_buckets.withColumn("begins", is_new_session)
    sessionized = sessionized.withColumn(
        "visit_no", F.count_if("begins").over(visitor_window)
    )
    sessions = sessionized.groupBy(*_VISITOR_KEY, "visit_no").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("views").alias("views"),
    )
    return sessions.drop("visit_no")


def build_action_funnel(views: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Count the `visitors` per site who reach each `step` of the `actions` funnel.

    Steps must occur in order, with strictly increasing timestamps. Views with a null action are
    ignored; every remaining site gets a row for each step, even if the count is 0. Only the
    earliest time a visitor reached a step is needed to evaluate the next one.
    """
    if not actions:
        raise ValueError("a funnel needs at least one action")
    action = F.col("action")
    event_time = F.col("time_ms")
    # For actions outside the funnel, keep only the site.
    in_funnel = action.isin(*actions)
    event_cols = (
        F.when(in_funnel, F.col(name)).alias(name)
        for name in ("ip", "action", "time_ms")
    )
    events = saved(
        views.filter(action.isNotNull()).select("site", *event_cols).distinct(),
        "funnel",
    )

    steps = F.explode(F.sequence(F.lit(1), F.lit(len(actions)))).alias("step")
    step_counts = [
        events.select("site").distinct().select("site", steps, F.lit(0).alias("n"))
    ]
    conversions = None
    for step, step_action in enumerate(actions, start=1):
        step_events = events.filter(action == step_action)
        if conversions is not None:
            step_events = join(
                step_events, conversions, _VISITOR_KEY, right_is_unique=True
            ).filter(event_time > F.col("since"))
        conversions = saved(
            step_events.groupBy(*_VISITOR_KEY).agg(F.min(event_time).alias("since")),
            "funnel-step",
        )
        step_counts.append(
            conversions.select("site", F.lit(step).alias("step"), F.lit(1).alias("n"))
        )
    totals = (
        stack(*step_counts).groupBy("site", "step").agg(F.sum("n").alias("visitors"))
    )
    action_name = F.element_at(F.lit(list(actions)), F.col("step")).alias("action")
    return totals.select("site", "step", action_name, "visitors")
