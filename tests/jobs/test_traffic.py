import math
import random
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from tallymill.jobs.traffic import duckdb_sql, journeys, log, queries, reports
from tallymill.jobs.traffic.incremental import DailyTraffic
from tests.helpers import (
    row_multiset,
    reference_components,
    physical_plan,
    collect_rows,
    run_duckdb,
)
from tests.odd_data import make_log_line


def test_views_and_visitors_rank_sites_differently(lines):
    log_lines = [
        make_log_line(ip=str(view % (8 - n)), site=f"s{n}")
        for n in range(1, 8)
        for view in range(2 * n + 6)
    ]
    views_df = log.parse_page_views(lines(*log_lines))
    assert collect_rows(reports.most_viewed(views_df, 2)) == [
        (1, "s7", 20),
        (2, "s6", 18),
    ]
    assert collect_rows(reports.most_visited(views_df, 2)) == [
        (1, "s1", 7),
        (2, "s2", 6),
    ]


def test_strict_mode_raises_on_missing_fields(lines):
    views_df = log.parse_page_views(lines(make_log_line(), "too\tshort"), strict=True)
    with pytest.raises(SparkRuntimeException, match="has no site: too"):
        reports.most_viewed(views_df, 1).collect()


def test_visitor_changes_match_set_differences_across_months(table):
    rng = random.Random(5)
    days = [date(1969, 10, 20) + timedelta(n) for n in range(150)]
    ips_by_day = {day: set(rng.sample("abcd", rng.randint(0, 4))) for day in days}
    views = [("s", day, ip) for day in days for ip in ips_by_day[day]] * 2
    expected = [
        (
            "s",
            day,
            len(current & previous),
            len(current - previous),
            len(previous - current),
        )
        for day, current, previous in zip(
            days, ips_by_day.values(), [set(), *ips_by_day.values()]
        )
        if current
    ]
    changes_df = reports.visitor_changes(
        table("site string, day date, ip string", views)
    )
    assert row_multiset(changes_df) == row_multiset(expected)


def test_overlap_includes_disjoint_audiences_and_requires_two_sites(lines):
    views_df = log.parse_page_views(
        lines(make_log_line("1", site="a"), make_log_line("2", site="b"))
    )
    assert collect_rows(reports.compute_audience_overlap(views_df, 5)) == [
        ("a", "b", 0, 1, 1)
    ]
    assert reports.compute_audience_overlap(views_df, 1).isEmpty()


def test_overlap_supports_any_number_of_sites(lines):
    log_lines = [
        make_log_line(str(ip), site=f"{site:02}")
        for site in range(70)
        for ip in range(site + 1)
    ]
    assert row_multiset(
        reports.compute_audience_overlap(log.parse_page_views(lines(*log_lines)), 70)
    ) == row_multiset(
        (f"{a:02}", f"{b:02}", a + 1, 0, b - a) for b in range(70) for a in range(b)
    )


def test_session_ends_only_when_inactivity_exceeds_gap(table):
    times = [0, 0, 10, 20, 21, 32, 42, 53]
    rows = [("s", "a", time) for time in times] + [("s", "b", 25), ("t", "a", 25)]
    sessions_df = journeys.sessionize_views(
        table("site string, ip string, time_ms bigint", rows), 10
    )
    assert row_multiset(sessions_df) == row_multiset(
        [("s", "a", 0, 21, 5), ("s", "a", 32, 42, 2), ("s", "a", 53, 53, 1)]
        + [("s", "b", 25, 25, 1), ("t", "a", 25, 25, 1)]
    )


def test_funnel_requires_increasing_timestamps_and_allows_repeated_actions(
    table, either_size
):
    events = {
        "all": "a1 x2 b3 a4",
        "tied": "a1 b1",
        "early": "b1 a2 a3",
        "two": "a1 a2 b2",
    }
    rows = [
        ("s", ip, event[0], int(event[1]))
        for ip in events
        for event in events[ip].split()
    ]
    rows += [("other", "all", "x", 1), ("short", "all", None, 1)]
    views_df = table("site string, ip string, action string, time_ms bigint", rows)
    assert row_multiset(
        journeys.build_action_funnel(views_df, ["a", "b", "a"])
    ) == row_multiset(
        [("s", 1, "a", 4), ("s", 2, "b", 2), ("s", 3, "a", 1)]
        + [("other", 1, "a", 0), ("other", 2, "b", 0), ("other", 3, "a", 0)]
    )


def test_ingested_table_prunes_day_partitions_and_is_never_overwritten(
    spark, lines, folder
):
    lines_df = lines(
        make_log_line(day="2024-03-01", user=""), make_log_line(day="2024-03-02")
    )
    result = log.ingest(lines_df, "ingested_log", folder("log"))
    first_day_df = spark.table("ingested_log").filter("day = '2024-03-01'")

    assert collect_rows(first_day_df.select("user_id")) == [(None,)]
    assert "PartitionFilters: [isnotnull(day" in physical_plan(first_day_df)
    assert result.rejected.isEmpty()
    with pytest.raises(ValueError, match="already exists"):
        log.ingest(lines_df, "ingested_log", folder("other"))


def test_log_with_only_malformed_lines_is_fully_quarantined(lines, folder):
    result = log.ingest(lines("", make_log_line(time="soon")), "bad_log", folder("log"))
    assert result.accepted.isEmpty()
    assert row_multiset(result.rejected) == row_multiset(
        [("", "wrong number of fields"), (make_log_line(time="soon"), "bad time")]
    )


def test_load_delivery_is_idempotent_and_late_data_updates_earlier_days(
    spark, lines, folder
):
    deliveries = {
        "b": lines(make_log_line("1"), make_log_line("1")),
        "a": lines(
            make_log_line("1"), make_log_line("2"), make_log_line("1", day="2024-03-04")
        ),
    }
    loaded = [
        DailyTraffic(spark, folder("table")).load_delivery(name, deliveries[name])
        for name in "bab"
    ]
    assert loaded == [True, True, False]
    assert row_multiset(DailyTraffic(spark, folder("table")).read()) == row_multiset(
        [(date(2024, 3, 1), "s", 4, 2), (date(2024, 3, 4), "s", 1, 1)]
    )


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_identity_groups_match_reference_connected_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    log_lines = collect_rows(
        run_duckdb(data_dir, "SELECT string_split(line, chr(9)) FROM access_log")
    )
    ip_user_pairs = [
        (fields[0], fields[4]) for (fields,) in log_lines if fields[5:] and fields[0]
    ]
    edges = [
        (("ip", ip), ("user", user) if user else ("ip", ip))
        for ip, user in ip_user_pairs
    ]
    groups = [
        [name for kind, name in nodes if kind == "ip"]
        for nodes in reference_components(edges)
    ]

    assert max(map(len, groups)) > 2
    assert row_multiset(
        queries.visitor_identity_groups(spark, data_dir)
    ) == row_multiset((ip, min(group), len(group)) for group in groups for ip in group)


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_approximate_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = collect_rows(run_duckdb(data_dir, duckdb_sql.SITE_TOTALS))
    approx = {
        row[0]: row[1:]
        for row in collect_rows(queries.site_visitors_approx(spark, data_dir))
    }
    sampled = dict(collect_rows(queries.site_views_from_sample(spark, data_dir)))

    assert sampled.keys() <= approx.keys() == {site for site, _, _ in exact}
    for site, views, visitors in exact:
        assert approx[site][0] == views
        assert abs(approx[site][1] - visitors) <= 0.05 * visitors
        assert abs(sampled.get(site, 0) - views) <= 60 + 18 * math.sqrt(views)
    total_views = sum(views for _, views, _ in exact)
    assert abs(sum(sampled.values()) - total_views) <= 15 * math.sqrt(total_views)


@pytest.mark.parametrize("data", ["larger_dir", "odd_dir"])
def test_log_sample_is_roughly_ten_percent_subset(spark, request, data):
    data_dir = request.getfixturevalue(data)
    all_rows = row_multiset(
        run_duckdb(data_dir, "SELECT line_id, line FROM access_log")
    )
    sample = row_multiset(queries.log_sample_seeded(spark, data_dir))
    assert sample <= all_rows
    assert abs(len(sample) - len(all_rows) / 10) <= 1.5 * math.sqrt(len(all_rows))
