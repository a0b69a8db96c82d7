"""DuckDB SQL that reproduces the results of the traffic queries."""

_FIELDS = """
    SELECT line_id, line, len(f) AS field_count, f[1] AS ip, f[2] AS region,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[3] >= '0001'
                THEN try_cast(f[3] AS DATE) END AS day,
           f[4] AS time_text, f[5] AS user_text, f[6] AS site, f[7] AS action
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM access_log)
"""
_VIEWS = f"SELECT * FROM ({_FIELDS}) WHERE field_count >= 6"
_VALIDATED_LINES = f"""
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+')
                THEN try_cast(time_text AS BIGINT) END AS time_ms,
           CASE WHEN regexp_full_match(user_text, '[+-]?[0-9]+')
                THEN try_cast(user_text AS BIGINT) END AS user_id,
           CASE WHEN field_count <> 7 THEN 'wrong number of fields'
                WHEN day IS NULL THEN 'bad day'
                WHEN time_ms IS NULL THEN 'bad time'
                WHEN user_id IS NULL AND user_text <> '' THEN 'bad user id' END AS reason
    FROM ({_FIELDS})
"""

SITE_TOTALS = f"""
    SELECT site, count(*) AS views, count(DISTINCT ip) AS visitors FROM ({_VIEWS}) GROUP BY site
"""

TOP_SITES_BY_VIEWS = f"""
    SELECT row_number() OVER (ORDER BY views DESC, site)::INT AS place, site, views
    FROM ({SITE_TOTALS}) QUALIFY place <= 5
"""

TOP_SITES_BY_VISITORS = f"""
    SELECT row_number() OVER (ORDER BY visitors DESC, site)::INT AS place, site, visitors
    FROM ({SITE_TOTALS}) QUALIFY place <= 5
"""

TOP_SITES_PER_REGION = f"""
    SELECT region, row_number() OVER (PARTITION BY region ORDER BY views DESC, site)::INT AS place,
           site, views, visitors
    FROM (SELECT region, site, count(*) AS views, count(DISTINCT ip) AS visitors
          FROM ({_VIEWS}) GROUP BY region, site)
    QUALIFY place <= 5
"""

TOP_SITE_AUDIENCE_OVERLAP = f"""
    WITH top AS ({TOP_SITES_BY_VISITORS}),
         audience AS (SELECT DISTINCT site, ip FROM ({_VIEWS}) SEMI JOIN top USING (site)),
         common AS (SELECT x.site AS site_a, y.site AS site_b, count(*) AS n
                    FROM audience x JOIN audience y USING (ip) GROUP BY ALL)
    SELECT a.site AS site_a, b.site AS site_b, coalesce(n, 0) AS shared,
           a.visitors - shared AS only_a, b.visitors - shared AS only_b
    FROM top a JOIN top b ON a.site < b.site
    LEFT JOIN common ON common.site_a = a.site AND common.site_b = b.site
"""

VISIT_FREQUENCY_HISTOGRAM = f"""
    SELECT site, views_each, count(*) AS visitors
    FROM (SELECT site, count(*) AS views_each FROM ({_VIEWS}) GROUP BY site, ip)
    GROUP BY site, views_each
"""

VISITORS_DAY_OVER_DAY = f"""
    WITH seen AS (SELECT DISTINCT site, day, ip FROM ({_VIEWS}) WHERE day IS NOT NULL),
         daily AS (SELECT t.site, t.day, count(*) AS visitors, count(y.ip) AS kept
                   FROM seen t
                   LEFT JOIN seen y ON y.site = t.site AND y.ip = t.ip AND y.day = t.day - 1
                   GROUP BY t.site, t.day)
    SELECT t.site, t.day, t.kept, t.visitors - t.kept AS gained,
           coalesce(y.visitors, 0) - t.kept AS lost
    FROM daily t LEFT JOIN daily y ON y.site = t.site AND y.day = t.day - 1
"""

SAMPLE_BY_VISITOR = f"""
    SELECT line_id, line FROM ({_VIEWS})
    WHERE ('0x' || md5('222:' || ip)[1:8])::BIGINT < 429496730
"""

ACCESS_LOG_INGEST = f"""
    SELECT ip, region, day, time_ms, user_id, site, action FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

ACCESS_LOG_QUARANTINE = (
    f"SELECT line, reason FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"
)

SITE_TRAFFIC_DAILY_MERGE = f"""
    SELECT day, site, count(*) AS views, count(DISTINCT ip) AS visitors
    FROM ({_VIEWS}) WHERE day IS NOT NULL GROUP BY day, site
"""

STREAM_SITE_TRAFFIC = f"""
    SELECT to_timestamp(time_text::BIGINT // 3600000 * 3600) AS hour_start, site,
           count(*) AS views, count(DISTINCT ip) AS visitors
    FROM ({_VIEWS}) WHERE regexp_full_match(time_text, '[0-9]{{1,13}}') GROUP BY hour_start, site
"""

_TIMED_VIEWS = f"""
    SELECT site, ip, action, try_cast(time_text AS BIGINT) AS time_ms
    FROM ({_VIEWS}) WHERE regexp_full_match(time_text, '[0-9]{{1,13}}')
"""

SITE_VISIT_SESSIONS = f"""
    SELECT site, ip, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS views
    FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY site, ip ORDER BY time_ms)
                        AS visit_no
          FROM (SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY site, ip ORDER BY time_ms)
                              AS pause
                FROM ({_TIMED_VIEWS})))
    GROUP BY site, ip, visit_no
"""

SITE_ACTION_FUNNEL = f"""
    WITH views AS (SELECT * FROM ({_TIMED_VIEWS}) WHERE action IS NOT NULL),
         opened AS (SELECT * FROM views WHERE action = 'Open'),
         searched AS (SELECT * FROM views v WHERE action = 'Search' AND time_ms >
                          (SELECT min(time_ms) FROM opened WHERE site = v.site AND ip = v.ip)),
         checked_out AS (SELECT * FROM views v WHERE action = 'Checkout' AND time_ms >
                             (SELECT min(time_ms) FROM searched WHERE site = v.site AND ip = v.ip))
    SELECT site, step, action, count(DISTINCT ip) AS visitors
    FROM (SELECT DISTINCT site, unnest([1, 2, 3]) AS step,
                 unnest(['Open', 'Search', 'Checkout']) AS action FROM views)
    LEFT JOIN (FROM opened UNION ALL FROM searched UNION ALL FROM checked_out) USING (site, action)
    GROUP BY site, step, action
"""
