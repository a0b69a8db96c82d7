"""Reference implementations of the weather queries in DuckDB SQL."""

READINGS = """
    SELECT try_cast(f[1] AS DATE) AS reading_date, try_cast(f[2] AS INT) AS temperature
    FROM (SELECT string_split(line, chr(9)) AS f FROM temperature_lines)
    WHERE regexp_full_match(f[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND f[1] >= '0001'
      AND regexp_full_match(f[2], '[+-]?[0-9]+')
      AND reading_date IS NOT NULL AND temperature IS NOT NULL
"""
_READINGS_WITH_DATE_PARTS = f"""
    SELECT year(reading_date)::INT AS year, month(reading_date)::INT AS month,
           day(reading_date)::INT AS day, temperature
    FROM ({READINGS})
"""
_DAILY_HIGHS = f"""
    SELECT year, month, day, max(temperature) AS temperature FROM ({_READINGS_WITH_DATE_PARTS}) GROUP BY ALL
"""
_RANK_IN_MONTH = (
    "row_number() OVER (PARTITION BY year, month ORDER BY temperature DESC, day)"
)

RANKED_DAYS_PER_MONTH = (
    f"SELECT *, {_RANK_IN_MONTH}::INT AS place FROM ({_DAILY_HIGHS})"
)

HOTTEST_DAYS_PER_MONTH = f"""
    SELECT year, month, place, day, temperature FROM ({RANKED_DAYS_PER_MONTH}) WHERE place <= 2
"""

CUSTOM_RECORD_COMBINER = f"""
    SELECT year, month, list(struct_pack(day, temperature) ORDER BY place) AS hottest
    FROM ({HOTTEST_DAYS_PER_MONTH}) GROUP BY year, month
"""

READINGS_SORTED_PER_MONTH = f"""
    SELECT year, month, {_RANK_IN_MONTH} AS place, day, temperature FROM ({_READINGS_WITH_DATE_PARTS})
"""

MONTH_DAY_LOOKUP = f"""
    SELECT year, month,
           list(struct_pack(day, temperature) ORDER BY temperature DESC, day) AS day_highs,
           coalesce(max(temperature) FILTER (day = 1), 0) AS looked_up
    FROM ({_DAILY_HIGHS}) GROUP BY year, month
"""
