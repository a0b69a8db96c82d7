"""DuckDB reference SQL for the final results of the line-stream queries."""

from tallymill.jobs.words.duckdb_sql import WORDS_OF_LINE

_PARSED_LINES = """
    SELECT line_id, line, floor(epoch(received_at))::BIGINT AS second,
           to_timestamp(floor(epoch(received_at) / 5) * 5) AS period_start,
           f[1] AS line_key, f[2] AS second_field,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END AS number
    FROM (SELECT *, string_split(line, ' ') AS f FROM socket_lines)
"""
_WINDOWED_LINES = f"""
    SELECT *, to_timestamp(second - unnest([0, 1, 2, 3, 4])) AS window_start FROM ({_PARSED_LINES})
"""
_RUNNING_WINDOW = "OVER (PARTITION BY line_key ORDER BY line_id)"

STREAM_PARSE_LINES = (
    f"SELECT line_id, line_key AS first_field, second_field FROM ({_PARSED_LINES})"
)

STREAM_SCALE_NUMBERS = (
    f"SELECT line_id, line_key, number::BIGINT * 10 AS scaled FROM ({_PARSED_LINES})"
)

STREAM_ALLOWLIST = f"SELECT line_id, line_key, number FROM ({_PARSED_LINES}) WHERE number BETWEEN 1 AND 5"

STREAM_ALLOWLIST_REFRESH = f"""
    SELECT line_id, line_key, number, if(second = min(second) OVER (), 1, 2) AS list_no
    FROM ({_PARSED_LINES}) QUALIFY if(list_no = 1, number BETWEEN 1 AND 5, number BETWEEN 6 AND 15)
"""

STREAM_CUSTOM_SOURCE = "SELECT line_id, received_at, line FROM socket_lines"

STREAM_BATCH_WORD_COUNTS = f"""
    SELECT period_start AS batch_start, word, count(*) AS occurrences
    FROM (SELECT period_start, unnest({WORDS_OF_LINE}) AS word FROM ({_PARSED_LINES})) GROUP BY ALL
"""

STREAM_TUMBLING_COUNTS = f"""
    SELECT period_start AS window_start, line_key, count(*) AS line_count
    FROM ({_PARSED_LINES}) GROUP BY ALL
"""

STREAM_SLIDING_COUNTS = f"""
    SELECT window_start, line_key, count(*) AS line_count FROM ({_WINDOWED_LINES}) GROUP BY ALL
"""

STREAM_SLIDING_SUMS = f"""
    SELECT window_start, line_key, count(*) AS line_count, sum(number)::BIGINT AS total
    FROM ({_WINDOWED_LINES}) WHERE number IS NOT NULL GROUP BY ALL
"""

STREAM_WINDOW_PARTIALS = f"""
    SELECT window_start, to_timestamp(second) AS batch_start, line_key, count(*) AS line_count
    FROM ({_WINDOWED_LINES}) GROUP BY ALL
"""

STREAM_TOP_KEYS = f"""
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY line_count DESC, line_key)::INT
               AS place,
           line_key, line_count
    FROM ({STREAM_TUMBLING_COUNTS}) QUALIFY place <= 5
"""

STREAM_RUNNING_COUNTS = f"""
    SELECT line_key, count(*) AS line_count, count(*) FILTER (number > 0) AS positive_count
    FROM ({_PARSED_LINES}) GROUP BY line_key
"""

STREAM_RUNNING_TOTALS = f"""
    SELECT line_id, line_key, count(*) {_RUNNING_WINDOW} AS running_total FROM ({_PARSED_LINES})
"""

STREAM_RUNNING_SUMS = f"""
    SELECT line_id, line_key, (sum(coalesce(number, 0)) {_RUNNING_WINDOW})::BIGINT AS running_total
    FROM ({_PARSED_LINES})
"""

STREAM_KEYED_STATE = f"""
    SELECT line_key, sum(number)::BIGINT AS total, count(*) AS count
    FROM ({_PARSED_LINES}) WHERE number IS NOT NULL GROUP BY line_key
"""

STREAM_STATE_FUNCTION = f"""
    SELECT line_id, line_key, number, lag(number IGNORE NULLS) {_RUNNING_WINDOW} AS previous,
           max(number) {_RUNNING_WINDOW} AS highest
    FROM ({_PARSED_LINES})
"""

STREAM_BATCH_UPDATES = f"""
    WITH lines AS (
             SELECT *,
                 3 * (row_number() OVER (ORDER BY line_id) - 1) // count(*) OVER () AS batch_no
             FROM ({_PARSED_LINES})),
         added AS (
             SELECT batch_no, window_start, line_key, count(*) AS n
             FROM (SELECT *, to_timestamp(second - unnest(range(5))) AS window_start FROM lines)
             GROUP BY ALL)
    SELECT batch_no, 'window' AS kind, window_start, line_key,
           (sum(n) OVER (PARTITION BY window_start, line_key ORDER BY batch_no))::BIGINT
               AS line_count
    FROM added
    UNION ALL
    SELECT sent.batch_no, 'total', NULL, line_key, count(*)
    FROM (SELECT DISTINCT batch_no FROM lines) sent JOIN lines ON lines.batch_no <= sent.batch_no
    GROUP BY sent.batch_no, line_key
"""
