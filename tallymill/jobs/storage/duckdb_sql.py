"""DuckDB reference SQL for the storage queries."""

from tallymill.jobs.people.duckdb_sql import PEOPLE_JSON_LOAD

DATABASE_TABLE_COPY = "SELECT id, score FROM db_scores"

DATABASE_JOIN_WRITE_BACK = (
    "SELECT id, name, age, score FROM db_scores JOIN db_users USING (id)"
)

DATABASE_ROW_LOOKUP = """
    SELECT s.id, score, u.id IS NOT NULL AS found, name, age
    FROM db_scores s LEFT JOIN db_users u ON s.id = u.id
"""

WAREHOUSE_TEXT_TABLE = r"""
    SELECT nullif(name, '') AS name, age FROM db_users
    WHERE name IS NULL OR NOT (regexp_matches(name, '[\x01\r\n]') OR name = '\N')
"""

WAREHOUSE_DATABASE_SCOPE = """
    SELECT 'first' AS database_role, 'table01' AS table_name, 'name string' AS column_list,
           count(*) AS row_count
    FROM db_users
    UNION ALL SELECT 'second', 'table02', 'name string', count(*) FROM class_scores
"""

WAREHOUSE_SAVE_AND_INSERT = """
    SELECT 'ids' AS table_role, id, NULL::VARCHAR AS name FROM db_scores
    UNION ALL SELECT 'ids', unnest([3, 6, 7]), NULL
    UNION ALL SELECT 'names', NULL, name FROM db_users
"""

SQL_OVER_VIEWS = f"""
    WITH people AS ({PEOPLE_JSON_LOAD}),
         words AS (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
    SELECT name, count(score) AS scores, max(score) AS best_score,
           (SELECT max(age) FROM people WHERE people.name = s.name) AS oldest_age,
           (SELECT count(*) FROM words WHERE word = s.name) AS mentions
    FROM class_scores s GROUP BY name
"""

USERS_CSV_ROUND_TRIP = "SELECT id, name, age FROM db_users"

SCORES_ORC_EXPORT = "SELECT name, class_id, score FROM class_scores"

COMPACT_SMALL_FILES = "SELECT line_id, line FROM temperature_lines"
