"""DuckDB reference SQL for the people queries."""

_TEXT_FIELDS = """
    SELECT line_id, line, f[1] AS name,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INT) END AS age,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INT) END AS sex
    FROM (SELECT *, string_split(line, ' ') AS f FROM person_lines)
"""
_IS_OBJECT = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
_MEMBERS = f"""
    SELECT line_id, member.key AS field_name, member.value ->> '$' AS text,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
                THEN 'bigint'
                WHEN member.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type = 'OBJECT' THEN 'struct'
                WHEN member.type <> 'NULL' THEN lower(member.type) END AS kind
    FROM person_json, json_each(CASE WHEN {_IS_OBJECT} THEN line END) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
"""

PEOPLE_TEXT_LOAD = f"SELECT name, age FROM ({_TEXT_FIELDS}) WHERE age IS NOT NULL"

PEOPLE_RUNTIME_SCHEMA = f"SELECT name, age, sex FROM ({_TEXT_FIELDS})"

PEOPLE_JSON_LOAD = f"""
    SELECT max(text) FILTER (field_name = 'name' AND kind = 'string') AS name,
           (max(text) FILTER (field_name = 'age' AND kind = 'bigint'))::BIGINT AS age
    FROM person_json LEFT JOIN ({_MEMBERS}) USING (line_id) WHERE {_IS_OBJECT} GROUP BY line_id
"""

PEOPLE_JSON_SCHEMA = f"""
    SELECT field_name,
           CASE WHEN count(DISTINCT kind) = 1 THEN max(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS field_type,
           count(kind) AS filled
    FROM ({_MEMBERS}) GROUP BY field_name
"""

PEOPLE_REJECTED_LINES = f"""
    SELECT line_id, line, 'text' AS source FROM ({_TEXT_FIELDS}) WHERE age IS NULL
    UNION ALL
    SELECT line_id, line, 'json' FROM person_json
    WHERE NOT {_IS_OBJECT} AND NOT regexp_full_match(line, '[[:space:]]*')
"""

PEOPLE_SOURCES_RECONCILE = f"""
    SELECT name, count(*) FILTER (source = 'text') AS text_rows,
           count(*) FILTER (source = 'json') AS json_rows,
           count(*) FILTER (source = 'db') AS db_rows
    FROM (SELECT name, 'text' AS source FROM ({_TEXT_FIELDS})
          UNION ALL SELECT name, 'json' FROM ({PEOPLE_JSON_LOAD})
          UNION ALL SELECT name, 'db' FROM db_users)
    WHERE name <> '' GROUP BY name
"""
