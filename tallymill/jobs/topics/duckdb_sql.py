"""DuckDB SQL that reproduces the final results of the topic queries."""

_DECODED_RECORDS = """
    SELECT decode(msg_key) AS key_text, decode(msg_value) AS value_text, topic, partition_no,
           msg_offset, msg_time
    FROM topic_records
"""
_ITEM_ACTIONS = (
    f"SELECT DISTINCT * FROM ({_DECODED_RECORDS}) WHERE topic = 'item_actions'"
)
_OFFSET_RANGE = "min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset"

TOPIC_DECODE_RECORDS = f"""
    SELECT * EXCLUDE (msg_time) FROM ({_DECODED_RECORDS}) WHERE topic = 'item_actions'
"""

TOPIC_REPLAY_FROM_OFFSET = f"""
    SELECT DISTINCT topic, partition_no, msg_offset, key_text, value_text FROM ({_DECODED_RECORDS})
    WHERE regexp_full_match(topic, 'item_actions.*') AND partition_no = 1 AND msg_offset >= 22
"""

TOPIC_CONCAT_BY_KEY = f"""
    SELECT to_timestamp(floor(epoch(msg_time))) AS batch_start, key_text,
           string_agg(value_text, '' ORDER BY partition_no, msg_offset) AS joined
    FROM ({_ITEM_ACTIONS}) GROUP BY ALL
"""

TOPIC_UPSERT_LATEST = f"""
    SELECT key_text, value_text, msg_time, partition_no, msg_offset
    FROM ({_ITEM_ACTIONS}) WHERE key_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key_text
                               ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) = 1
"""

TOPIC_OFFSET_RANGES = f"""
    SELECT topic, partition_no, {_OFFSET_RANGE}, count(DISTINCT msg_offset) AS records
    FROM topic_records GROUP BY topic, partition_no
"""

TOPIC_RESUME_COUNTS = f"""
    SELECT key_text, value_text, count(*) AS records FROM ({_ITEM_ACTIONS}) GROUP BY ALL
"""

TOPIC_RATE_LIMITED_INTAKE = f"""
    WITH queued AS (
        SELECT *,
               rank() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1 AS ahead,
               500::BIGINT AS max_records
        FROM (SELECT DISTINCT topic, partition_no, msg_offset FROM topic_records))
    SELECT ahead // max_records AS batch_id, topic, partition_no, {_OFFSET_RANGE}, count(*) AS records,
           max_records
    FROM queued GROUP BY batch_id, topic, partition_no, max_records
"""

TOPIC_DATABASE_LOAD = f"""
    SELECT partition_no, msg_offset, key_text, value_text FROM ({_ITEM_ACTIONS})
"""

TOPIC_PUBLISH = """
    SELECT 'item_actions' AS topic, pair_key AS key_text, amount::VARCHAR AS value_text
    FROM left_pairs
"""
