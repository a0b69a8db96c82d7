"""Reference implementations of the word queries in DuckDB SQL."""

WORDS_OF_LINE = """
    CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END
"""
_WORD_ROWS = f"SELECT line_id, unnest({WORDS_OF_LINE}) AS word FROM text_lines"
_COUNTS_WITH_TRAILING = """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) GROUP BY word
"""

WORD_COUNT = f"SELECT word, count(*) AS occurrences FROM ({_WORD_ROWS}) GROUP BY word"

WORD_COUNT_HISTOGRAM = f"""
    SELECT occurrences, count(*) AS words FROM ({WORD_COUNT}) GROUP BY occurrences
"""

WORD_COUNT_APPEND = f"{_COUNTS_WITH_TRAILING} UNION ALL {_COUNTS_WITH_TRAILING}"

WORD_COUNT_TEXT_EXPORT = (
    f"SELECT word || ' ' || occurrences AS line FROM ({_COUNTS_WITH_TRAILING})"
)

SCALED_WORD_COUNTS = f"SELECT word, [occurrences * 10] AS scaled FROM ({WORD_COUNT})"

KEEP_TOP_WORDS = f"""
    SELECT line_id, word FROM ({_WORD_ROWS})
    WHERE word IN (SELECT word FROM ({WORD_COUNT}) ORDER BY occurrences DESC, word LIMIT 2)
"""

SPLIT_WORDS_FUNCTION = f"""
    SELECT line_id, (generate_subscripts(words, 1) - 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT line_id, {WORDS_OF_LINE} AS words FROM text_lines)
"""
