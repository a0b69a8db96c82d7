"""DuckDB reference SQL for some of the corpus queries, used by the tests to verify results."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[at_word : at_word + size - 1]
                   FOR at_word IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0),
passages AS (
    SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[at_word : at_word + size - 1]
                   FOR at_word IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)),
hit_words AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no
    FROM passages JOIN windows USING (size, passage)),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT [item_id]) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS MATERIALIZED (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts
          FROM documents WHERE text <> '')),
windows AS (
    SELECT doc_id, line_no AS first_no, lead(line_no, 2) OVER following_lines AS last_no,
           [line, lead(line) OVER following_lines, lead(line, 2) OVER following_lines] AS content
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW following_lines AS (PARTITION BY doc_id ORDER BY line_no)),
later AS (
    SELECT * FROM windows WHERE last_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_no) > 1),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_no, last_no + 1)) AS line_no, true AS gone
    FROM later),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
