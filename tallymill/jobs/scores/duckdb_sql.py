"""DuckDB reference SQL for the score queries."""

CLASS_RANKS = """
    SELECT *, rank() OVER (PARTITION BY class_id ORDER BY score DESC NULLS LAST) AS score_rank,
           row_number() OVER (PARTITION BY class_id
                              ORDER BY score DESC NULLS LAST, name NULLS FIRST) AS row_no
    FROM class_scores
"""

CLASS_SCORE_COUNTS = """
    SELECT *, count(score) OVER (PARTITION BY class_id) AS class_score_count FROM class_scores
"""

SCORE_BANDS = """
    SELECT *, CASE WHEN score BETWEEN 90 AND 100 THEN 'good'
                   WHEN score BETWEEN 80 AND 89 THEN 'you' ELSE 'cha' END AS band
    FROM class_scores
"""

SCORE_BAND_COUNTS = (
    f"SELECT band, count(*) AS row_count FROM ({SCORE_BANDS}) GROUP BY band"
)

SCORE_COLUMNS_TO_ROWS = """
    SELECT name, unnest([if(class_id = 1, 'AA', 'BB'), score::VARCHAR]) AS cell
    FROM class_scores WHERE score IS NOT NULL
"""

SCORE_TOTALS_SORTED = """
    SELECT row_number() OVER (ORDER BY name DESC NULLS LAST) AS place, name,
           sum(score)::BIGINT AS total
    FROM class_scores GROUP BY name
"""

SCORES_SORTED = """
    SELECT row_number() OVER (ORDER BY name DESC NULLS LAST, score NULLS FIRST,
                                       class_id NULLS FIRST) AS place, *
    FROM class_scores
"""

SCORE_SELF_JOIN = """
    SELECT name, entry.class_id, passed.score
    FROM class_scores entry JOIN class_scores passed USING (name) WHERE passed.score > 60
"""

SCORE_SCALAR_FUNCTION = "SELECT *, score::BIGINT * 10 AS scaled FROM class_scores"

SCORE_MEAN_FUNCTION = (
    "SELECT name, avg(score) AS mean_score FROM class_scores GROUP BY name"
)
