"""DuckDB reference SQL for the queries over keyed amounts."""

_AMOUNTS = "l.amount AS left_amount, r.amount AS right_amount"
_LEFT = "(SELECT *, true AS present FROM left_pairs) l"
_RIGHT = "(SELECT *, true AS present FROM right_pairs) r"
_AMOUNT_MULTISETS = """
    SELECT pair_key, list(struct_pack(amount, times) ORDER BY amount NULLS FIRST) AS bag
    FROM (SELECT pair_key, amount, count(*) AS times FROM {} GROUP BY ALL) GROUP BY pair_key
"""

PAIR_JOIN_INNER = (
    f"SELECT pair_key, {_AMOUNTS} FROM {_LEFT} JOIN {_RIGHT} USING (pair_key)"
)

PAIR_JOIN_NULL_SAFE = f"""
    SELECT l.pair_key, {_AMOUNTS}
    FROM {_LEFT} JOIN {_RIGHT} ON l.pair_key IS NOT DISTINCT FROM r.pair_key
"""

PAIR_JOIN_LEFT = f"""
    SELECT pair_key, {_AMOUNTS}, r.present IS NOT NULL AS matched
    FROM {_LEFT} LEFT JOIN {_RIGHT} USING (pair_key)
"""

PAIR_JOIN_RIGHT = f"""
    SELECT pair_key, {_AMOUNTS}, l.present IS NOT NULL AS matched
    FROM {_LEFT} RIGHT JOIN {_RIGHT} USING (pair_key)
"""

PAIR_JOIN_FULL = f"""
    SELECT pair_key, {_AMOUNTS},
           CASE WHEN r.present IS NULL THEN 'left' WHEN l.present IS NULL THEN 'right'
                ELSE 'both' END AS side
    FROM {_LEFT} FULL JOIN {_RIGHT} USING (pair_key)
"""

PAIR_CROSS_RANGE = (
    "SELECT pair_key, amount, unnest([3, 4, 5, 6, 7]) AS partner FROM right_pairs"
)

PAIR_COGROUP = f"""
    SELECT coalesce(l.pair_key, r.pair_key) AS pair_key,
           coalesce(l.bag, []) AS left_amounts, coalesce(r.bag, []) AS right_amounts
    FROM ({_AMOUNT_MULTISETS.format("left_pairs")}) l
    FULL JOIN ({_AMOUNT_MULTISETS.format("right_pairs")}) r ON l.pair_key IS NOT DISTINCT FROM r.pair_key
"""

PAIR_UNION_FILTER = (
    "SELECT * FROM (FROM left_pairs UNION ALL FROM right_pairs) WHERE amount > 3"
)

PAIR_INTERSECT = "SELECT * FROM left_pairs INTERSECT SELECT * FROM right_pairs"

PAIR_SUBTRACT = """
    SELECT l.* FROM left_pairs l ANTI JOIN right_pairs r
    ON l.pair_key IS NOT DISTINCT FROM r.pair_key AND l.amount IS NOT DISTINCT FROM r.amount
"""

PAIR_DISTINCT = "SELECT DISTINCT * FROM left_pairs"

KEYED_STATISTICS = """
    SELECT pair_key, count(*) AS row_count, count(amount) AS amount_count,
           sum(amount)::BIGINT AS total, min(amount) AS smallest, max(amount) AS largest,
           total // nullif(amount_count, 0) AS mean
    FROM left_pairs GROUP BY pair_key
"""

CUSTOM_MERGEABLE_MEAN = f"""
    SELECT pair_key, total, amount_count, mean FROM ({KEYED_STATISTICS}) WHERE amount_count > 0
"""

GROUP_VALUES = """
    SELECT pair_key, list(amount ORDER BY amount NULLS FIRST) AS amounts
    FROM right_pairs GROUP BY pair_key
"""

GROUP_VALUES_PAGED = """
    SELECT pair_key, (place - 1) // 1000 * 1000 AS first_element_no,
           list(amount ORDER BY place) AS amounts
    FROM (SELECT *, row_number() OVER (PARTITION BY pair_key ORDER BY amount NULLS FIRST) AS place
          FROM left_pairs)
    GROUP BY pair_key, first_element_no
"""

SMALLEST_TWO_LIST = """
    SELECT pair_key,
           coalesce((list(amount ORDER BY amount) FILTER (amount IS NOT NULL))[1:2], []) AS smallest
    FROM left_pairs GROUP BY pair_key
"""

SMALLEST_TWO_ROWS = """
    SELECT pair_key, row_number() OVER (PARTITION BY pair_key ORDER BY amount)::INT AS place, amount
    FROM left_pairs WHERE amount IS NOT NULL QUALIFY place <= 2
"""

PARITY_BUCKETS = """
    SELECT if(amount % 2 = 0, 'A', 'B') AS bucket, count(*) AS members,
           count(*) || ' rows' AS caption
    FROM left_pairs WHERE amount IS NOT NULL GROUP BY bucket
"""

COUNT_WITH_SIDE_METRICS = """
    SELECT count(*) AS row_count, count(weight) AS weight_count,
           coalesce(sum(weight), 0)::BIGINT AS weight_sum, avg(weight) AS weight_mean
    FROM (SELECT CASE abs(amount % 2) WHEN 0 THEN 1 WHEN 1 THEN 100 END AS weight FROM left_pairs)
"""

EXPORT_WITH_SIDE_METRICS = COUNT_WITH_SIDE_METRICS
