"""DuckDB reference queries for the ingestion jobs."""

from reelrank.plans.common_sql import (
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    DELIVERED_TAGS,
    PARSED_MOVIES,
    PARSED_RATINGS,
    PARSED_TAGS,
    TEXT_COLUMNS,
)

LOADED_MOVIES = f"SELECT * FROM {DELIVERED_MOVIES}"

LOADED_RATINGS = f"SELECT * FROM {DELIVERED_RATINGS}"

LOADED_TAGS = f"SELECT * FROM {DELIVERED_TAGS}"

LOADED_DOCUMENTS = f"""
SELECT mid, {TEXT_COLUMNS}, tags
FROM {DELIVERED_MOVIES}
LEFT JOIN (SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM {DELIVERED_TAGS} GROUP BY mid)
    USING (mid)
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY {TEXT_COLUMNS}) = 1
"""

MALFORMED_LINES = f"""
SELECT * FROM (
    SELECT 'movie_lines' AS source, line_no, reason, value FROM {PARSED_MOVIES}
    UNION ALL SELECT 'rating_lines', line_no, reason, value FROM {PARSED_RATINGS}
    UNION ALL SELECT 'tag_lines', line_no, reason, value FROM {PARSED_TAGS}
) WHERE reason IS NOT NULL
"""

USER_SUMMARIES = """
SELECT uid, count(*) AS n, count(*) FILTER (isfinite(score)) AS n_scored, count(DISTINCT mid) AS n_movies,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY uid
"""
