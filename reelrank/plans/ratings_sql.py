"""DuckDB reference queries for the rating maintenance jobs."""

from reelrank.plans.common_sql import (
    CATALOG,
    DELIVERED_RATINGS,
    EVENTS,
    LOGGED_EVENTS,
    PAYLOADS,
    VALID_RATINGS,
)

MERGED_RATINGS = f"""
SELECT uid, mid, score, ts, if(line_no IS NULL, 'stored', 'delivered') AS origin
FROM (SELECT * FROM {VALID_RATINGS} UNION ALL BY NAME SELECT * FROM {DELIVERED_RATINGS})
QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY ts DESC, line_no DESC, score DESC) = 1
"""

RATING_PAYLOADS = f"SELECT seq, value FROM {PAYLOADS} WHERE value != ''"

RECOVERED_RATINGS = f"""
SELECT uid, mid, score, ts, min(seq) AS first_seq, count(*) AS n_logged
FROM {LOGGED_EVENTS}
ANTI JOIN ratings USING (uid, mid, score, ts)
ANTI JOIN {EVENTS} USING (uid, mid, score, ts)
GROUP BY ALL
"""

_INTEGRITY_CHECKS = (
    ("movies", "repeated_key", "count(*) - count(DISTINCT mid)"),
    ("movies", "no_genres", "count(*) FILTER (genres IS NULL OR genres = '')"),
    ("movies", "unrated", "count(*) FILTER (mid NOT IN (SELECT mid FROM ratings))"),
    ("ratings", "repeated_key", "count(*) - count(DISTINCT (uid, mid))"),
    ("ratings", "unknown_movie", f"count(*) FILTER (mid NOT IN {CATALOG})"),
    (
        "ratings",
        "unusable_score",
        "count(*) FILTER (score IS NULL OR NOT isfinite(score))",
    ),
    (
        "ratings",
        "off_scale",
        "count(*) FILTER (isfinite(score) AND (score < 0.5 OR score > 5))",
    ),
    ("ratings", "no_time", "count(*) - count(ts)"),
    ("movie_tags", "repeated_key", "count(*) - count(DISTINCT (uid, mid, tag))"),
    ("movie_tags", "unknown_movie", f"count(*) FILTER (mid NOT IN {CATALOG})"),
    ("movie_tags", "no_tag", "count(*) FILTER (tag IS NULL OR tag = '')"),
)

INTEGRITY_FINDINGS = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{finding}' AS finding, {count_expr} AS n, count(*) AS total FROM {source}"
    for source, finding, count_expr in _INTEGRITY_CHECKS
)
