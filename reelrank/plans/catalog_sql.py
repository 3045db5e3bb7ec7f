"""DuckDB reference queries for the expected results of the catalog jobs."""

from reelrank.plans.common_sql import (
    CATALOG,
    DELIVERED_MOVIES,
    DELIVERED_TAGS,
    FINITE_MEAN,
    NEIGHBOR_EDGES,
    MOVIE_GENRES,
    DEDUPLICATED_MOVIES,
    TEXT_COLUMNS,
    VALID_RATINGS,
)

COLLECTED_TAGS = """
SELECT mid, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags FROM movie_tags WHERE tag IS NOT NULL GROUP BY mid
"""

ENRICHED_MOVIES = f"SELECT * FROM movies LEFT JOIN ({COLLECTED_TAGS}) USING (mid)"

SEARCH_DOCUMENTS = (
    f"SELECT * FROM {DEDUPLICATED_MOVIES} LEFT JOIN ({COLLECTED_TAGS}) USING (mid)"
)

GENRE_MEMBERS = f"SELECT genre, mid, avg(score) AS avg FROM {MOVIE_GENRES} JOIN {VALID_RATINGS} USING (mid) GROUP BY ALL"

MERGED_CATALOG = f"""
WITH versions AS (
    SELECT mid, {TEXT_COLUMNS}, false AS delivered FROM {DEDUPLICATED_MOVIES}
    UNION ALL
    SELECT mid, {TEXT_COLUMNS}, true FROM {DELIVERED_MOVIES} QUALIFY line_no = max(line_no) OVER (PARTITION BY mid)
)
SELECT mid, {TEXT_COLUMNS}, CASE
    WHEN NOT delivered THEN 'kept'
    WHEN count(*) OVER (PARTITION BY mid) = 1 THEN 'inserted'
    WHEN count(*) OVER (PARTITION BY mid, {TEXT_COLUMNS}) = 2 THEN 'unchanged'
    ELSE 'updated' END AS status
FROM versions
QUALIFY delivered = max(delivered) OVER (PARTITION BY mid)
"""

REFRESHED_DOCUMENTS = f"""
WITH all_tags AS (
    SELECT mid, tag, bool_and(delivered) AS added
    FROM (SELECT mid, tag, false AS delivered FROM movie_tags UNION ALL SELECT mid, tag, true FROM {DELIVERED_TAGS})
    WHERE tag IS NOT NULL GROUP BY ALL
)
SELECT mid, name, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) FILTER (added) AS n_added
FROM {DEDUPLICATED_MOVIES} LEFT JOIN all_tags USING (mid) GROUP BY mid, name
"""

MOVIE_PAGES = f"""
WITH rated AS (SELECT mid, count(*) AS n, {FINITE_MEAN} AS avg FROM ratings GROUP BY mid),
votes AS (SELECT mid, tag, count(DISTINCT uid) AS users FROM movie_tags WHERE tag != '' GROUP BY ALL),
tagged AS (
    SELECT mid, array_to_string(list(tag ORDER BY users DESC, tag)[:5], '|') AS top_tags FROM votes GROUP BY mid
),
alike AS (
    SELECT mid, array_to_string(list(other ORDER BY sim DESC, other)[:10], '|') AS similar_mids
    FROM {NEIGHBOR_EDGES} WHERE sim > 0.6 AND other IN {CATALOG} GROUP BY mid
)
SELECT mid, name, genres, coalesce(n, 0) AS count, avg, top_tags, similar_mids
FROM {DEDUPLICATED_MOVIES} LEFT JOIN rated USING (mid) LEFT JOIN tagged USING (mid) LEFT JOIN alike USING (mid)
"""
