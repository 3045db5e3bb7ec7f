"""The final results of the streaming statistics jobs, as batch queries in DuckDB SQL."""

from reelrank.plans.common_sql import (
    ARRIVAL_SECONDS,
    EVENTS,
    FINITE_MEAN,
    MOVIE_GENRES,
    YEARMONTH,
    rank,
)

MOVIE_STATISTICS = f"""
SELECT mid, count(*) AS count, count(seq) AS n_events, {FINITE_MEAN} AS avg
FROM (FROM ratings UNION ALL BY NAME FROM {EVENTS}) GROUP BY mid
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre, {rank("genre", "avg DESC, mid")}, mid, avg AS r
FROM {MOVIE_GENRES} JOIN ({MOVIE_STATISTICS}) USING (mid) WHERE avg IS NOT NULL QUALIFY rank <= 10
"""

DISTINCT_MONTHLY_COUNTS = f"""
SELECT mid, count(*) AS count, {YEARMONTH} AS yearmonth
FROM (SELECT DISTINCT uid, mid, score, ts FROM {EVENTS}) GROUP BY ALL
"""

TRENDING_MOVIES = f"""
WITH windowed AS (
    SELECT (ts // 21600 - unnest([0, 1, 2, 3])) * 21600 AS window_start, mid, score
    FROM {EVENTS} WHERE ts BETWEEN {ARRIVAL_SECONDS} - 86400 AND {ARRIVAL_SECONDS} + 300
)
SELECT window_start, {rank("window_start", "count DESC, mid")}, mid, count, avg
FROM (SELECT window_start, mid, count(*) AS count, avg(score) AS avg FROM windowed GROUP BY ALL) QUALIFY rank <= 10
"""
