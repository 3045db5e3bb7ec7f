"""DuckDB reference queries for the statistics jobs."""

from reelrank.plans.common_sql import (
    CATALOG,
    DELIVERED_RATINGS,
    FINITE_MEAN,
    MOVIE_GENRES,
    VALID_RATINGS,
    YEARMONTH,
    utc_month_sql,
    rank,
)

RATING_COUNTS = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"

MONTHLY_COUNTS = (
    f"SELECT mid, count(*) AS count, {YEARMONTH} AS yearmonth FROM ratings GROUP BY ALL"
)

NEW_YORK_MONTHS = """
SELECT mid, uid, score, CAST(strftime(timezone('America/New_York', to_timestamp(ts)), '%Y%m') AS BIGINT) AS yearmonth
FROM ratings
"""

AVERAGE_SCORES = f"SELECT mid, avg(score) AS avg FROM {VALID_RATINGS} GROUP BY mid"

SCORED_MOVIES = (
    f"SELECT mid, avg, genres FROM movies JOIN ({AVERAGE_SCORES}) USING (mid)"
)

TOP_MOVIES_BY_GENRE = f"""
SELECT genre, {rank("genre", "avg DESC, mid")}, mid, avg AS r
FROM {MOVIE_GENRES} JOIN ({AVERAGE_SCORES}) USING (mid) QUALIFY rank <= 10
"""

DAMPED_TOP_MOVIES_BY_GENRE = f"""
WITH damped AS (
    SELECT mid, count(*) AS n, round((sum(score) + 10 * (SELECT avg(score) FROM {VALID_RATINGS})) / (count(*) + 10), 6) AS r
    FROM {VALID_RATINGS} GROUP BY mid
)
SELECT genre, {rank("genre", "r DESC, mid")}, mid, n, r FROM {MOVIE_GENRES} JOIN damped USING (mid) QUALIFY rank <= 10
"""

MONTHLY_CHARTS = f"""
WITH counts AS (
    SELECT {utc_month_sql("ts")} AS yearmonth, mid, count(*) AS count
    FROM ratings WHERE ts IS NOT NULL AND mid IN {CATALOG} GROUP BY ALL
),
ranked AS (SELECT *, yearmonth // 100 * 12 + yearmonth % 100 AS nth, {rank("yearmonth", "count DESC, mid")} FROM counts)
SELECT now.yearmonth, now.rank, now.mid, now.count, earlier.rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier ON earlier.mid = now.mid AND earlier.nth = now.nth - 1
WHERE now.rank <= 10
"""

GENRE_ACTIVITY = f"""
SELECT genre, {YEARMONTH} AS yearmonth, count(*) AS n, count(DISTINCT uid) AS n_users,
    count(DISTINCT mid) AS n_movies, avg(score) AS avg
FROM {MOVIE_GENRES} JOIN {VALID_RATINGS} USING (mid) GROUP BY ALL
"""

GENRE_PROFILES = f"""
SELECT *, {rank("uid", "n_liked DESC, n DESC, genre")} FROM (
    SELECT uid, genre, count(*) AS n, count(*) FILTER (score > 3) AS n_liked, avg(score) AS avg
    FROM {MOVIE_GENRES} JOIN {VALID_RATINGS} USING (mid) GROUP BY ALL
)
"""

MONTHLY_STATISTICS_AFTER_DELIVERY = f"""
SELECT {YEARMONTH} AS yearmonth, mid, count(*) AS count, {FINITE_MEAN} AS avg
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM {DELIVERED_RATINGS}) GROUP BY ALL
"""
