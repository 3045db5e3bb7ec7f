"""DuckDB batch query that reproduces the final output of the streaming prediction error monitor."""

from reelrank.plans.common_sql import EVENTS

DAILY_ERROR = f"""
SELECT day, count(*) AS n_events, count(*) FILTER (new_user) AS n_new_user,
    count(*) FILTER (new_movie) AS n_new_movie, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT CAST(arrived_at AS DATE) AS day, u.features IS NULL AS new_user, m.features IS NULL AS new_movie,
        score - list_dot_product(u.features, m.features) AS error
    FROM {EVENTS} LEFT JOIN user_factors u USING (uid) LEFT JOIN movie_factors m USING (mid)
) GROUP BY day
"""
