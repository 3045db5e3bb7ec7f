"""DuckDB reference queries for the training jobs that do not use a linear solver."""

from reelrank.plans.common_sql import VALID_RATINGS

PREDICTIONS = """
SELECT uid, mid, list_dot_product(u.features, m.features) AS prediction
FROM (SELECT DISTINCT uid, mid FROM ratings) JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)
"""

_BIAS_ITERATION_CTES = ", ".join(f"""
    movies_{iteration + 1} AS MATERIALIZED (
        SELECT mid, count(*) AS n, sum(deviation - bias) / (count(*) + 10) AS bias
        FROM centered JOIN users_{iteration} USING (uid) GROUP BY mid
    ),
    users_{iteration + 1} AS MATERIALIZED (
        SELECT uid, count(*) AS n, sum(deviation - bias) / (count(*) + 10) AS bias
        FROM centered JOIN movies_{iteration + 1} USING (mid) GROUP BY uid
    )""" for iteration in range(10))

BIASES = f"""
WITH centered AS MATERIALIZED (SELECT uid, mid, score - avg(score) OVER () AS deviation FROM {VALID_RATINGS}),
users_0 AS (SELECT DISTINCT uid, 0 AS bias FROM centered), {_BIAS_ITERATION_CTES}
SELECT 'user' AS side, uid AS id, n, round(bias, 8) AS bias FROM users_10
UNION ALL SELECT 'movie', mid, n, round(bias, 8) FROM movies_10
"""
