"""DuckDB reference queries for the jobs that generate recommendations from the stored model."""

from reelrank.plans.common_sql import CATALOG, EVENTS, POSITIVE_PREDICTIONS, rank

_UNRATED_PREDICTIONS = (
    f"(SELECT * FROM {POSITIVE_PREDICTIONS} ANTI JOIN ratings USING (uid, mid))"
)

TOP_MOVIES_PER_USER = f"SELECT uid, {rank('uid', 'r DESC, mid')}, mid, r FROM {POSITIVE_PREDICTIONS} QUALIFY rank <= 10"

TOP_UNSEEN_PER_USER = f"SELECT uid, {rank('uid', 'r DESC, mid')}, mid, r FROM {_UNRATED_PREDICTIONS} QUALIFY rank <= 10"

TOP_USERS_PER_MOVIE = f"SELECT mid, {rank('mid', 'r DESC, uid')}, uid, r FROM {_UNRATED_PREDICTIONS} QUALIFY rank <= 10"

FILLED_LISTS = f"""
WITH seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM {EVENTS}),
offers AS (SELECT uid, unnest((SELECT list(mid) FROM {CATALOG})) AS mid FROM (SELECT DISTINCT uid FROM seen))
SELECT uid, {rank("uid", "r DESC, if(r IS NULL, popularity, NULL) DESC, mid")}, mid, r,
    if(r IS NULL, 'popular', 'model') AS source
FROM offers ANTI JOIN seen USING (uid, mid)
LEFT JOIN {POSITIVE_PREDICTIONS} USING (uid, mid)
LEFT JOIN (SELECT mid, count(*) AS popularity FROM ratings GROUP BY mid) USING (mid)
QUALIFY rank <= 10
"""

COVERAGE = f"""
SELECT uid, (SELECT count(*) FROM {CATALOG}) AS n_candidates,
    if(uid IN (SELECT uid FROM user_factors), (SELECT count(*) FROM movie_factors WHERE mid IN {CATALOG}), 0)
        AS n_scorable,
    coalesce(positive.n, 0) AS n_positive, coalesce(fresh.n, 0) AS n_fresh
FROM (SELECT DISTINCT uid FROM ratings)
LEFT JOIN (SELECT uid, count(*) AS n FROM {POSITIVE_PREDICTIONS} GROUP BY uid) positive USING (uid)
LEFT JOIN (SELECT uid, count(*) AS n FROM {_UNRATED_PREDICTIONS} GROUP BY uid) fresh USING (uid)
"""
