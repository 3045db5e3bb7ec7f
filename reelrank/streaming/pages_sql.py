"""Page request responses, as a batch query in DuckDB SQL."""

from reelrank.plans.common_sql import VALID_RATINGS

PAGE_RESPONSES = f"""
WITH requests AS (
    SELECT seq, try_cast(ids.uid AS BIGINT) AS uid, try_cast(ids.mid AS BIGINT) AS mid
    FROM (SELECT seq, regexp_extract(value, 'GET /movie/([0-9]+) user=([0-9]+) ', ['mid', 'uid']) AS ids FROM app_log)
)
SELECT seq, uid, mid,
    (SELECT min(name) FROM movies WHERE mid = q.mid) AS name,
    (SELECT count(*) FROM ratings WHERE mid = q.mid) AS movie_n_ratings,
    (SELECT count(*) FROM movie_tags WHERE mid = q.mid) AS movie_n_tags,
    (SELECT count(*) FROM ratings WHERE uid = q.uid) AS user_n_ratings,
    (SELECT count(*) FROM movie_tags WHERE uid = q.uid) AS user_n_tags,
    (SELECT first(score ORDER BY ts DESC, score DESC) FROM {VALID_RATINGS} WHERE uid = q.uid AND mid = q.mid) AS own_score
FROM requests q WHERE uid IS NOT NULL AND mid IS NOT NULL
"""
