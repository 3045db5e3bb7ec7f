"""DuckDB reference queries for the exact evaluation jobs."""

from reelrank.plans.common_sql import CATALOG, PREDICTION_ERRORS, EVENTS, VALID_RATINGS
from reelrank.plans.recommendations_sql import TOP_MOVIES_PER_USER
from reelrank.plans.scoring_sql import (
    RANKED_HISTORY,
    latest_triggers_sql,
    build_scoring_ctes,
)

MODEL_ERROR = (
    f"SELECT count(*) AS n, sqrt(avg(error * error)) AS rmse FROM {PREDICTION_ERRORS}"
)

_ACTIVITY_BAND = "CAST(10 ** floor(log10(count(*) + 0.5)) AS BIGINT)"

ERROR_BY_ACTIVITY = f"""
SELECT user_band, movie_band, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM {PREDICTION_ERRORS}
JOIN (SELECT uid, {_ACTIVITY_BAND} AS user_band FROM {VALID_RATINGS} GROUP BY uid) USING (uid)
JOIN (SELECT mid, {_ACTIVITY_BAND} AS movie_band FROM {VALID_RATINGS} GROUP BY mid) USING (mid)
GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH tested AS (
    SELECT uid, count(*) AS n_relevant, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT DISTINCT uid, mid FROM {EVENTS} SEMI JOIN user_factors USING (uid) WHERE score > 3)
    LEFT JOIN ({TOP_MOVIES_PER_USER}) USING (uid, mid) GROUP BY uid
)
SELECT uid, n_relevant, hits, hits / 10 AS precision, hits / n_relevant AS recall,
    gain / (SELECT sum(1 / log2(range + 1)) FROM range(1, 11) WHERE range <= n_relevant) AS ndcg
FROM tested
"""

HIT_RATES = f"""
{build_scoring_ctes(latest_triggers_sql("history"), f"(SELECT owner, mid, score, rank - 1 AS rank FROM {RANKED_HISTORY} WHERE rank > 1)")},
outcomes AS (
    SELECT owner, rank FROM {latest_triggers_sql(RANKED_HISTORY)} SEMI JOIN history USING (owner) LEFT JOIN scores USING (owner, mid)
)
SELECT k, n_users, n_served, hits, hits / nullif(n_users, 0) AS hit_rate, credit / nullif(n_users, 0) AS mrr FROM (
    SELECT k, (SELECT count(*) FROM outcomes) AS n_users, (SELECT count(DISTINCT owner) FROM scores) AS n_served,
        (SELECT count(*) FROM outcomes WHERE rank <= k) AS hits,
        (SELECT coalesce(sum(1 / rank), 0) FROM outcomes WHERE rank <= k) AS credit
    FROM (SELECT unnest([1, 5, 10, 20]) AS k)
)
"""

EXPOSURE = f"""
SELECT *, n_lists / nullif(sum(n_lists) OVER (), 0) AS share FROM (
    SELECT mid, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first, coalesce(any_value(n), 0) AS n_ratings
    FROM {CATALOG} LEFT JOIN ({TOP_MOVIES_PER_USER}) USING (mid)
    LEFT JOIN (SELECT mid, count(*) AS n FROM ratings GROUP BY mid) USING (mid) GROUP BY mid
)
"""
