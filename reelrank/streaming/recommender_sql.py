"""The final tables of the real-time recommenders, as batch queries in DuckDB SQL."""

from reelrank.plans.common_sql import (
    CACHE_ENTRIES,
    DELIVERED_RATINGS,
    EVENTS,
    SERIALIZED_RECS,
    NEIGHBOR_EDGES,
    LOGGED_EVENTS,
    SIMILAR_PAIRS,
    VALID_RATINGS,
    rank,
)
from reelrank.plans.scoring_sql import (
    SCORES,
    STORED_HISTORY,
    latest_triggers_sql,
    rank_history_sql,
    build_scoring_ctes,
)


def _scores_sql(events: str, edges: str = NEIGHBOR_EDGES) -> str:
    history = rank_history_sql(
        f"(FROM {STORED_HISTORY} UNION ALL BY NAME FROM {events})"
    )
    return f"{build_scoring_ctes(latest_triggers_sql(rank_history_sql(events)), history, edges=edges)} SELECT owner AS uid, rank, mid, r FROM scores"


def _rec_lists_sql(users: str, scores: str) -> str:
    return f"""
    SELECT uid, {SERIALIZED_RECS} AS recs
    FROM (SELECT DISTINCT uid FROM {users}) LEFT JOIN ({scores}) USING (uid) GROUP BY uid
    """


LIVE_LISTS = _rec_lists_sql(EVENTS, _scores_sql(EVENTS))

SCORES_FROM_LOG = _scores_sql(LOGGED_EVENTS)

_CACHE_SCORING_CTES = build_scoring_ctes(
    triggers=f"(SELECT uid AS owner, arg_max(mid, seq) AS mid FROM {EVENTS} GROUP BY uid)",
    history=f"""(
        SELECT uid AS owner, mid, score, {rank("uid", "place")}
        FROM {CACHE_ENTRIES} JOIN (SELECT DISTINCT uid FROM {EVENTS}) ON list_key = 'uid:' || uid
    )""",
    seen="(SELECT uid AS owner, mid FROM ratings)",
)

LISTS_FROM_CACHE = _rec_lists_sql(
    EVENTS, f"{_CACHE_SCORING_CTES} SELECT owner AS uid, mid, r FROM scores"
)

_EVENTS_BEFORE_CUTOFF = f"(FROM {EVENTS} WHERE arrived_at < '2025-01-01')"
_EVENTS_SINCE_CUTOFF = f"(FROM {EVENTS} WHERE arrived_at >= '2025-01-01')"

LISTS_AFTER_SWAP = f"""
SELECT uid, 'new' AS model, recs FROM ({_rec_lists_sql(_EVENTS_SINCE_CUTOFF, _scores_sql(EVENTS, SIMILAR_PAIRS))})
UNION ALL SELECT uid, 'old', recs FROM ({_rec_lists_sql(_EVENTS_BEFORE_CUTOFF, _scores_sql(_EVENTS_BEFORE_CUTOFF))}) ANTI JOIN {_EVENTS_SINCE_CUTOFF} USING (uid)
"""

LISTS_AFTER_CATCH_UP = f"""
SELECT uid, recs, 'event' AS origin FROM ({LIVE_LISTS})
UNION ALL SELECT uid, recs, 'backfill' FROM ({_rec_lists_sql(VALID_RATINGS, SCORES)}) ANTI JOIN {EVENTS} USING (uid)
"""


def _live_cache_lists_sql(events: str, ratings: str) -> str:
    entries = f"""
        FROM {events} UNION ALL BY NAME
        FROM {CACHE_ENTRIES} JOIN (SELECT DISTINCT uid FROM {events}) ON list_key = 'uid:' || uid"""
    scoring_ctes = build_scoring_ctes(
        triggers=f"(SELECT uid AS owner, arg_max(mid, seq) AS mid FROM {events} GROUP BY uid)",
        history=f"(SELECT uid AS owner, mid, score, {rank('uid', 'seq DESC, place')} FROM ({entries}))",
        seen=f"(SELECT uid AS owner, mid FROM {ratings})",
    )
    rec_lists = _rec_lists_sql(
        events, f"{scoring_ctes} SELECT owner AS uid, mid, r FROM scores"
    )
    return f"FROM (SELECT uid, max(seq) AS seq FROM {events} GROUP BY uid) JOIN ({rec_lists}) USING (uid)"


LISTS_AFTER_RELOAD = f"""
{_live_cache_lists_sql(EVENTS, DELIVERED_RATINGS)} SEMI JOIN {_EVENTS_SINCE_CUTOFF} USING (uid)
UNION ALL {_live_cache_lists_sql(_EVENTS_BEFORE_CUTOFF, "ratings")} ANTI JOIN {_EVENTS_SINCE_CUTOFF} USING (uid)
"""
