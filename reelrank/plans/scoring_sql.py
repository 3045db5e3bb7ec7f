"""DuckDB reference queries for real-time scoring and its intermediate steps."""

from reelrank.plans.common_sql import EVENTS, NEIGHBOR_EDGES, VALID_RATINGS, rank

RECENCY_ORDER = "ts DESC, seq DESC, mid, score DESC"
STORED_HISTORY = f"(SELECT *, -1 AS seq FROM {VALID_RATINGS})"


def rank_history_sql(history: str) -> str:
    """Return SQL that ranks each user's rating history by recency, with `uid` aliased as `owner`."""
    return f"(SELECT uid AS owner, mid, score, {rank('uid', RECENCY_ORDER)} FROM {history})"


def latest_triggers_sql(history: str) -> str:
    """Return SQL that selects each owner's latest row from a `rank_history_sql` subquery as the scoring trigger."""
    return f"(SELECT owner, mid FROM {history} WHERE rank = 1)"


def build_scoring_ctes(
    triggers: str,
    history: str,
    seen: str = "history",
    edges: str = NEIGHBOR_EDGES,
    legacy: bool = False,
) -> str:
    """Build a WITH clause that defines `candidates`, `evidence` and `scores` for (owner, mid) triggers."""
    likes = "count(*) FILTER (score > 3)"
    dislikes = "count(*) FILTER (score <= 3)"
    boost = (
        ""
        if legacy
        else f"+ log2(greatest({likes}, 1)) - log2(greatest({dislikes}, 1))"
    )
    return f"""
    WITH history AS MATERIALIZED {history}, edges AS MATERIALIZED {edges},
    candidates AS (
        SELECT owner, {rank("owner", "r DESC, mid")}, mid, r
        FROM (SELECT owner, other AS mid, sim AS r FROM {triggers} JOIN edges USING (mid))
        {"SEMI" if legacy else "ANTI"} JOIN {seen} USING (owner, mid) QUALIFY rank <= 20
    ),
    evidence AS (
        SELECT c.owner, c.mid, h.rank AS recent_rank, h.mid AS rated_mid, e.sim, h.score
        FROM candidates c JOIN history h USING (owner) JOIN edges e ON e.mid = c.mid AND e.other = h.mid
        WHERE h.rank <= {21 if legacy else 20} AND e.sim > 0.6
    ),
    scores AS (
        SELECT owner, {rank("owner", "r DESC, mid")}, mid, r
        FROM (SELECT owner, mid, round(avg(sim * score) {boost}, 6) AS r FROM evidence GROUP BY ALL)
    )"""


RANKED_HISTORY = rank_history_sql(STORED_HISTORY)
_SELECT_PER_USER = "SELECT owner AS uid, * EXCLUDE (owner) FROM"

RECENT_RATINGS = (
    f"SELECT owner AS uid, rank, mid, score FROM {RANKED_HISTORY} WHERE rank <= 20"
)

SEEN_BY_ACTIVE_USERS = f"""
SELECT uid, mid FROM {EVENTS} UNION SELECT uid, mid FROM {VALID_RATINGS} SEMI JOIN {EVENTS} USING (uid)
"""

CANDIDATES = f"{build_scoring_ctes(latest_triggers_sql('history'), RANKED_HISTORY)} {_SELECT_PER_USER} candidates"

EVIDENCE = f"{build_scoring_ctes(latest_triggers_sql('history'), RANKED_HISTORY)} {_SELECT_PER_USER} evidence"

SCORES = f"{build_scoring_ctes(latest_triggers_sql('history'), RANKED_HISTORY)} {_SELECT_PER_USER} scores"

LEGACY_SCORES = f"{build_scoring_ctes(latest_triggers_sql('history'), RANKED_HISTORY, legacy=True)} {_SELECT_PER_USER} scores"

_HISTORY_PER_EVENT = f"""(
    SELECT owner, mid, score, {rank("owner", RECENCY_ORDER)}
    FROM (SELECT seq AS owner, uid FROM {EVENTS})
    JOIN (FROM {STORED_HISTORY} UNION ALL BY NAME FROM {EVENTS}) USING (uid)
    WHERE seq <= owner
)"""

SCORES_PER_EVENT = f"""
{build_scoring_ctes(f"(SELECT seq AS owner, mid FROM {EVENTS})", _HISTORY_PER_EVENT)}
SELECT seq, uid, rank, scores.mid, r FROM scores JOIN {EVENTS} ON seq = owner
"""
