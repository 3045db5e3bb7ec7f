"""Point-in-time replay of real-time scoring for every event of an archived stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reelrank.operators.joins import lookup_join
from reelrank.operators.neighbors import Neighbors
from reelrank.operators.ranking import running_top_n
from reelrank.operators.ratings import build_rating_history
from reelrank.operators.realtime import (
    RECENCY,
    RECENT_ARRAYS,
    Scoring,
    latest_ratings,
    offers,
    scores,
    weigh_shortlists,
)
from reelrank.session import spooled

EVENTS_PER_SPAN = 4096
_SPAN_KEY = ["uid", "span", "trigger_mid"]
_MIN_SEQ_LITERAL = "-9223372036854775808L"


def replay_scores(
    events: DataFrame, ratings: DataFrame, similarity_lists: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return (seq, uid, rank, mid, r): each event's recommendations, using the history up to and including it."""
    if scoring.seen != "exclude":
        raise ValueError("A replay recommends unseen movies only")
    events = spooled(events.select("seq", "uid", "mid", "score", "ts"))
    stored = lookup_join(
        build_rating_history(ratings),
        events.select("uid").distinct(),
        "uid",
        "left_semi",
    )
    history = stored.selectExpr("uid", "mid", f"{_MIN_SEQ_LITERAL} AS seq").union(
        events.select("uid", "mid", "seq")
    )
    seen = history.groupBy("uid", "mid").agg(F.min("seq").alias("since"))

    neighbors = Neighbors.of(similarity_lists, scoring.similar_above)
    triggers = spooled(_build_triggers(events, stored, scoring.recent))
    unseen_sql = f"slice(filter(pool, e -> e.since IS NULL OR e.since > seq), 1, {scoring.candidates:d}).mid"
    pools = spooled(_build_candidate_pools(triggers, neighbors, seen, scoring))
    candidates = triggers.join(pools, _SPAN_KEY).selectExpr(
        "seq", "uid", *RECENT_ARRAYS, f"{unseen_sql} AS mids"
    )
    weighted = weigh_shortlists(candidates, neighbors, scoring, ["seq", "uid"])
    return scores(weighted, scoring, ["seq", "uid"])


def _build_triggers(events: DataFrame, stored: DataFrame, n_recent: int) -> DataFrame:
    """Return (seq, uid, span, trigger_mid, recent). A `span` is a bounded range of a user's consecutive events."""
    # Stored ratings form an initial state row that sorts before the user's events.
    initial = (
        latest_ratings(stored, n_recent)
        .groupBy("uid")
        .agg(expr(f"collect_list({RECENCY}) AS items"))
    )
    updates = events.selectExpr(
        "uid", "seq", "mid AS trigger_mid", f"array({RECENCY}) AS items"
    )
    states = running_top_n(
        updates.unionByName(initial, allowMissingColumns=True), "uid", ["seq"], n_recent
    )
    return states.where("seq IS NOT NULL").selectExpr(
        "seq",
        "uid",
        f"position div {EVENTS_PER_SPAN} AS span",
        "trigger_mid",
        "arrays_zip(top.mid, top.score) AS recent",
    )


def _build_candidate_pools(
    triggers: DataFrame, neighbors: Neighbors, seen: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return the neighbors that may be candidates during each span, best first, with their first-seen offsets.

    If an active user repeatedly rates a popular movie, its long neighbor list is scanned once per span, not per event.
    """
    spans = triggers.groupBy(*_SPAN_KEY).agg(
        F.min("seq").alias("opens"), F.max("seq").alias("closes")
    )
    requests = lookup_join(
        spans, seen.groupBy("uid").agg(count("*").alias("n_rated")), "uid"
    )
    frame = f"PARTITION BY {', '.join(_SPAN_KEY)} ORDER BY r DESC, mid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        offers(spooled(requests), neighbors, scoring, [*_SPAN_KEY, "opens", "closes"])
        .join(seen, ["uid", "mid"], "left")
        .where("since IS NULL OR since > opens")
        .selectExpr(
            "*",
            f"count_if(since IS NULL OR since > closes) OVER ({frame}) AS unseen_ahead",
        )
        .where(f"unseen_ahead < {scoring.candidates:d}")
        .groupBy(*_SPAN_KEY)
        .agg(expr("sort_array(collect_list(struct(-r AS cost, mid, since))) AS pool"))
    )
