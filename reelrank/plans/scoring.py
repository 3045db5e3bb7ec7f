"""Real-time scoring steps as batch jobs over all users, for backfills and for explaining recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.layouts import MOVIE_NEIGHBORS, RATING_FEED, RATINGS
from reelrank.operators import realtime
from reelrank.operators.joins import lookup_join
from reelrank.operators.neighbors import Neighbors
from reelrank.operators.ratings import build_rating_history, get_rated_pairs
from reelrank.operators.realtime import Scoring
from reelrank.operators.records import parse_rating_events
from reelrank.operators.replay import replay_scores
from reelrank.session import spooled
from reelrank.sources.store import Location, Store, open_store

# Scoring configuration used by older deployments.
LEGACY_SCORING = Scoring(recent=21, seen="only", boost=False)


def recent_ratings(
    spark: SparkSession, data_dir: Location, *, n: int = Scoring.recent
) -> DataFrame:
    """Return each user's latest valid ratings, ranked newest first."""
    history_df = build_rating_history(open_store(spark, data_dir).read(RATINGS))
    return realtime.latest_ratings(history_df, n).select("uid", "rank", "mid", "score")


def seen_items(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return all movies ever rated by each user who is active in the rating stream."""
    data = open_store(spark, data_dir)
    events_df = parse_rating_events(data.read(RATING_FEED))
    active_users_df = events_df.select("uid").distinct()
    return get_rated_pairs(
        lookup_join(
            build_rating_history(data.read(RATINGS), events_df),
            active_users_df,
            "uid",
            "left_semi",
        )
    )


def similar_candidates(
    spark: SparkSession, data_dir: Location, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Select the unseen movies most similar to each user's most recently rated movie."""
    return realtime.candidates(
        *_load_scoring_inputs(open_store(spark, data_dir), scoring), scoring
    )


def candidate_evidence(
    spark: SparkSession, data_dir: Location, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Return the recent ratings that contribute to the score of each of a user's candidates."""
    return realtime.evidence(
        *_load_scoring_inputs(open_store(spark, data_dir), scoring), scoring
    ).drop(realtime.TILE)


def score_candidates(
    spark: SparkSession, data_dir: Location, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Compute the recommendations that the real-time job would produce after each user's latest stored rating."""
    return realtime.scores(
        realtime.evidence(
            *_load_scoring_inputs(open_store(spark, data_dir), scoring), scoring
        ),
        scoring,
    )


def score_candidates_legacy(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score with the legacy settings (rated movies only, 21 recent ratings, no boost) to validate a migration."""
    return score_candidates(spark, data_dir, scoring=LEGACY_SCORING)


def realtime_replay(
    spark: SparkSession, data_dir: Location, *, scoring: Scoring = Scoring()
) -> DataFrame:
    """Replay the archived rating stream and compute the recommendations that each event would have produced."""
    data = open_store(spark, data_dir)
    events_df = parse_rating_events(data.read(RATING_FEED))
    return replay_scores(
        events_df, data.read(RATINGS), data.read(MOVIE_NEIGHBORS), scoring
    )


def _load_scoring_inputs(
    data: Store, scoring: Scoring
) -> tuple[DataFrame, Neighbors, DataFrame]:
    history_df = build_rating_history(data.read(RATINGS))
    neighbors = Neighbors.of(data.read(MOVIE_NEIGHBORS), scoring.similar_above)
    return (
        spooled(realtime.latest_triggers(history_df, scoring)),
        neighbors,
        get_rated_pairs(history_df),
    )
