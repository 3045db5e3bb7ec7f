"""Tests for real-time scoring and related jobs, using one user whose recommendations can be verified by hand."""

import pytest

from reelrank.layouts import MOVIE_NEIGHBORS, RATINGS
from reelrank.plans import scoring as batch
from reelrank.streaming import cache_recommender
from reelrank.streaming.runner import StreamSettings
from tests.support import get_physical_plan, records, rows, write_tables

SIMILARITIES = {
    (10, 20): 0.9,
    (10, 30): 0.8,
    (10, 40): 0.7,
    (10, 11): 0.65,
    (20, 11): 0.8,
    (20, 12): 0.7,
    (30, 12): 0.9,
    (30, 13): 0.7,
    (40, 13): 0.6,
}
LISTS = [
    (
        mid,
        [
            {"mid": sum(pair) - mid, "r": r}
            for pair, r in SIMILARITIES.items()
            if mid in pair
        ],
    )
    for mid in (10, 11, 12, 13, 20, 30, 40)
]
PRIOR_RATINGS = [(1, 11, 4.0, 100), (1, 12, 3.0, 200), (1, 13, 1.0, 300)]
EXPECTED_RECS_AFTER_MOVIE_10 = "20:4.266667|40:3.500000|30:1.466667"


def test_broadcasts_small_batch_to_avoid_shuffling_large_neighbor_table(
    spark, tmp_path
):
    filler_rows = [
        (mid, [{"mid": mid * 7919 + n, "r": 1 / (mid + n)} for n in range(50)])
        for mid in range(100, 600)
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[*PRIOR_RATINGS, (1, 10, 5.0, 400)],
        movie_neighbors=LISTS + filler_rows,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    scored_df = batch.score_candidates(session, data_dir)
    assert "hashpartitioning(mid" not in get_physical_plan(
        scored_df
    ) and "hashpartitioning(trigger_mid" not in get_physical_plan(scored_df)
    assert [row[2:] for row in rows(scored_df)] == [
        (20, 4.266667),
        (40, 3.5),
        (30, 1.466667),
    ]


def test_replay_uses_point_in_time_history_for_each_event(spark, tmp_path):
    feed = records("1|10|5|400", "1|20|1|1", "1|10|5|2")
    data_dir = write_tables(
        tmp_path, ratings=PRIOR_RATINGS, movie_neighbors=LISTS, rating_feed=feed
    )
    recommendations = [
        (seq, mid) for seq, _, _, mid, _ in rows(batch.realtime_replay(spark, data_dir))
    ]
    assert recommendations == [(0, 20), (0, 40), (0, 30), (2, 40), (2, 30)]


def test_cache_recommender_uses_events_only_as_triggers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 11, None, None)],
        recent_lists=[("uid:1", ["13:1.0", "broken", " 12 : 3.0 ", "11:4.0"])],
        movie_neighbors=LISTS,
        rating_feed=records("1|20|5|999", "1|10|5|400", "2|10|5|400"),
    )
    result = cache_recommender.realtime_from_recent_lists(
        spark, data_dir, stream=StreamSettings(replay_batches=1)
    )
    assert rows(result) == [(1, "20:2.650000|30:0.700000"), (2, "")]
