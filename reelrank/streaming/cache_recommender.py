"""Real-time recommenders that look up user history in a rating table and a cache instead of tracking it themselves."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_timestamp_ntz

from reelrank.functions.lists import as_text
from reelrank.layouts import RATING_FEED, RATINGS, RECENT_LISTS, state
from reelrank.operators import realtime
from reelrank.operators.joins import KeyFilter
from reelrank.operators.neighbors import Neighbors
from reelrank.operators.ratings import get_rated_pairs
from reelrank.operators.realtime import CACHE_KEY, Scoring
from reelrank.plans.ingest import RATING_DELIVERY
from reelrank.session import cached
from reelrank.sources.store import Location, Store
from reelrank.streaming.ratings import RecentCache
from reelrank.streaming.recommender import load_neighbors
from reelrank.streaming.runner import StreamJob, StreamSettings, get_valid_events

CACHE_RECS = state(
    "cache_recs", "uid bigint, recs string, seq bigint", "uid", newest=("seq",)
)
RATED_BY_USER = state("rated_by_user", "uid bigint, mid bigint", "uid", "mid")
CACHE_BY_KEY = state("cache_by_key", RECENT_LISTS.schema, "list_key")


def realtime_from_recent_lists(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    scoring: Scoring = Scoring(),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Generate recommendations from the application's rating table and cache, without storing user history.

    Each micro-batch reads the current state of both and modifies neither. A user's latest event is only used to
    identify the trigger movie.
    """
    job = StreamJob("realtime_from_recent_lists", spark, data_dir, out_dir, stream)
    neighbors = load_neighbors(job.data, job.out, scoring)

    def rescore(events: DataFrame, label: str) -> None:
        cache_key_filter = KeyFilter(events.selectExpr(CACHE_KEY), "list_key")
        recent_lists = job.look_up(
            job.data, RECENT_LISTS, CACHE_BY_KEY, cache_key_filter
        )
        _rescore_batch(job, job.data, recent_lists, neighbors, scoring, events, label)

    job.for_each_batch(get_valid_events(job.records(RATING_FEED)), rescore)
    return job.out.table(CACHE_RECS).read(missing_ok=True).select("uid", "recs")


def realtime_live_stores(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    reload_at: str | None = "2025-01-01 00:00:00",
    scoring: Scoring = Scoring(),
    stream: StreamSettings = StreamSettings(interval="2 seconds", replay_batches=2),
) -> DataFrame:
    """Generate recommendations from a cache populated by the stream and a rating table that can be reloaded at any time.

    With a live topic, or without `reload_at`, ratings are read from the input store. An archive replay uses the output
    store's rating table instead, and replaces it with the archived delivery when the stream reaches `reload_at` (UTC).
    A reload does not affect a user's recommendations until their next rating.
    """
    job = StreamJob("realtime_live_stores", spark, data_dir, out_dir, stream)
    cache = RecentCache(job.data, job.out, scoring.recent)
    neighbors = load_neighbors(job.data, job.out, scoring)

    def run_stream(records: DataFrame, tables: Store) -> None:
        def rescore(events: DataFrame, label: str) -> None:
            _rescore_batch(
                job,
                tables,
                cache.push(events, label),
                neighbors,
                scoring,
                events,
                label,
            )

        job.for_each_batch(get_valid_events(records), rescore)

    if RATING_FEED.name in stream.topics or not reload_at:
        run_stream(job.records(RATING_FEED), job.data)
    else:
        _replay_across_reload(job, reload_at, partial(run_stream, tables=job.out))
    return job.out.table(CACHE_RECS).read(missing_ok=True).select("uid", "seq", "recs")


def _replay_across_reload(
    job: StreamJob, reload_at: str, run_stream: Callable[[DataFrame], None]
) -> None:
    def replay_before_reload(archive: DataFrame) -> None:
        job.out.copy_of(job.data, RATINGS)
        run_stream(job.replayed(RATING_FEED, archive))

    feed = job.data.read(RATING_FEED)
    [cutoff_seq] = (
        feed.where(col("arrived_at") >= to_timestamp_ntz(lit(reload_at)))
        .agg(F.min("seq"))
        .first()
    )
    if cutoff_seq is None:
        replay_before_reload(feed)
        return
    job.out.once(
        "before_reload",
        reload_at,
        lambda: replay_before_reload(feed.where(col("seq") < cutoff_seq)),
    )
    job.out.once(
        "reload",
        RATING_DELIVERY.version(job.data),
        lambda: RATING_DELIVERY.load(job.data, job.out),
    )
    run_stream(job.records(RATING_FEED))


def _rescore_batch(
    job: StreamJob,
    tables: Store,
    cache: DataFrame,
    neighbors: Neighbors,
    scoring: Scoring,
    events: DataFrame,
    label: str,
) -> None:
    user_ratings = job.look_up(tables, RATINGS, RATED_BY_USER, KeyFilter(events, "uid"))
    with cached(get_rated_pairs(user_ratings)) as seen, cached(
        realtime.cache_triggers(events, cache, seen, scoring)
    ) as triggers:
        triggers.count()  # Materialize the caches so Spark can choose join strategies from their actual sizes.
        recommendations = realtime.with_lists(triggers, neighbors, seen, scoring)
        job.out.table(CACHE_RECS).upsert(
            recommendations.withColumn("recs", as_text("recs")), label
        )
