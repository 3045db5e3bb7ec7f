"""Streaming jobs that incrementally update statistics as ratings arrive."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_seconds

from reelrank.functions.dates import DAY, HOUR, epoch_seconds, reporting_month
from reelrank.functions.genres import GENRES
from reelrank.layouts import (
    GENRE_TOP_MOVIES,
    MOVIES,
    RATING_FEED,
    RATINGS,
    Layout,
    state,
)
from reelrank.operators import leaders
from reelrank.operators.catalog import extract_movie_genres
from reelrank.operators.joins import KeyFilter
from reelrank.operators.ranking import (
    first_per_group,
    collect_ranked,
    top_per_group,
    explode_ranked,
)
from reelrank.operators.ratings import RATING_COLUMNS
from reelrank.operators.statistics import (
    TOTALS_SCHEMA,
    add_up,
    get_movie_averages,
    aggregate_ratings,
)
from reelrank.session import cached
from reelrank.sources.state import StateTable
from reelrank.sources.store import Location
from reelrank.streaming.runner import (
    StreamJob,
    StreamSettings,
    observe_counts,
    get_valid_events,
)

_EVENT_SUM_COLUMNS = ["n_events", "event_total"]
_RUNNING_TOTALS_SCHEMA = (
    f"mid bigint, n_events bigint, event_total double, {TOTALS_SCHEMA}"
)
MOVIE_STATISTICS = state("movie_statistics", _RUNNING_TOTALS_SCHEMA, "mid")
GENRE_MOVIE_TOTALS = state("genre_movie_totals", _RUNNING_TOTALS_SCHEMA, "mid")
GENRE_MEMBERS = state("genre_members", "mid bigint, genre string", "mid", "genre")
GENRE_LEADERS = state(
    "genre_leaders", "genre string, rank int, mid bigint, r double, complete boolean"
)
LIVE_MONTHLY_COUNTS = state(
    "live_monthly_counts",
    "mid bigint, count bigint, yearmonth bigint",
    "mid",
    "yearmonth",
)
WINDOW_TOTALS = state(
    "window_totals",
    f"window_start bigint, mid bigint, {TOTALS_SCHEMA}",
    "window_start",
    "mid",
)
TRENDING_MOVIES = state(
    "trending_movies",
    "window_start bigint, recs array<struct<mid: bigint, count: bigint, avg: double>>",
    "window_start",
)


def stream_movie_statistics(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain each movie's rating count and mean score, starting from the stored ratings."""
    job = StreamJob("stream_movie_statistics", spark, data_dir, out_dir, stream)
    table = _init_running_totals(job, MOVIE_STATISTICS)
    job.for_each_batch(
        get_valid_events(job.records(RATING_FEED)), partial(_merge_event_totals, table)
    )
    return table.read().select("mid", "count", "n_events", "avg")


def stream_genre_top_n(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    n: int = 10,
    reserve: int = 100,
    genres: Sequence[str] = GENRES,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the top `n` movies per genre by mean score.

    When a mean drops, a movie with no new events can enter the top `n`, so each leaderboard holds `reserve` extra
    entries. A batch ranks only the leaderboard and its own movies. All movies are re-ranked once a reserve runs out.
    """
    job = StreamJob("stream_genre_top_n", spark, data_dir, out_dir, stream)
    table = _init_running_totals(job, GENRE_MOVIE_TOTALS)
    input_version = f"{job.data.version(MOVIES, RATINGS)} {n} {list(genres)}"
    movie_genres = job.out.derived(
        GENRE_MEMBERS,
        input_version,
        lambda: extract_movie_genres(job.data.read(MOVIES), genres),
    )

    def get_genre_scores(
        movie_totals: DataFrame, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        return movie_genres.read(key_filter).join(
            get_movie_averages(movie_totals).toDF("mid", "r"), "mid"
        )

    def rebuild_leaderboard() -> DataFrame:
        return leaders.build_leaderboard(get_genre_scores(table.read()), n + reserve)

    def publish_top_n(ranked: DataFrame) -> DataFrame:
        return job.out.publish(
            GENRE_TOP_MOVIES, collect_ranked(ranked.where(col("rank") <= n), ["genre"])
        )

    def process_batch(events: DataFrame, label: str) -> None:
        movie_filter = KeyFilter(events, "mid")
        previous = leaderboard.read()
        updated = leaders.update_leaderboard(
            previous,
            get_genre_scores(
                _merge_event_totals(table, events, label, movie_filter), movie_filter
            ),
            n + reserve,
        )
        with cached(updated):
            publish_top_n(
                leaderboard.replace(
                    updated
                    if leaders.covers_top_n(previous, updated, n)
                    else rebuild_leaderboard()
                )
            )

    leaderboard = job.out.derived(GENRE_LEADERS, input_version, rebuild_leaderboard)
    job.for_each_batch(get_valid_events(job.records(RATING_FEED)), process_batch)
    return explode_ranked(publish_top_n(leaderboard.read()), ["genre"])


def _init_running_totals(job: StreamJob, layout: Layout) -> StateTable:
    """Return the running totals of stored ratings and streamed events. Event totals survive a ratings reload."""

    def rebuild_totals() -> DataFrame:
        event_totals = job.out.table(layout).read(missing_ok=True).where("n_events > 0")
        event_totals = event_totals.selectExpr(
            "mid",
            *_EVENT_SUM_COLUMNS,
            "n_events count",
            "n_events n_scored",
            "event_total total",
        )
        stored_totals = aggregate_ratings(job.data.read(RATINGS)).withColumn(
            "n_events", lit(0)
        )
        return add_up(
            stored_totals.unionByName(event_totals, allowMissingColumns=True),
            also=_EVENT_SUM_COLUMNS,
        )

    return job.out.derived(layout, job.data.version(RATINGS), rebuild_totals)


def _merge_event_totals(
    table: StateTable, events: DataFrame, label: str, movies: KeyFilter | None = None
) -> DataFrame:
    batch_totals = aggregate_ratings(events).selectExpr(
        "*", "count AS n_events", "total AS event_total"
    )
    return table.merge(
        batch_totals, partial(add_up, also=_EVENT_SUM_COLUMNS), label, movies
    )


def stream_monthly_counts(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the count of distinct streamed ratings per month and movie.

    A rating may be redelivered or arrive arbitrarily late, so there is no watermark. State is stored in RocksDB.
    """
    job = StreamJob("stream_monthly_counts", spark, data_dir, out_dir, stream)
    deduplicated = (
        get_valid_events(job.records(RATING_FEED))
        .select(*RATING_COLUMNS)
        .dropDuplicates()
    )
    counts = deduplicated.groupBy(
        reporting_month("ts").alias("yearmonth"), "mid"
    ).count()
    table = job.out.table(LIVE_MONTHLY_COUNTS)
    job.for_each_batch(counts, table.upsert, mode="update")
    return table.read(missing_ok=True)


def stream_trending_movies(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    n: int = 10,
    length: int = DAY,
    slide: int = 6 * HOUR,
    max_late: int = DAY,
    max_early: int = 300,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the most rated movies in each sliding window. All times are in seconds.

    Events whose event time is too far from their arrival time are counted and dropped. Windows never close, so all
    other events are included, however far their file or partition lags behind the rest.
    """
    job = StreamJob("stream_trending_movies", spark, data_dir, out_dir, stream)
    events = get_valid_events(job.records(RATING_FEED)).withColumn(
        "at", epoch_seconds("arrived_at")
    )
    too_late = f"ts < at - {max_late:d}"
    too_early = f"ts > at + {max_early:d}"
    on_time_events = observe_counts(
        events, too_late=too_late, too_early=too_early
    ).where(f"NOT ({too_late} OR {too_early})")
    window = F.window(timestamp_seconds("ts"), f"{length} seconds", f"{slide} seconds")
    windowed = on_time_events.select(window, "mid", "score")
    window_ratings = windowed.selectExpr(
        "unix_seconds(window.start) AS window_start", "mid", "score"
    )

    def merge_top_n(rec_lists: DataFrame) -> DataFrame:
        # Counts only increase, so a window's new top N can only come from its previous top N and the updated movies.
        entries = rec_lists.selectExpr("window_start", "inline(recs)")
        latest = first_per_group(entries, ["window_start", "mid"], [desc("count")])
        ranked = top_per_group(latest, ["window_start"], [desc("count"), "mid"], n)
        return collect_ranked(ranked, ["window_start"], ["mid", "count", "avg"])

    def process_batch(batch: DataFrame, label: str) -> None:
        keys = WINDOW_TOTALS.key
        window_filter = KeyFilter(batch, "window_start")
        updated_totals = job.out.table(WINDOW_TOTALS).merge(
            aggregate_ratings(batch, keys),
            partial(add_up, keys=keys),
            label,
            window_filter,
        )
        table.merge(
            updated_totals.selectExpr(
                "window_start", "array(struct(mid, count, avg)) AS recs"
            ),
            merge_top_n,
            label,
            window_filter,
        )

    table = job.out.table(TRENDING_MOVIES)
    job.for_each_batch(window_ratings, process_batch)
    return explode_ranked(table.read(missing_ok=True), ["window_start"])
