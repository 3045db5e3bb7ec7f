"""Streaming job that serves the movie page requests in the application log."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract

from reelrank.layouts import APP_LOG, MOVIE_TAGS, MOVIES, RATINGS, state
from reelrank.operators.joins import KeyFilter, lookup_join
from reelrank.operators.ratings import get_latest_ratings, filter_valid_ratings
from reelrank.session import run_concurrently
from reelrank.sources.store import Location, Store
from reelrank.streaming.runner import StreamJob, StreamSettings

# Matches a movie page request in the web server log.
REQUEST_PATTERN = "GET /movie/([0-9]++) user=([0-9]++) "

MOVIE_FACTS = state(
    "movie_facts",
    "mid bigint, name string, movie_n_ratings bigint, movie_n_tags bigint",
    "mid",
)
USER_FACTS = state(
    "user_facts", "uid bigint, user_n_ratings bigint, user_n_tags bigint", "uid"
)
# The lookup key is a hash of both ids to avoid skew: a request from the most active user reads no more than any other.
USER_MOVIE_SCORES = state(
    "own_scores",
    "pair bigint, uid bigint, mid bigint, own_score double",
    lookup=("pair",),
)
PAGE_RESPONSES = state(
    "page_answers",
    "seq bigint, uid bigint, mid bigint, name string, movie_n_ratings bigint, movie_n_tags bigint, "
    "user_n_ratings bigint, user_n_tags bigint, own_score double",
)

_PAIR_KEY_EXPR = "xxhash64(uid, mid) AS pair"
_COUNT_COLUMNS = [
    f"{entity}_n_{metric}"
    for entity in ("movie", "user")
    for metric in ("ratings", "tags")
]


def serve_page_requests(
    spark: SparkSession,
    data_dir: Location,
    out_dir: Location | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Enrich each logged page request with the movie name, movie and user activity counts, and the user's score.

    The stored tables are aggregated by movie, by user and by (user, movie) whenever they change. Each micro-batch
    looks up only its own ids in these summaries.
    """
    job = StreamJob("serve_page_requests", spark, data_dir, out_dir, stream)
    responses = job.out.table(PAGE_RESPONSES)

    def process_batch(requests: DataFrame, label: str) -> None:
        input_version = job.data.version(MOVIES, RATINGS, MOVIE_TAGS)
        job.out.once(
            "page_facts", input_version, partial(_publish_summaries, job.data, job.out)
        )
        enriched = requests
        for layout, extra_keys in (
            (MOVIE_FACTS, ()),
            (USER_FACTS, ()),
            (USER_MOVIE_SCORES, ("uid", "mid")),
        ):
            facts = job.out.table(layout).read(KeyFilter(requests, layout.lookup[0]))
            enriched = lookup_join(
                enriched, facts, layout.lookup[0], "left", requests, extra_keys
            )
        responses.append(enriched.fillna(0, _COUNT_COLUMNS), label)

    id_columns = {
        name: regexp_extract("value", REQUEST_PATTERN, group).try_cast("bigint")
        for group, name in enumerate(["mid", "uid"], 1)
    }
    requests = (
        job.records(APP_LOG).withColumns(id_columns).dropna(subset=list(id_columns))
    )
    job.for_each_batch(
        requests.selectExpr("seq", "uid", "mid", _PAIR_KEY_EXPR), process_batch
    )
    return responses.read(missing_ok=True)


def _publish_summaries(data: Store, out: Store) -> None:
    ratings = data.read(RATINGS)
    tags = data.read(MOVIE_TAGS)

    def build_facts(key: str, entity: str, *extra_dfs: DataFrame) -> DataFrame:
        sources = {"ratings": ratings, "tags": tags}
        counts = [
            df.groupBy(key).agg(count("*").alias(f"{entity}_n_{metric}"))
            for metric, df in sources.items()
        ]
        return reduce(
            lambda left, right: left.join(right, key, "full"), [*counts, *extra_dfs]
        )

    summaries = {
        MOVIE_FACTS: build_facts(
            "mid",
            "movie",
            data.read(MOVIES).groupBy("mid").agg(F.min("name").alias("name")),
        ),
        USER_FACTS: build_facts("uid", "user"),
        USER_MOVIE_SCORES: get_latest_ratings(
            filter_valid_ratings(ratings), ("ts", "score")
        ).selectExpr("*", _PAIR_KEY_EXPR, "score AS own_score"),
    }
    run_concurrently(
        out.spark, [partial(out.publish, *summary) for summary in summaries.items()]
    )
