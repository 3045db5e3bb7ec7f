"""Names, schemas and keys of tables shared across jobs.

Tables written by only one group of jobs are declared alongside those jobs.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Schema and storage settings for a table.

    Attributes:
        name: Table name within a store.
        schema: Schema as a DDL string. Tables are never read with an inferred schema.
        key: Columns that identify a row in upserts. Snapshots are written as is, including duplicate keys.
        newest: Ordering columns whose highest values select the latest version of a key, with nulls ranked
            lowest. On a tie, or if no columns are given, the last write wins.
        lookup: Columns that readers filter on, used to cluster the rows.
        format: File format, if it must differ from the store's.
        long_rows: Whether a row can be megabytes in size. If so, row groups are kept small to limit the size
            of the batches that a reader holds in memory.
        state: Whether the table is updated incrementally, with one directory per batch instead of one snapshot.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    newest: tuple[str, ...] = ()
    lookup: tuple[str, ...] = ()
    format: str | None = None
    long_rows: bool = False
    state: bool = False


def state(name: str, schema: str, *key_cols: str, **kwargs) -> Layout:
    """Build the spec for an incrementally updated state table. `lookup` defaults to the key columns."""
    return Layout(name, schema, key_cols, state=True, **{"lookup": key_cols, **kwargs})


# The catalog's text columns, in source file order.
MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

RECS_TYPE = "array<struct<mid: bigint, r: double>>"
LINE_SCHEMA = "line_no bigint, value string"
STREAM_SCHEMA = "seq bigint, arrived_at timestamp_ntz, value string"
MOVIE_SCHEMA = ", ".join(
    ["mid bigint", *(f"{column} string" for column in MOVIE_TEXT_COLUMNS)]
)
RATING_SCHEMA = "uid bigint, mid bigint, score double, ts bigint"
EVENT_SCHEMA = f"seq bigint, {RATING_SCHEMA}"

MOVIE_LINES = Layout("movie_lines", LINE_SCHEMA)
RATING_LINES = Layout("rating_lines", LINE_SCHEMA)
TAG_LINES = Layout("tag_lines", LINE_SCHEMA)

APP_LOG = Layout("app_log", STREAM_SCHEMA)
RATING_FEED = Layout("rating_feed", STREAM_SCHEMA)

MOVIES = Layout("movies", MOVIE_SCHEMA, key=("mid",), lookup=("mid",))
RATINGS = Layout("ratings", RATING_SCHEMA, lookup=("uid", "mid"))
MOVIE_TAGS = Layout(
    "movie_tags", "uid bigint, mid bigint, tag string, ts bigint", lookup=("mid", "uid")
)
RECENT_LISTS = Layout("recent_lists", "list_key string, entries array<string>")
SEARCH_DOCUMENTS = Layout(
    "search_documents", f"{MOVIE_SCHEMA}, tags string", key=("mid",), format="json"
)

USER_FACTORS = Layout(
    "user_factors", "uid bigint, features array<double>", key=("uid",)
)
MOVIE_FACTORS = Layout(
    "movie_factors", "mid bigint, features array<double>", key=("mid",)
)
USER_RECS = Layout("user_recs", f"uid bigint, recs {RECS_TYPE}", key=("uid",))
MOVIE_NEIGHBORS = Layout(
    "movie_neighbors", f"mid bigint, recs {RECS_TYPE}", key=("mid",), long_rows=True
)
GENRE_TOP_MOVIES = Layout(
    "genre_top_movies", f"genre string, recs {RECS_TYPE}", key=("genre",)
)

# Incrementally updated counterparts of the tables above.
MERGED_RATINGS = state(
    "merged_ratings",
    f"{RATING_SCHEMA}, origin string",
    "uid",
    "mid",
    newest=("ts",),
    lookup=(),
)
CURRENT_RATINGS = state(
    "current_ratings", EVENT_SCHEMA, "uid", "mid", newest=("ts", "seq", "score")
)
LIVE_RECENT_LISTS = state(
    "live_recent_lists", f"{RECENT_LISTS.schema}, seqs array<bigint>", "list_key"
)
LIVE_USER_FACTORS = state(
    "live_user_factors", "uid bigint, n bigint, features array<double>", "uid"
)
LIVE_MOVIE_FACTORS = state(
    "live_movie_factors", "mid bigint, n bigint, features array<double>", "mid"
)
LIVE_MOVIE_NEIGHBORS = state(
    "live_movie_neighbors", MOVIE_NEIGHBORS.schema, "mid", long_rows=True
)

# Tables that a store can read in place of an input table, keyed by (original name, substitute name).
TABLE_SUBSTITUTES = {
    (original.name, substitute.name): substitute
    for original, substitute in (
        (RATINGS, MERGED_RATINGS),
        (RATINGS, CURRENT_RATINGS),
        (RECENT_LISTS, LIVE_RECENT_LISTS),
        (USER_FACTORS, LIVE_USER_FACTORS),
        (MOVIE_FACTORS, LIVE_MOVIE_FACTORS),
        (MOVIE_NEIGHBORS, LIVE_MOVIE_NEIGHBORS),
    )
}
