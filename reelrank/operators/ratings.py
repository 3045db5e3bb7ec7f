"""Rating table maintenance: validation, deduplication and detection of missing ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from reelrank.functions.scores import is_finite
from reelrank.operators.ranking import first_per_group

RATING_COLUMNS = ["uid", "mid", "score", "ts"]
STORED_SEQ = -1  # Sentinel offset for ratings that did not come from the stream.


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a finite score."""
    return ratings.where(is_finite("score"))


def build_rating_history(
    ratings: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Union the valid stored ratings with any stream events as (uid, mid, score, ts, seq), keeping duplicates."""
    stored = filter_valid_ratings(ratings).selectExpr(
        *RATING_COLUMNS, f"{STORED_SEQ}L AS seq"
    )
    return (
        stored
        if events is None
        else stored.unionByName(events.select(*RATING_COLUMNS, "seq"))
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (uid, mid) pairs."""
    return ratings.select("uid", "mid").distinct()


def get_latest_ratings(ratings: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
    """Return the latest rating for each (uid, mid), ordered by `order_cols` descending with nulls last."""
    return first_per_group(
        ratings, ["uid", "mid"], [desc(column) for column in order_cols]
    )


def find_missing_ratings(logged: DataFrame, received: DataFrame) -> DataFrame:
    """Return the distinct logged ratings that have no match in `received`, with `first_seq` and `n_logged`."""
    deduplicated = logged.groupBy(*RATING_COLUMNS).agg(
        F.min("seq").alias("first_seq"), count("*").alias("n_logged")
    )
    return deduplicated.join(
        received.select(*RATING_COLUMNS).distinct(), RATING_COLUMNS, "left_anti"
    )
