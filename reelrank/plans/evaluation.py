"""Jobs that evaluate the stored model and its recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions.scores import LIKE_THRESHOLD
from reelrank.layouts import MOVIE_NEIGHBORS, MOVIES, RATING_FEED, RATINGS
from reelrank.operators import evaluation
from reelrank.operators.prediction import FactorModel, compute_rmse
from reelrank.operators.ranking import explode_ranked
from reelrank.operators.ratings import build_rating_history, get_rated_pairs
from reelrank.operators.realtime import Scoring
from reelrank.operators.recommend import user_lists
from reelrank.operators.records import parse_rating_events
from reelrank.sources.models import read_model
from reelrank.sources.store import Location, open_store


def model_rmse(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the stored model's root mean squared error on the ratings that it can predict."""
    store = open_store(spark, data_dir)
    return compute_rmse(store.read(RATINGS), read_model(store))


def rmse_by_activity(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down the stored model's error by user and movie rating counts."""
    store = open_store(spark, data_dir)
    return evaluation.compute_errors_by_activity(store.read(RATINGS), read_model(store))


def approx_error_quantiles(
    spark: SparkSession, data_dir: Location, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the stored model's absolute error in each month."""
    store = open_store(spark, data_dir)
    return evaluation.compute_error_quantiles(
        store.read(RATINGS), read_model(store), accuracy
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: Location,
    *,
    n: int = 10,
    liked_above: float = LIKE_THRESHOLD
) -> DataFrame:
    """Evaluate each user's offline recommendations against the movies they later liked in the rating stream."""
    store = open_store(spark, data_dir)
    model = read_model(store)
    liked_df = get_rated_pairs(
        parse_rating_events(store.read(RATING_FEED)).where(col("score") > liked_above)
    )
    eval_model = FactorModel(
        model.users.join(liked_df.select("uid").distinct(), "uid", "left_semi"),
        model.movies,
    )
    recs_df = explode_ranked(user_lists(eval_model, store.read(MOVIES), n), ["uid"])
    return evaluation.compute_ranking_metrics(recs_df, liked_df, n).join(
        model.users, "uid", "left_semi"
    )


def realtime_hit_rate(
    spark: SparkSession,
    data_dir: Location,
    *,
    scoring: Scoring = Scoring(),
    cutoffs: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Compute the leave-one-out hit rate of real-time scoring, holding out each user's latest rating."""
    store = open_store(spark, data_dir)
    return evaluation.compute_hit_rates(
        build_rating_history(store.read(RATINGS)),
        store.read(MOVIE_NEIGHBORS),
        scoring,
        cutoffs,
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: Location, *, n: int = 10
) -> DataFrame:
    """Count the offline recommendation lists that include each catalog movie, along with its number of ratings."""
    store = open_store(spark, data_dir)
    recs_df = explode_ranked(
        user_lists(read_model(store), store.read(MOVIES), n), ["uid"]
    )
    return evaluation.compute_exposure(recs_df, store.read(MOVIES), store.read(RATINGS))
