"""Evaluation metrics for rating predictions and recommendation lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from reelrank.functions.dates import reporting_month
from reelrank.operators.catalog import get_catalog_ids
from reelrank.operators.joins import lookup_join
from reelrank.operators.neighbors import Neighbors
from reelrank.operators.prediction import FactorModel, compute_residuals
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.operators.realtime import Scoring, profiles, with_lists
from reelrank.session import spooled


def compute_ranking_metrics(recs: DataFrame, relevant: DataFrame, n: int) -> DataFrame:
    """Return (uid, n_relevant, hits, precision, recall, ndcg) for each user.

    Evaluates `recs` (uid, rank, mid) against `relevant`, which must hold distinct (uid, mid) pairs.
    """
    per_user = (
        relevant.join(recs, ["uid", "mid"], "left")
        .groupBy("uid")
        .agg(
            expr("count(*) AS n_relevant"),
            expr("count(rank) AS hits"),
            expr("nvl(sum(1 / log2(rank + 1)), 0) AS gain"),
        )
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_relevant, {n:d})), 0D, (sum, place) -> sum + 1 / log2(place + 1))"
    return per_user.selectExpr(
        "uid",
        "n_relevant",
        "hits",
        f"hits / {n:d} AS precision",
        "hits / n_relevant AS recall",
        f"gain / {ideal_dcg} AS ndcg",
    )


def compute_hit_rates(
    history: DataFrame,
    similarity_lists: DataFrame,
    scoring: Scoring,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute the hit rate and MRR of real-time scoring at each cutoff, holding out each user's latest rating."""
    eligible_users = profiles(history, scoring.recent + 1).where("n_rated > 1")
    triggers = spooled(
        eligible_users.selectExpr(
            "uid",
            "n_rated",
            "recent[0].mid AS held_out",
            "recent[1].mid AS trigger_mid",
            f"slice(recent, 2, {scoring.recent:d}) AS recent",
        )
    )
    # The held-out movie still counts as seen if the user has rated it before.
    rated_once = triggers.selectExpr("uid", "held_out AS mid", "1L AS count")
    seen = (
        history.groupBy("uid", "mid")
        .count()
        .join(rated_once, ["uid", "mid", "count"], "left_anti")
        .drop("count")
    )
    recs = with_lists(
        triggers, Neighbors.of(similarity_lists, scoring.similar_above), seen, scoring
    )
    held_out_ranks = recs.selectExpr(
        "size(recs) > 0 AS served",
        "nullif(array_position(recs.mid, held_out), 0) AS place",
    )
    per_cutoff = ", ".join(
        f"struct({k:d} AS k, count_if(place <= {k:d}) AS hits, sum(if(place <= {k:d}, 1 / place, 0)) AS credit)"
        for k in cutoffs
    )
    summary = held_out_ranks.selectExpr(
        "count(*) AS n_users",
        "count_if(served) AS n_served",
        f"array({per_cutoff}) AS at",
    )
    return summary.selectExpr("n_users", "n_served", "inline(at)").selectExpr(
        "k",
        "n_users",
        "n_served",
        "hits",
        "try_divide(hits, n_users) AS hit_rate",
        "try_divide(credit, n_users) AS mrr",
    )


def compute_errors_by_activity(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return (user_band, movie_band, n, rmse, mae). A band is a rating count rounded down to a power of ten."""
    valid_ratings = filter_valid_ratings(ratings)

    def compute_bands(key: str, output_col: str) -> DataFrame:
        return valid_ratings.groupBy(key).agg(
            expr(f"bigint(rpad('1', length(string(count(*))), '0')) AS {output_col}")
        )

    residuals = lookup_join(
        compute_residuals(ratings, model),
        compute_bands("uid", "user_band"),
        "uid",
        counted=valid_ratings,
    )
    # Pre-aggregate so that the movie band join shuffles only a few rows per movie, however many ratings it has.
    partial_sums = residuals.groupBy("mid", "user_band").agg(
        expr("count(*) AS n"),
        expr("sum(pow(error, 2)) AS squared"),
        expr("sum(abs(error)) AS absolute"),
    )
    return (
        partial_sums.join(compute_bands("mid", "movie_band"), "mid")
        .groupBy("user_band", "movie_band")
        .agg(
            expr("sum(n) AS n"),
            expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            expr("sum(absolute) / sum(n) AS mae"),
        )
    )


def compute_error_quantiles(
    ratings: DataFrame, model: FactorModel, accuracy: int
) -> DataFrame:
    """Return (yearmonth, n, p50, p90, p99) of the absolute errors, with relative rank error at most 1 / `accuracy`."""
    monthly = compute_residuals(ratings, model).groupBy(
        reporting_month("ts").alias("yearmonth")
    )
    quantiles = expr(
        f"percentile_approx(abs(error), array(0.5, 0.9, 0.99), {accuracy:d}) AS quantiles"
    )
    return monthly.agg(expr("count(*) AS n"), quantiles).selectExpr(
        "yearmonth",
        "n",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def compute_exposure(
    recs: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return (mid, n_lists, n_first, n_ratings, share) for each catalog movie, given `recs` (uid, rank, mid)."""
    exposure_counts = spooled(
        recs.groupBy("mid").agg(
            expr("count(*) AS n_lists"), expr("count_if(rank = 1) AS n_first")
        )
    )
    rating_counts = ratings.groupBy("mid").agg(expr("count(*) AS n_ratings"))
    counts = (
        get_catalog_ids(movies)
        .join(exposure_counts, "mid", "left")
        .join(rating_counts, "mid", "left")
        .fillna(0)
    )
    return counts.withColumn(
        "share",
        try_divide("n_lists", exposure_counts.selectExpr("sum(n_lists)").scalar()),
    )
