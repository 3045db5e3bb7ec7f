"""Rating statistics.

Most are derived from `aggregate_ratings`, whose counts and sums are partially aggregated before the shuffle and
can be merged later across months, batch loads and micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from reelrank.functions.dates import (
    next_month,
    reporting_month,
    utc_month,
    utc_year,
    wall_clock_seconds,
)
from reelrank.functions.scores import LIKE_THRESHOLD, finite_or_null
from reelrank.operators.catalog import filter_to_catalog
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_movies_per_group, top_per_group
from reelrank.operators.ratings import filter_valid_ratings
from reelrank.session import spooled

TOTAL_COLUMNS = ("count", "n_scored", "total")
TOTALS_SCHEMA = "count bigint, n_scored bigint, total double, avg double"
_AVG_EXPR = "try_divide(total, n_scored) AS avg"


def aggregate_ratings(ratings: DataFrame, keys: Sequence[str] = ("mid",)) -> DataFrame:
    """Return each key's row `count`, and the count (`n_scored`), sum (`total`) and `avg` of its finite scores."""
    score = finite_or_null("score")
    aggregates = [
        count("*").alias("count"),
        count(score).alias("n_scored"),
        F.sum(score).alias("total"),
    ]
    return ratings.groupBy(*keys).agg(*aggregates).selectExpr("*", _AVG_EXPR)


def add_up(
    parts: DataFrame, keys: Sequence[str] = ("mid",), also: Sequence[str] = ()
) -> DataFrame:
    """Merge partial `aggregate_ratings` results by key, summing the columns in `also` as well."""
    sums = [
        expr(f"sum(`{column}`) AS `{column}`") for column in (*TOTAL_COLUMNS, *also)
    ]
    return parts.groupBy(*keys).agg(*sums).selectExpr("*", _AVG_EXPR)


def aggregate_monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Apply `aggregate_ratings` per `yearmonth` and movie."""
    return aggregate_ratings(
        ratings.withColumn("yearmonth", reporting_month("ts")), ["yearmonth", "mid"]
    )


def with_local_month(ratings: DataFrame, timezone: str) -> DataFrame:
    """Return (mid, uid, score, yearmonth), with the month computed in `timezone`."""
    localized = ratings.withColumn("local_ts", wall_clock_seconds("ts", timezone))
    return localized.select(
        "mid", "uid", "score", utc_month("local_ts").alias("yearmonth")
    )


def get_movie_averages(movie_totals: DataFrame) -> DataFrame:
    """Return (mid, avg) for the movies that have at least one finite score."""
    return movie_totals.where("n_scored > 0").select("mid", "avg")


def get_catalog_averages(movies: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Return (mid, avg, genres) for each catalog row of a scored movie."""
    scored = lookup_join(
        movies.select("mid", "genres"), get_movie_averages(movie_totals), "mid"
    )
    return scored.select("mid", "avg", "genres")


def rank_movies_by_genre(
    genres: DataFrame, movie_totals: DataFrame, n: int
) -> DataFrame:
    """Return (genre, rank, mid, r): each genre's top `n` movies by mean score. `genres` holds (mid, genre)."""
    scored = genres.join(get_movie_averages(movie_totals).toDF("mid", "r"), "mid")
    return top_movies_per_group(scored, ["genre"], n).select(
        "genre", "rank", "mid", "r"
    )


def rank_movies_by_genre_damped(
    genres: DataFrame, movie_totals: DataFrame, n: int, damping: float
) -> DataFrame:
    """Return (genre, rank, mid, n, r), ranked by a Bayesian average that adds `damping` ratings at the global mean."""
    global_mean = movie_totals.selectExpr(
        "try_divide(sum(total), sum(n_scored))"
    ).scalar()
    damped_mean = (col("total") + global_mean * damping) / (col("n_scored") + damping)
    scored = movie_totals.where("n_scored > 0").select(
        "mid", col("n_scored").alias("n"), F.round(damped_mean, 6).alias("r")
    )
    return top_movies_per_group(genres.join(scored, "mid"), ["genre"], n).select(
        "genre", "rank", "mid", "n", "r"
    )


def build_monthly_chart(ratings: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return (yearmonth, rank, mid, count, previous_rank): each month's `n` most rated catalog movies.

    To avoid ranking entire months, a charted movie's previous rank is computed by counting the movies that ranked
    at or above it. This only needs a join against each month's short list of charted movies.
    """
    dated = ratings.where("ts IS NOT NULL").select(
        utc_month("ts").alias("yearmonth"), "mid"
    )
    counts = spooled(
        filter_to_catalog(dated.groupBy("yearmonth", "mid").count(), movies)
    )
    chart = spooled(top_per_group(counts, ["yearmonth"], [desc("count"), "mid"], n))
    previous_counts = counts.select(
        next_month("yearmonth").alias("yearmonth"), "mid", col("count").alias("had")
    )
    charted = spooled(previous_counts.join(chart, ["yearmonth", "mid"], "left_semi"))
    previous_ranks = (
        lookup_join(
            previous_counts.toDF("yearmonth", "rival", "rival_had"),
            charted,
            "yearmonth",
        )
        .where("rival_had > had OR (rival_had = had AND rival <= mid)")
        .groupBy("yearmonth", "mid")
        .agg(expr("int(count(*)) AS previous_rank"))
    )
    ranked = chart.join(previous_ranks, ["yearmonth", "mid"], "left")
    return ranked.select("yearmonth", "rank", "mid", "count", "previous_rank")


def aggregate_genre_activity(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate the valid ratings into (genre, yearmonth, n, n_users, n_movies, avg)."""
    keys = ["genre", "yearmonth"]
    dated = filter_valid_ratings(ratings).withColumn("yearmonth", reporting_month("ts"))
    per_movie = aggregate_ratings(dated, ["yearmonth", "mid"]).withColumn(
        "n_movies", lit(1)
    )
    genre_totals = add_up(per_movie.join(genres, "mid"), keys, also=["n_movies"])
    raters = lookup_join(dated.select("mid", "yearmonth", "uid"), genres, "mid")
    user_counts = raters.groupBy(*keys).agg(count_distinct("uid").alias("n_users"))
    return genre_totals.join(user_counts, keys).selectExpr(
        *keys, "n_scored AS n", "n_users", "n_movies", "avg"
    )


def build_genre_profiles(
    genres: DataFrame, ratings: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return (uid, genre, n, n_liked, avg, rank): each user's genres, ranked by number of likes."""
    profiles = (
        lookup_join(
            filter_valid_ratings(ratings).select("uid", "mid", "score"), genres, "mid"
        )
        .groupBy("uid", "genre")
        .agg(
            count("*").alias("n"),
            count_if(col("score") > like_threshold).alias("n_liked"),
            avg("score").alias("avg"),
        )
    )
    window = Window.partitionBy("uid").orderBy(desc("n_liked"), desc("n"), "genre")
    return profiles.withColumn("rank", row_number().over(window))


def build_audience_sketches(ratings: DataFrame, precision: int) -> DataFrame:
    """Return (mid, year, n, sketch), with a theta sketch that is exact up to 2 ** `precision` distinct raters."""
    return ratings.groupBy("mid", utc_year("ts").alias("year")).agg(
        count("*").alias("n"), theta_sketch_agg("uid", precision).alias("sketch")
    )


def estimate_audience_sizes(sketches: DataFrame, precision: int) -> DataFrame:
    """Return (mid, period, n, raters): estimated distinct raters per year and, from the sketch union, for "all"."""
    yearly = sketches.where("year IS NOT NULL").selectExpr(
        "mid", "string(year) AS period", "n", "sketch"
    )
    overall = sketches.groupBy("mid").agg(
        lit("all").alias("period"),
        F.sum("n").alias("n"),
        theta_union_agg("sketch", precision).alias("sketch"),
    )
    periods = yearly.unionByName(overall)
    return periods.select(
        "mid", "period", "n", theta_sketch_estimate("sketch").alias("raters")
    )
