"""Predictions and error metrics for a matrix factorization model."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelrank.functions.vectors import dot
from reelrank.operators.joins import (
    bucket_id,
    fits_broadcast,
    get_hot_keys,
    lookup_join,
)
from reelrank.operators.ratings import filter_valid_ratings

MOVIE_BYTES_PER_TILE = 128 << 20
SORTED_BYTES_PER_TILE = 512 << 20
_BYTES_PER_HASHED_ROW = 112
_BYTES_PER_SORTED_ROW = 80


@dataclass
class FactorModel:
    """User vectors (uid, features) and movie vectors (mid, features). Their dot product predicts a score."""

    users: DataFrame
    movies: DataFrame

    @cached_property
    def rank(self) -> int:
        """The number of latent factors, or 0 for an empty model."""
        return vector_length(self.movies)


def vector_length(vectors: DataFrame) -> int:
    """Return the dimension shared by the `features` vectors, or 0 if the DataFrame is empty."""
    first_row = vectors.selectExpr("size(features)").first()
    return first_row[0] if first_row else 0


def predict(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped `prediction` to rows with a `uid` and a `mid`.

    Cold-start rows, which lack a user or movie vector, are dropped. With `keep_unknown` they are kept with a null
    prediction, and all rows also get the flags `new_user` and `new_movie`.
    """
    how = "left" if keep_unknown else "inner"
    users = model.users.selectExpr("uid", "features AS _user")
    movies = model.movies.selectExpr("mid", "features AS _movie")
    if fits_broadcast(movies):
        with_factors = lookup_join(
            lookup_join(pairs, users, "uid", how), movies, "mid", how
        )
    else:
        with_factors = _block_join_factors(pairs, users, movies, model.rank, how)
    flags = (
        [expr("_user IS NULL AS new_user"), expr("_movie IS NULL AS new_movie")]
        if keep_unknown
        else []
    )
    return with_factors.select(
        *pairs.columns, dot("_user", "_movie", model.rank).alias("prediction"), *flags
    )


def _block_join_factors(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, rank: int, how: str
) -> DataFrame:
    """Join both vectors to each pair within one task, so that pairs are never shuffled with a vector attached.

    A tile is a user block by a movie block, and receives one copy of each vector that its pairs reference. Only its
    movies are held in memory, and its pairs and users are few enough to be sorted without spilling. Hot users are
    salted across several blocks; hot movies are already spread across the blocks of their users.
    """
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    width = max(
        1,
        isqrt(cores // 2),
        ceil(
            movies.count() * (8 * rank + _BYTES_PER_HASHED_ROW) / MOVIE_BYTES_PER_TILE
        ),
    )
    hot_keys = get_hot_keys(pairs, "uid")
    n_replicas = min(hot_keys.n_rows, hot_keys.n_keys * width)
    sort_bytes = hot_keys.n_rows * _BYTES_PER_SORTED_ROW + n_replicas * (
        8 * rank + _BYTES_PER_SORTED_ROW
    )
    height = ceil(max(cores, sort_bytes / SORTED_BYTES_PER_TILE) / width)
    tile_id = (
        (bucket_id("uid", height) + col("_salt")) % height * width
        + bucket_id("mid", width)
    ).cast("int")
    sharded = hot_keys.mark(pairs)
    n_salts = f"least(_shards, {height})"
    tiled_pairs = sharded.withColumn(
        "_salt", expr(f"spark_partition_id() % {n_salts}")
    ).withColumn("_tile", tile_id)
    routing = sharded.withColumn(
        "_salt", expr(f"explode(sequence(0, {n_salts} - 1))")
    ).withColumn("_tile", tile_id)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartitionById(height * width, "_tile")

    def replicate(vectors: DataFrame, key: str) -> DataFrame:
        target_tiles = routing.select(key, "_tile").distinct()
        return partition_by_tile(target_tiles.join(vectors, key))

    with_user = partition_by_tile(tiled_pairs).join(
        replicate(users, "uid").hint("merge"), ["uid", "_tile"], how
    )
    return with_user.join(
        replicate(movies, "mid").hint("shuffle_hash"), ["mid", "_tile"], how
    )


def compute_residuals(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return the valid ratings that the model can predict, with their `error`: score minus prediction."""
    return predict(filter_valid_ratings(ratings), model).selectExpr(
        *ratings.columns, "score - prediction AS error"
    )


def compute_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row (n, rmse) over the ratings that the model can predict, weighting all rows equally."""
    return compute_residuals(ratings, model).selectExpr(
        "count(*) AS n", "sqrt(avg(pow(error, 2))) AS rmse"
    )
