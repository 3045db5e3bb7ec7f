"""Cosine similarity between movie vectors. Zero vectors are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from reelrank.functions.vectors import is_nonzero
from reelrank.layouts import RECS_TYPE
from reelrank.operators.tile_kernel import MatchCriteria
from reelrank.operators.tiles import (
    count_matches,
    find_match_lists,
    self_join_lists,
    self_join_pairs,
)

SIMILARITY_THRESHOLD = 0.6


def filter_nonzero_vectors(movie_vectors: DataFrame) -> DataFrame:
    """Return the non-zero vectors as (id, features)."""
    return movie_vectors.where(is_nonzero("features")).selectExpr(
        "mid AS id", "features"
    )


def find_similar_pairs(
    movie_vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return (mid, other, sim) for every ordered pair of distinct movies with cosine similarity above `threshold`."""
    return self_join_pairs(
        filter_nonzero_vectors(movie_vectors),
        MatchCriteria(cosine=True, above=threshold),
    ).toDF("mid", "other", "sim")


def build_similarity_lists(
    movie_vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    top: int | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return (mid, recs): each movie's neighbors, most similar first. Movies without neighbors are omitted."""
    vectors = filter_nonzero_vectors(movie_vectors)
    criteria = MatchCriteria(cosine=True, above=threshold, top=top, decimals=decimals)
    lists = (
        self_join_lists(vectors, criteria)
        if top is None
        else find_match_lists(vectors, vectors, criteria)
    )
    return lists.selectExpr("id AS mid", f"cast(recs AS {RECS_TYPE}) AS recs")


def explode_similarity_lists(
    lists: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Explode similarity lists into (mid, other, sim) rows, optionally keeping only those above `threshold`."""
    pairs = lists.selectExpr("mid", "inline(recs) AS (other, sim)")
    return pairs if threshold is None else pairs.where(col("sim") > threshold)


def compute_neighbor_drift(
    lists: DataFrame, movie_vectors: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return (mid, n_old, n_new, n_shared, jaccard): the overlap of each movie's listed and recomputed neighbors.

    The new neighbors are only counted within the tiles, so no pairs are emitted for large groups of duplicate vectors.
    """
    vectors = filter_nonzero_vectors(movie_vectors)
    old_pairs = explode_similarity_lists(lists, threshold).select("mid", "other")
    old_counts = old_pairs.groupBy("mid").agg(count("*").alias("n_old"))
    new_counts = count_matches(
        vectors, vectors, MatchCriteria(cosine=True, above=threshold), old_pairs
    ).toDF("mid", "n_new", "n_shared")
    counts = old_counts.join(new_counts.where("n_new > 0"), "mid", "full").fillna(0)
    return counts.withColumn("jaccard", expr("n_shared / (n_old + n_new - n_shared)"))
