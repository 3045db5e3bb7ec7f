"""Movie catalog transformations: versions, tags, genres and serving page fields."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    log,
    split,
    translate,
)

from reelrank.functions.genres import GENRES, matching_genres
from reelrank.functions.text import trimmed
from reelrank.layouts import MOVIE_TEXT_COLUMNS
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import first_per_group, collect_ranked, top_per_group
from reelrank.session import spooled


def get_catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct `mid` values in the catalog."""
    return movies.select("mid").distinct()


def filter_to_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the rows of `df` whose movie is in the catalog. Expects only a few rows per movie."""
    return df.join(get_catalog_ids(movies), "mid", "left_semi")


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the version of each movie whose text columns sort first, so the result is independent of row order."""
    return first_per_group(
        movies, ["mid"], [asc_nulls_last(column) for column in MOVIE_TEXT_COLUMNS]
    )


def extract_movie_genres(
    movies: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return the distinct (mid, genre) pairs across all versions of each movie."""
    return movies.select(
        "mid", explode(matching_genres("genres", genres)).alias("genre")
    ).distinct()


def get_distinct_tags(taggings: DataFrame) -> DataFrame:
    """Return the distinct (mid, tag) pairs of non-null tags. Case, whitespace and Unicode form are significant."""
    return taggings.where("tag IS NOT NULL").select("mid", "tag").distinct()


def concat_movie_tags(taggings: DataFrame) -> DataFrame:
    """Return (mid, tags): each movie's distinct tags in code-point order, joined by `|`.

    Tags are deduplicated across the cluster first, so a movie's task receives only the tags it outputs.
    """
    tags_expr = expr("array_join(sort_array(collect_list(tag)), '|') AS tags")
    return get_distinct_tags(taggings).groupBy("mid").agg(tags_expr)


def with_tags(movies: DataFrame, taggings: DataFrame) -> DataFrame:
    """Add a `tags` column to `movies`, which is null for untagged movies."""
    return lookup_join(movies, concat_movie_tags(taggings), "mid", "left")


def build_search_documents(movies: DataFrame, taggings: DataFrame) -> DataFrame:
    """Return one row per movie with its text columns and tags."""
    return deduplicate_movies(movies).join(concat_movie_tags(taggings), "mid", "left")


def detect_catalog_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the last incoming record for each movie, with `status` "inserted", "updated" or "unchanged"."""
    text_struct = f"struct({', '.join(MOVIE_TEXT_COLUMNS)})"
    previous = existing.selectExpr("mid", f"{text_struct} AS before")
    status = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {text_struct} THEN 'unchanged' ELSE 'updated' END"
    latest = first_per_group(incoming, ["mid"], [desc("line_no")])
    return latest.join(previous, "mid", "left").selectExpr(
        "mid", *MOVIE_TEXT_COLUMNS, f"{status} AS status"
    )


def compute_term_weights(movies: DataFrame, taggings: DataFrame) -> DataFrame:
    """Return (mid, term, weight): IDF weights for the hashed genres, actors, directors and tags of catalog movies.

    Terms are trimmed and lowercased (ASCII only). Terms that occur in every movie are dropped.
    """
    attributes = movies.unpivot(
        "mid", ["genres", "actors", "directors"], "kind", "text"
    )
    tags = lookup_join(
        get_distinct_tags(taggings),
        get_catalog_ids(movies),
        "mid",
        "left_semi",
        taggings,
    )
    raw_terms = attributes.withColumn("text", explode(split("text", r"\|"))).union(
        tags.selectExpr("mid", "'tag'", "tag")
    )
    normalized = raw_terms.withColumn(
        "text", translate(trimmed(col("text")), ascii_uppercase, ascii_lowercase)
    )
    terms = spooled(
        normalized.where("text != ''")
        .selectExpr("mid", "xxhash64(kind, text) AS term")
        .distinct()
    )
    idf = log(get_catalog_ids(movies).count() / count("*")).alias("weight")
    return lookup_join(
        terms, terms.groupBy("term").agg(idf).where("weight > 0"), "term"
    )


def get_top_tags(taggings: DataFrame, n: int) -> DataFrame:
    """Return (mid, top_tags): each movie's top `n` non-empty tags by distinct user count, joined by `|`."""
    tag_counts = (
        taggings.where("tag != ''")
        .groupBy("mid", "tag")
        .agg(count_distinct("uid").alias("users"))
    )
    top_tags = top_per_group(tag_counts, ["mid"], [desc("users"), "tag"], n)
    return collect_ranked(top_tags, ["mid"], ["tag"]).selectExpr(
        "mid", "array_join(recs.tag, '|') AS top_tags"
    )


def get_top_similar_movies(edges: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """Return (mid, similar_mids): each movie's `n` most similar catalog movies, joined by `|`."""
    catalog_edges = lookup_join(
        edges, get_catalog_ids(movies).toDF("other"), "other", "left_semi"
    )
    top_similar = collect_ranked(
        top_per_group(catalog_edges, ["mid"], [desc("sim"), "other"], n),
        ["mid"],
        ["other"],
    )
    return top_similar.selectExpr(
        "mid", "array_join(cast(recs.other AS array<string>), '|') AS similar_mids"
    )
