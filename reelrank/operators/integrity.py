"""Data quality checks that count orphaned rows, duplicate keys and invalid values in the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull, lit

from reelrank.functions.scores import MAX_SCORE, MIN_SCORE, finite_or_null
from reelrank.operators.catalog import get_catalog_ids


def audit_tables(
    movies: DataFrame, ratings: DataFrame, movie_tags: DataFrame
) -> DataFrame:
    """Return (source, finding, n, total): the number of rows in each table that fail each check."""
    score = finite_or_null("score")
    movie_checks = {"no_genres": expr("nvl(genres, '') = ''")}
    tag_checks = {"no_tag": expr("nvl(tag, '') = ''")}
    rating_checks = {
        "unusable_score": score.isNull(),
        "off_scale": ~score.between(MIN_SCORE, MAX_SCORE),
        "no_time": isnull("ts"),
    }
    catalog_ids = get_catalog_ids(movies)
    rated_ids = ratings.select("mid").distinct()
    return (
        _audit_table("movies", movies, ["mid"], movie_checks, "unrated", rated_ids)
        .union(
            _audit_table(
                "ratings",
                ratings,
                ["mid", "uid"],
                rating_checks,
                "unknown_movie",
                catalog_ids,
            )
        )
        .union(
            _audit_table(
                "movie_tags",
                movie_tags,
                ["mid", "uid", "tag"],
                tag_checks,
                "unknown_movie",
                catalog_ids,
            )
        )
    )


def _audit_table(
    source: str,
    df: DataFrame,
    keys: list[str],
    checks: dict[str, Column],
    orphan_label: str,
    reference_ids: DataFrame,
) -> DataFrame:
    """Audit a table in a single scan, aggregating by key, then by movie, then globally.

    Rows whose movie is missing from `reference_ids` are reported under `orphan_label`.
    """
    failure_counts = [
        count_if(condition).alias(name) for name, condition in checks.items()
    ]
    per_key = df.groupBy(*keys).agg(count("*").alias("total"), *failure_counts)
    sums = [F.sum(name).alias(name) for name in ("total", *checks)]
    per_movie = per_key.groupBy("mid").agg(
        expr("sum(total - 1) AS repeated_key"), *sums
    )
    joined = per_movie.join(reference_ids.withColumn("found", lit(True)), "mid", "left")
    findings = ["repeated_key", orphan_label, *checks]
    overall = joined.withColumn(orphan_label, expr("if(found, 0, total)")).selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in ("total", *findings))
    )
    report = overall.unpivot("total", findings, "finding", "n")
    return report.select(lit(source).alias("source"), "finding", "n", "total")
