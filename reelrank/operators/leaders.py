"""Per-genre leaderboards that stay exact under incremental score updates.

A leaderboard has rows (genre, rank, mid, r, complete). No unlisted movie ranks above its genre's last entry.
If `complete` is true, every movie in the genre is listed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, isnull, lit

from reelrank.operators.ranking import top_movies_per_group

_RANK_KEY = "struct(r, ~mid AS tiebreak)"


def build_leaderboard(scored: DataFrame, depth: int) -> DataFrame:
    """Return up to `depth` top movies per genre from the full set of (genre, mid, r) rows."""
    return _cut(scored.withColumn("complete", lit(True)), depth)


def update_leaderboard(
    leaderboard: DataFrame, updates: DataFrame, depth: int
) -> DataFrame:
    """Upsert new scores and re-rank. In incomplete genres, drop movies that fall below the previous last entry."""
    cutoffs = (
        leaderboard.where("NOT complete")
        .groupBy("genre")
        .agg(expr(f"min({_RANK_KEY}) AS floor"))
    )
    merged = (
        leaderboard.join(updates, ["genre", "mid"], "left_anti")
        .select(updates.columns)
        .union(updates)
    )
    candidates = merged.join(cutoffs, "genre", "left").withColumn(
        "complete", isnull("floor")
    )
    return _cut(
        candidates.where(f"complete OR {_RANK_KEY} >= floor").drop("floor"), depth
    )


def covers_top_n(before: DataFrame, after: DataFrame, n: int) -> bool:
    """Return whether the leaderboard still contains every genre's top `n` after `update_leaderboard`."""
    return (
        before.where("NOT complete")
        .join(after.where(col("rank") == n), "genre", "left_anti")
        .isEmpty()
    )


def _cut(scored: DataFrame, depth: int) -> DataFrame:
    below_capacity = count("*").over(Window.partitionBy("genre")) < depth
    return top_movies_per_group(scored, ["genre"], depth).withColumn(
        "complete", col("complete") & below_capacity
    )
