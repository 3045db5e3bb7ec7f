"""Graph algorithms over the movie similarity lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull

from reelrank.operators.connectivity import find_component_roots
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_per_group
from reelrank.operators.similarity import SIMILARITY_THRESHOLD, explode_similarity_lists
from reelrank.session import spooled

_STRENGTH_DECIMALS = 9


def find_connected_components(
    similarity_lists: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return (mid, component, size) for each movie. A connected component's id is its smallest `mid`."""
    roots = find_component_roots(
        explode_similarity_lists(similarity_lists, threshold).selectExpr(
            "mid AS a", "other AS b"
        )
    )
    movies = similarity_lists.selectExpr(
        "explode(array_append(recs.mid, mid)) AS node"
    ).distinct()
    members = movies.join(roots, "node", "left").selectExpr(
        "node", "nvl(root, node) AS root"
    )
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(members, components, "root", counted=roots).selectExpr(
        "node AS mid", "component", "size"
    )


def find_strongest_paths(
    similarity_lists: DataFrame,
    n: int = 20,
    max_hops: int = 3,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return (mid, rank, other, strength): each movie's top `n` targets by the product of similarities along a path.

    Paths are never enumerated. Similarities are at most 1, so a movie's top targets are among its top neighbors
    and their top targets. Each iteration joins only short lists, however many lists contain a popular movie.
    """
    # A target that trails by this margin still ranks lower after any further hops and the final rounding.
    tolerance = (
        2 * 10.0**-_STRENGTH_DECIMALS / threshold ** (max_hops - 1)
        if threshold > 0
        else 1.0
    )
    # Keep one extra target per hop: prepending an edge may exclude one, the path's new source movie.
    beam_width = n + max_hops
    edges = spooled(
        _top_n_with_tolerance(
            explode_similarity_lists(similarity_lists, threshold).withColumnRenamed(
                "sim", "strength"
            ),
            beam_width,
            tolerance,
        )
    )
    reachable = edges
    for _ in range(max_hops - 1):
        # Among targets with exactly the same strength, only the smallest ids can reach the top `n`.
        candidates = _top_n_with_tolerance(reachable, beam_width, tolerance)
        path_suffixes = top_per_group(
            candidates, ["mid", "strength"], ["other"], beam_width
        ).selectExpr("mid AS via", "other", "strength AS onward")
        extended_paths = lookup_join(
            edges.withColumnRenamed("other", "via"), path_suffixes, "via"
        ).where("other != mid")
        paths = edges.unionByName(
            extended_paths.selectExpr("mid", "other", "strength * onward AS strength")
        )
        reachable = paths.groupBy("mid", "other").agg(
            F.max("strength").alias("strength")
        )
    rounded = reachable.withColumn("strength", F.round("strength", _STRENGTH_DECIMALS))
    return top_per_group(rounded, ["mid"], [desc("strength"), "other"], n).select(
        "mid", "rank", "other", "strength"
    )


def _top_n_with_tolerance(targets: DataFrame, n: int, tolerance: float) -> DataFrame:
    """Keep each movie's `n` strongest targets, plus any within `tolerance` of the nth."""
    window_spec = "PARTITION BY mid ORDER BY strength DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    with_cutoff = targets.selectExpr(
        "*", f"nth_value(strength, {n:d}) OVER ({window_spec}) AS cut"
    )
    return with_cutoff.where(
        isnull("cut") | (col("strength") >= col("cut") - tolerance)
    ).drop("cut")
