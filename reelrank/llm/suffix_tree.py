"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), built as one DataFrame per level.

A node is a context, and its parent is that context without its first word. A node stores its frequent next words;
all other words share the remaining probability mass in proportion to their probabilities in the parent. A level has
one row per context and stored next word.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit


def grow_level(
    parent_level: DataFrame, ngrams: DataFrame, min_gain: float
) -> DataFrame:
    """Build the next level of the tree, without pruning.

    A context `diverges` if the KL divergence of its next-word distribution from its parent's, times its count,
    exceeds `min_gain` nats per stored next word. Probabilities are smoothed towards the parent's, more strongly for
    contexts with more next words (Witten and Bell, 1991). A node scales its parent's probability by `factor` for a
    stored next word, and by `rest_factor` for any other word.

    Args:
        parent_level: The previous level, as (gram, context, n, chance).
        ngrams: The frequent n-grams that are one word longer, as (gram, context, shorter, n). `context` omits the
            last word and `shorter` omits the first. Both are also frequent.
    """
    parents = parent_level.selectExpr(
        "gram AS shorter", "context AS parent", "chance AS inherited"
    )
    next_words = ngrams.join(parents, "shorter").join(
        parent_level.selectExpr("gram AS context", "n AS total"), "context"
    )
    context_window = Window.partitionBy("context")
    with_context_stats = next_words.select(
        "*",
        count("*").over(context_window).alias("listed"),
        (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        (col("total") - F.sum("n").over(context_window)).alias("rest"),
        greatest(1 - F.sum("inherited").over(context_window), lit(1e-12)).alias(
            "inherited_rest"
        ),
        F.sum(expr("n * ln(n / (total * inherited))"))
        .over(context_window)
        .alias("listed_gain"),
    )
    gain = expr("listed_gain + rest * ln(greatest(rest, 1) / (total * inherited_rest))")
    probability = expr("(n + (listed + 1) * inherited) / (total + listed + 1)")
    return with_context_stats.select(
        *("gram", "context", "parent", "n", "total", "is_first"),
        probability.alias("chance"),
        (probability / col("inherited")).alias("factor"),
        expr("(rest / inherited_rest + listed + 1) / (total + listed + 1)").alias(
            "rest_factor"
        ),
        (gain > min_gain * col("listed")).alias("diverges"),
    )


def prune_level(level: DataFrame, child_level: DataFrame | None) -> DataFrame:
    """Keep the rows of contexts that diverge or have a child in the already pruned `child_level`."""
    if child_level is None:
        return level.where("diverges")
    required_parents = (
        child_level.where("is_first")
        .selectExpr("parent AS context", "true AS needed")
        .distinct()
    )
    return (
        level.join(required_parents, "context", "left")
        .where("diverges OR needed")
        .drop("needed")
    )


def compute_log_factors(level: DataFrame, depth: int) -> DataFrame:
    """Return (length, gram, n, weight, is_node): each n-gram occurrence's contribution to a text's log10 probability.

    A node contributes its backoff weight (`rest_factor`) regardless of the next word. For a stored next word, the
    longer n-gram contributes the difference.
    """
    ngram_weights = level.selectExpr(
        f"{depth + 1}", "gram", "n", "log10(factor / rest_factor)", "false"
    )
    backoff_weights = level.where("is_first").selectExpr(
        f"{depth}", "context", "total", "log10(rest_factor)", "true"
    )
    return ngram_weights.union(backoff_weights).toDF(
        "length", "gram", "n", "weight", "is_node"
    )
