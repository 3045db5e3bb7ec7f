"""Bootstrapping of lexical patterns from seed entities (Brin, 1998; Agichtein and Gravano, 2000).

A pattern is the one or two tokens before a slot, or the two after it, e.g. `reach me _`. Patterns and the instances
that fill their slots form a bipartite graph, in which confidence propagates from trusted instances to patterns and
back. The implementation uses only built-in functions and joins.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    lower,
    product,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from reelrank.operators.joins import lookup_join
from reelrank.session import spooled

# Keywords that indicate a secret or personal identifier when followed by a colon or an equals sign.
_SENSITIVE_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "apikey",
    "passport",
    "ssn",
    "iban",
)
_TOKEN_PATTERN = r"[\p{L}\p{N}]++|[:=#]"
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that determine which patterns are trusted.

    Attributes:
        min_confidence: Minimum fraction of a context's corpus-wide occurrences that contain trusted instances,
            each weighted by its confidence. Common words never reach this threshold.
        min_support: Minimum number of distinct trusted instances, so duplicate documents cannot inflate support.
        passes: Maximum number of iterations that propagate confidence from instances to patterns.
        decay: Discount factor for a discovered instance's confidence, to limit semantic drift.
        seed_patterns: Patterns that are trusted from the start.
    """

    min_confidence: float = 0.4
    min_support: int = 3
    passes: int = 3
    decay: float = 0.9
    seed_patterns: tuple[str, ...] = tuple(
        f"{keyword} {sep} _" for keyword in _SENSITIVE_KEYWORDS for sep in ":="
    )


def add_context_patterns(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and pattern, using the text `before` and `after` the mention.

    Adds `wording` (the pattern text), `pattern` (its hash) and `context` (the hash of the tokens without the slot).
    """

    def build_pattern(pattern_text: Column, *tokens: Column) -> Column:
        return struct(pattern_text.alias("wording"), xxhash64(*tokens).alias("context"))

    prev2, prev1 = (try_element_at("before", lit(index)) for index in (-2, -1))
    next1, next2 = (try_element_at("after", lit(index)) for index in (1, 2))
    patterns = array(
        build_pattern(concat(prev1, lit(" _")), prev1),
        build_pattern(concat(prev2, lit(" "), prev1, lit(" _")), prev2, prev1),
        build_pattern(concat(lit("_ "), next1, lit(" "), next2), next1, next2),
    )
    tokenized = mentions.withColumns(
        {side: _tokenize(col(side)) for side in ("before", "after")}
    )
    exploded = tokenized.select("*", inline(patterns)).where("wording IS NOT NULL")
    return exploded.drop("before", "after").withColumn("pattern", xxhash64("wording"))


def select_trusted_patterns(
    corpus: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return (pattern, wording, confidence) for each trusted pattern.

    `mentions` is the materialized output of `add_context_patterns`, with `instance` and `is_seed` columns.
    """
    edges = mentions.groupBy("pattern", "wording", "context", "instance").agg(
        count("*").alias("n"), F.max("is_seed").alias("is_seed")
    )
    edges = spooled(edges)
    is_seeded = col("wording").isin(*config.seed_patterns)
    patterns = edges.groupBy("pattern", "wording", "context").count()
    patterns = spooled(
        patterns.where(is_seeded | (col("count") >= config.min_support)).drop("count")
    )
    patterns = spooled(
        patterns.join(
            _count_contexts(corpus, patterns.select("context")), "context", "left"
        )
    )

    seeds = edges.where("is_seed").selectExpr("instance", "1D AS trust")
    instance_scores = seeds.distinct()
    trusted_count = 0
    for _ in range(max(config.passes, 1)):
        stats = (
            lookup_join(edges, instance_scores, "instance", "left")
            .groupBy("pattern")
            .agg(
                expr("sum(n * trust) AS hits"),
                expr("count(trust) AS support"),
                expr("sum(n) AS filled"),
            )
        )
        hit_rate = expr(
            f"if(support >= {config.min_support:d}, hits / (greatest(occurrences, filled) + 1), 0)"
        )
        scored = patterns.join(stats, "pattern").withColumn(
            "confidence", when(is_seeded, 1.0).otherwise(hit_rate)
        )
        trusted = scored.where(col("confidence") >= config.min_confidence)
        trusted = spooled(trusted.select("pattern", "wording", "confidence"))
        previous_count = trusted_count
        trusted_count = trusted.count()
        if trusted_count == previous_count:
            break
        noisy_or_score = config.decay * (1 - product(1 - col("confidence")))
        discovered = (
            lookup_join(edges, trusted.drop("wording"), "pattern")
            .groupBy("instance")
            .agg(noisy_or_score)
        )
        instance_scores = (
            seeds.union(discovered)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust"))
        )
    return trusted


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def _count_contexts(corpus: DataFrame, target_contexts: DataFrame) -> DataFrame:
    """Return corpus-wide (context, occurrences) for `target_contexts`. Other contexts may also be included."""
    tokens = corpus.select(_tokenize(col("text")).alias("tokens"))
    bigrams = tokens.selectExpr(
        "inline(arrays_zip(tokens, slice(tokens, 2, size(tokens)))) AS (token, following)"
    )
    contexts = bigrams.selectExpr(
        "explode(array(xxhash64(token), nvl2(following, xxhash64(token, following), NULL))) AS context"
    )
    # The bitmap filter has a bounded row count, and false positives only add unused counts.
    slot = expr(f"pmod(shiftright(context, 6), {_BITMAP_WORDS})")
    bit = "shiftleft(1L, int(context & 63))"
    bitmap = target_contexts.groupBy(slot.alias("slot")).agg(
        expr(f"bit_or({bit}) AS bits")
    )
    candidates = contexts.join(
        broadcast(bitmap),
        (slot == col("slot")) & expr(f"bits & {bit} != 0"),
        "left_semi",
    )
    return candidates.groupBy("context").agg(count("*").alias("occurrences"))
