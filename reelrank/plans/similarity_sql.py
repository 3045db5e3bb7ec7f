"""DuckDB reference queries for the exact similarity jobs."""

from string import ascii_lowercase, ascii_uppercase

from reelrank.plans.common_sql import (
    CATALOG,
    COSINE_SIMILARITIES,
    SERIALIZED_RECS,
    NEIGHBOR_EDGES,
    SIMILAR_PAIRS,
    VALID_RATINGS,
    rank,
    trim_sql,
)

_SIMILARITY_EDGES = f"(SELECT * FROM {NEIGHBOR_EDGES} WHERE sim > 0.6)"

SIMILAR_MOVIES = f"SELECT * FROM {SIMILAR_PAIRS}"

EXPLODED_NEIGHBORS = f"SELECT * FROM {NEIGHBOR_EDGES}"

NEIGHBOR_LISTS = f"""
SELECT movie AS mid, n_neighbors, recs FROM (
    SELECT movie, count(*) AS n_neighbors, {SERIALIZED_RECS} AS recs
    FROM (SELECT mid AS movie, other AS mid, round(sim, 6) AS r FROM {SIMILAR_PAIRS}) GROUP BY movie
)
"""

NEAREST_MOVIES = f"""
SELECT mid, {rank("mid", "round(sim, 6) DESC, other")}, other, round(sim, 6) AS r
FROM {COSINE_SIMILARITIES} WHERE mid IN {CATALOG} AND other IN {CATALOG} QUALIFY rank <= 20
"""

NEIGHBOR_DRIFT = f"""
SELECT mid, count(listed.sim) AS n_old, count(computed.sim) AS n_new, count(listed.sim + computed.sim) AS n_shared,
    n_shared / (n_old + n_new - n_shared) AS jaccard
FROM {_SIMILARITY_EDGES} listed FULL JOIN {SIMILAR_PAIRS} computed USING (mid, other) GROUP BY mid
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE links AS (SELECT mid, other FROM {_SIMILARITY_EDGES} UNION SELECT other, mid FROM {_SIMILARITY_EDGES}),
reach(mid, target) AS (
    SELECT mid, mid FROM (SELECT mid FROM movie_neighbors UNION SELECT other FROM {NEIGHBOR_EDGES})
    UNION SELECT reach.mid, links.other FROM reach JOIN links ON links.mid = reach.target
)
SELECT *, count(*) OVER (PARTITION BY component) AS size
FROM (SELECT mid, min(target) AS component FROM reach GROUP BY mid)
"""

STRONGEST_PATHS = f"""
WITH steps AS {_SIMILARITY_EDGES},
two AS (SELECT a.mid, b.other, max(a.sim * b.sim) AS sim FROM steps a JOIN steps b ON a.other = b.mid GROUP BY ALL),
three AS (SELECT a.mid, b.other, max(a.sim * b.sim) AS sim FROM two a JOIN steps b ON a.other = b.mid GROUP BY ALL),
best AS (
    SELECT mid, other, round(max(sim), 9) AS strength
    FROM (FROM steps UNION ALL FROM two UNION ALL FROM three) WHERE mid != other GROUP BY ALL
)
SELECT mid, {rank("mid", "strength DESC, other")}, other, strength FROM best QUALIFY rank <= 20
"""

_NORMALIZED_TERM = (
    f"translate({trim_sql('text')}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_RAW_TERMS = " UNION ALL ".join(
    f"SELECT mid, '{column}' AS kind, unnest(string_split({column}, '|')) AS text FROM movies"
    for column in ("genres", "actors", "directors")
)

NEAREST_BY_CONTENT = f"""
WITH terms AS (
    SELECT DISTINCT mid, kind, {_NORMALIZED_TERM} AS term
    FROM ({_RAW_TERMS} UNION ALL SELECT mid, 'tag', tag FROM movie_tags SEMI JOIN movies USING (mid)) WHERE term != ''
),
weights AS (SELECT *, ln((SELECT count(*) FROM {CATALOG}) / count(*) OVER (PARTITION BY kind, term)) AS w FROM terms),
vectors AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY mid)) AS norm FROM weights WHERE w > 0)
SELECT mid, {rank("mid", "r DESC, other")}, other, r
FROM (
    SELECT a.mid, b.mid AS other, round(sum(a.w * b.w) / any_value(a.norm * b.norm), 9) AS r
    FROM vectors a JOIN vectors b USING (kind, term) WHERE a.mid != b.mid GROUP BY ALL
)
WHERE r > 0 QUALIFY rank <= 20
"""

NEAREST_BY_COOCCURRENCE = f"""
WITH likes AS (
    SELECT *, count(*) OVER (PARTITION BY mid) AS fans FROM (SELECT DISTINCT uid, mid FROM {VALID_RATINGS} WHERE score > 3)
)
SELECT mid, {rank("mid", "r DESC, other")}, other, n_both, r
FROM (
    SELECT a.mid, b.mid AS other, count(*) AS n_both, round(count(*) / sqrt(any_value(a.fans * b.fans)), 9) AS r
    FROM likes a JOIN likes b USING (uid) WHERE a.mid != b.mid GROUP BY ALL
)
WHERE n_both >= 2 QUALIFY rank <= 20
"""
