"""Building blocks of the DuckDB statements that the tests compare the jobs with.

They are written for clarity, by brute force, and share no logic with the jobs.
"""

from reelrank.functions.genres import GENRES
from reelrank.functions.text import RATING_MARKER
from reelrank.layouts import MOVIE_TEXT_COLUMNS

TEXT_COLUMNS = ", ".join(MOVIE_TEXT_COLUMNS)


def trim_sql(text: str) -> str:
    """A text without leading and trailing characters up to U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_records_sql(source: str, delimiter: str, fields: tuple[str, ...]) -> str:
    """The rows of `source` with the typed fields of their `value`, and a `reason` if it is malformed."""
    columns, reasons = [], []
    for place, name in enumerate(fields, 1):
        text = trim_sql(f"string_split(value, '{delimiter}')[{place}]")
        if name in ("uid", "mid", "ts"):
            text = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"
        elif name == "score":
            valid = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
            text = f"CASE WHEN {valid} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"
        columns.append(f"{text} AS {name}")
        reasons.append(f"WHEN {name} IS NULL THEN 'bad_{name}'")
    too_few = f"WHEN value IS NULL OR len(string_split(value, '{delimiter}')) < {len(fields)} THEN 'too_few_fields'"
    return f"""(
        SELECT *, CASE {too_few} {" ".join(reasons)} END AS reason
        FROM (SELECT *, {", ".join(columns)} FROM {source})
    )"""


def filter_valid_sql(records: str) -> str:
    """The `parsed` records without a flaw."""
    return f"(SELECT * EXCLUDE (value, reason) FROM {records} WHERE reason IS NULL)"


def utc_month_sql(seconds: str) -> str:
    """The UTC yyyyMM of epoch seconds."""
    return f"CAST(strftime(make_timestamp({seconds} * 1000000), '%Y%m') AS BIGINT)"


def rank(keys: str, order: str) -> str:
    """A row's number within its group, as the column `rank`."""
    return f"CAST(row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS INTEGER) AS rank"


RATING_FIELDS = ("uid", "mid", "score", "ts")
PARSED_MOVIES = parse_records_sql("movie_lines", "^", ("mid", *MOVIE_TEXT_COLUMNS))
PARSED_RATINGS = parse_records_sql("rating_lines", ",", RATING_FIELDS)
PARSED_TAGS = parse_records_sql("tag_lines", ",", ("uid", "mid", "tag", "ts"))
DELIVERED_MOVIES = filter_valid_sql(PARSED_MOVIES)
DELIVERED_RATINGS = filter_valid_sql(PARSED_RATINGS)
DELIVERED_TAGS = filter_valid_sql(PARSED_TAGS)

_TEXT_AFTER_MARKER = f"string_split(value, '{RATING_MARKER}')[2]"
PAYLOADS = (
    f"(SELECT seq, arrived_at, {trim_sql(_TEXT_AFTER_MARKER)} AS value FROM app_log)"
)
PARSED_PAYLOADS = parse_records_sql(PAYLOADS, "|", RATING_FIELDS)
LOGGED_EVENTS = filter_valid_sql(PARSED_PAYLOADS)
EVENTS = filter_valid_sql(parse_records_sql("rating_feed", "|", RATING_FIELDS))

_CACHE_LINES = "(SELECT list_key, generate_subscripts(entries, 1) AS place, unnest(entries) AS value FROM recent_lists)"
CACHE_ENTRIES = filter_valid_sql(parse_records_sql(_CACHE_LINES, ":", ("mid", "score")))

ARRIVAL_SECONDS = "CAST(floor(epoch(arrived_at)) AS BIGINT)"
YEARMONTH = (
    f"CASE WHEN ts BETWEEN 0 AND 253402300799 THEN {utc_month_sql('ts')} ELSE 0 END"
)
FINITE_MEAN = "avg(score) FILTER (isfinite(score))"
SERIALIZED_RECS = "coalesce(string_agg(mid || ':' || printf('%.6f', r + 0), '|' ORDER BY r DESC, mid), '')"

VALID_RATINGS = "(SELECT * FROM ratings WHERE isfinite(score))"
CATALOG = "(SELECT DISTINCT mid FROM movies)"
DEDUPLICATED_MOVIES = f"(SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY mid ORDER BY {TEXT_COLUMNS}) = 1)"
MOVIE_GENRES = f"""(
    SELECT DISTINCT mid, genre
    FROM movies JOIN (SELECT unnest({list(GENRES)}) AS genre) ON contains(lower(genres), lower(genre))
)"""

NEIGHBOR_EDGES = "(SELECT mid, e.mid AS other, e.r AS sim FROM (SELECT mid, unnest(recs) AS e FROM movie_neighbors))"
_NONZERO_MOVIE_VECTORS = "(SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM movie_factors WHERE norm > 0)"
COSINE_SIMILARITIES = f"""(
    SELECT a.mid, b.mid AS other, list_dot_product(a.features, b.features) / (a.norm * b.norm) AS sim
    FROM {_NONZERO_MOVIE_VECTORS} a JOIN {_NONZERO_MOVIE_VECTORS} b ON a.mid != b.mid
)"""
SIMILAR_PAIRS = f"(SELECT * FROM {COSINE_SIMILARITIES} WHERE sim > 0.6)"
POSITIVE_PREDICTIONS = f"""(
    SELECT uid, mid, list_dot_product(u.features, m.features) AS r
    FROM user_factors u JOIN (SELECT * FROM movie_factors JOIN {CATALOG} USING (mid)) m
        ON list_dot_product(u.features, m.features) > 0
)"""
PREDICTION_ERRORS = f"""(
    SELECT uid, mid, ts, score - list_dot_product(u.features, m.features) AS error
    FROM {VALID_RATINGS} JOIN user_factors u USING (uid) JOIN movie_factors m USING (mid)
)"""
