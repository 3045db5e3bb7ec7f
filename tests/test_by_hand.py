"""Job tests on small inputs with hand-computed results, covering ties, nulls and threshold boundaries."""

from math import log, log2, sqrt

import pytest
from reelrank.streaming import pages
from reelrank.streaming.runner import StreamSettings
from tests.support import make_movie_row, records, rows, write_tables

JANUARY, FEBRUARY = 2_678_399, 2_678_400
ONE_BATCH = {"stream": StreamSettings(replay_batches=1)}


def listed(**similarities: float) -> list[dict]:
    return [
        {"mid": int(name[1:]), "r": similarity}
        for name, similarity in similarities.items()
    ]


TABLES = {
    "movies": [
        make_movie_row(1, "Drama|War", "b"),
        make_movie_row(1, "drama", "B"),
        make_movie_row(2),
        make_movie_row(3, None),
        make_movie_row(4, "Musical"),
    ],
    "ratings": [
        *[(1, 1, 4.0, JANUARY), (1, 1, 2.0, FEBRUARY), (1, 9, 5.0, None)],
        *[
            (2, 2, 3.0, FEBRUARY),
            (2, 1, 3.0, FEBRUARY),
            (2, 3, None, 0),
            (3, 4, float("nan"), 0),
        ],
    ],
    "movie_tags": [
        *[
            (1, 1, "x", 0),
            (1, 1, "x", 0),
            (1, 1, "y", 0),
            (2, 1, "y", 0),
            (1, 1, "", 0),
        ],
        *[(1, 2, None, 0), (1, 9, "Z", 0)],
    ],
    "user_factors": [(1, [1.0, 1.0]), (2, [1.0, 0.0])],
    "movie_factors": [
        (1, [4.0, 3.0]),
        (2, [3.0, 4.0]),
        (3, [0.0, 2.0]),
        (9, [-5.0, 0.0]),
    ],
    "movie_neighbors": [
        (1, listed(m3=0.6, m9=0.9, m4=0.7, m2=0.7)),
        (2, listed(m1=0.7)),
        (4, listed(m1=0.75)),
    ],
    "rating_feed": records(
        "1|2|3.5|3000000",
        "2|4|3|5",
        "2|1|4|3000000",
        "broken",
        "7|3|5|9",
        seconds_apart=3600,
    ),
}
TAGGED_MOVIES = [(*row, "|x|y" if row[0] == 1 else None) for row in TABLES["movies"]]
# IDF weights: two of the four movies are dramas, and only the first has the genre War and the tags x and y.
DRAMA, UNIQUE = log(4 / 2), log(4 / 1)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)


def test_page_requests_are_enriched_from_all_three_tables(spark, tmp_path):
    log_records = records(
        "GET /movie/01 user=1 GET /movie/2 user=2 ",
        "GET /movie/5 user=8 ",
        "GET /movie/3 user=2 ",
        *[
            "GET /movie/1 user=1",
            "get /movie/1 user=1 ",
            f"GET /movie/{2**63} user=1 GET /movie/1 user=1 ",
            None,
        ],
    )
    responses_df = pages.serve_page_requests(
        spark, write_tables(tmp_path, **TABLES, app_log=log_records), **ONE_BATCH
    )
    assert rows(responses_df) == [
        (0, 1, 1, "B", 3, 5, 3, 6, 2.0),
        (1, 8, 5, None, 0, 0, 0, 0, None),
        (2, 2, 3, "Untitled", 1, 0, 3, 1, None),
    ]
