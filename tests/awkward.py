"""Small edge-case input tables with hot keys, duplicates, ties, nulls and extreme values.

All data is synthetic, including the corrupted lines.
"""

import random
from datetime import timedelta
from pathlib import Path

from reelrank.functions.text import RATING_MARKER
from tests.support import START, START_SECONDS, make_line_rows, write_tables

HOT_USER, HOT_MOVIE = 1000, 417
USERS = [HOT_USER, -(2**63), 2**63 - 1, -5, 0, *range(1, 36)]
MOVIES = [HOT_MOVIE, -(2**63), 2**63 - 1, -9, 0, *range(100, 160)]
SCORES = [0.5, 1.0, 2.5, 3.0, 3.0, 3.5, 4.0, 5.0, 5.0, -1.0, 10.0]
TIMESTAMPS = [
    None,
    0,
    -1,
    -2_208_988_800,
    1_259_625_599,
    1_259_625_600,
    1_262_304_000,
    START_SECONDS,
    7_000_000_000,
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a|b",
    'say "hi"',
    "tab\there",
    "\u00e9",
    "e\u0301",
    "\uffff",
    "\U0001f3ac",
]
GENRE_TEXTS = [
    None,
    "",
    "Drama",
    "drama|COMEDY",
    " Musical ",
    "Sci-Fi",
    "Award Season|War",
    "Science Fiction|TV Movie",
]
REQUEST_TEMPLATES = [
    "",
    "GET /movie/{} user={} ",
    "get /movie/{} user={} ",
    "GET /movie/{} user={}",
    "GET /movie/0{} user={} ",
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "uid|mid|score|ts",
    "1|2|3",
    "1|2|NaN|4",
    "1|2.0|3|4",
    "1|2|3|",
    f"{2**63}|2|3|4",
    "1|2|1e999|4",
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all input tables. One user and one movie each get a third of the ratings, and many rows are duplicates."""
    rng = random.Random(seed)

    def pick_user() -> int:
        return HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)

    def pick_movie() -> int:
        return HOT_MOVIE if rng.random() < 1 / 3 else rng.choice(MOVIES)

    def make_payload(now: int) -> str:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_PAYLOADS)
        if rng.random() < 0.2:
            return f"{HOT_USER}|{HOT_MOVIE}|4.0|{START_SECONDS}"
        boundary_times = [
            now + offset for offset in (0, 0, -3600, -3601, -86400, -86401, 300, 301)
        ]
        ts = rng.choice(
            [*boundary_times, rng.choice([now * 1000, 2**63 - 1, -(2**63)])]
        )
        template = rng.choice(
            ["{}|{}|{}|{}", " {} |\t{}| {} |{}\r", "{}|{}|{}e0|{}|more"]
        )
        return template.format(pick_user(), pick_movie(), rng.choice(SCORES), ts)

    def make_movie_fields(options: list) -> list:
        return [
            *rng.choices(options, k=6),
            rng.choice(GENRE_TEXTS[-len(options) :]),
            *rng.choices(options, k=2),
        ]

    def make_factors(ids: list[int]) -> list[tuple]:
        def make_vector() -> list[float]:
            return [rng.randint(-64, 128) / 64 for _ in range(5)]

        shared = make_vector()
        return [
            (
                key,
                rng.choice(
                    [
                        shared,
                        shared,
                        [0.0] * 5,
                        make_vector(),
                        make_vector(),
                        make_vector(),
                        make_vector(),
                    ]
                ),
            )
            for key in ids
        ]

    def make_neighbors(mid: int) -> list[dict]:
        candidates = [other for other in [*MOVIES, 999] if other != mid]
        neighbor_ids = (
            candidates
            if mid == HOT_MOVIE
            else {HOT_MOVIE, *rng.sample(candidates, rng.choice([0, 2, 9, 40]))}
        )
        return [
            {"mid": other, "r": rng.choice([0.25, 0.6, 0.625, 0.75, 0.75, 0.875, 1.0])}
            for other in neighbor_ids
        ]

    log, feed = [], []
    for step in range(-150, 150):
        offset = step // 3 * 300
        arrived_at = START + timedelta(seconds=offset)
        payload = make_payload(START_SECONDS + offset)
        template = rng.choice(
            [
                "INFO {m}{p}",
                "INFO {m}{p}",
                "{m} {p} {m}again",
                "INFO started",
                "INFO {m}",
            ]
        )
        request = rng.choice(REQUEST_TEMPLATES).format(
            rng.choice([pick_movie(), pick_movie(), 999, 2**63]), pick_user()
        )
        log.append(
            (
                arrived_at,
                rng.choice(
                    [
                        None,
                        *[request + template.format(m=RATING_MARKER, p=payload)] * 20,
                    ]
                ),
            )
        )
        lag = timedelta(seconds=rng.choice([-0.000001, 0, 0.0019, 600, 600.000001]))
        feed.append((arrived_at + lag, rng.choice([None, *[payload] * 20])))

    def make_topic_rows(arrivals: list[tuple]) -> list[tuple]:
        return [
            (7 * seq, *arrival)
            for seq, arrival in enumerate(
                sorted(arrivals, key=lambda arrival: arrival[0])
            )
        ]

    edge_case_scores = [*SCORES, None, float("nan"), float("inf"), float("-inf")]
    cache_entries = [f"{mid}:{score}" for mid in MOVIES for score in (2.0, " 4.5 ")] + [
        "",
        "100",
        "100:NaN",
    ] * 9
    return write_tables(
        folder,
        movies=[(pick_movie(), *make_movie_fields(TEXTS)) for _ in range(150)],
        ratings=[
            (
                pick_user(),
                pick_movie(),
                rng.choice(edge_case_scores),
                rng.choice(TIMESTAMPS),
            )
            for _ in range(400)
        ]
        + [(3, 103, 4.0, 5)] * 200,
        movie_tags=[
            (pick_user(), pick_movie(), rng.choice(TEXTS), rng.choice(TIMESTAMPS))
            for _ in range(200)
        ],
        movie_lines=make_line_rows(
            *(
                "^".join(
                    [str(pick_movie()), *(t or "" for t in make_movie_fields(TEXTS))]
                )
                for _ in range(60)
            ),
            "1^short",
        ),
        rating_lines=make_line_rows(
            *(
                make_payload(rng.choice(TIMESTAMPS[1:])).replace("|", ",")
                for _ in range(200)
            )
        ),
        tag_lines=make_line_rows(
            *(
                f"{pick_user()},{pick_movie()},{rng.choice([*TEXTS[1:], 'new', 'a,b'])},1"
                for _ in range(100)
            )
        ),
        user_factors=make_factors([*USERS[:-4], 777]),
        movie_factors=make_factors([*MOVIES[:-4], 888]),
        movie_neighbors=[(mid, make_neighbors(mid)) for mid in MOVIES[:-6]]
        + [(5000, [])],
        recent_lists=[
            (f"uid:{uid}", rng.choices(cache_entries, k=rng.choice([1, 5, 60])))
            for uid in [*USERS[:25], "007"]
        ],
        app_log=make_topic_rows(log),
        rating_feed=make_topic_rows(feed),
    )
