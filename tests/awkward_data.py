"""Small test tables covering edge cases. All names, titles and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from functools import cache

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)
NEW_YEAR_SECONDS = int(NEW_YEAR.timestamp())

# Each list includes two ids that collide if truncated to 32 bits.
MOVIE_IDS = [*range(1, 58), -7, 2**32 + 1, 2**63 - 1]
USER_IDS = [*range(1, 118), -3, 2**32 + 1, -(2**63)]

_RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]
_GENRES = ["Drama", "Farce", "Space Opera", "Slice-of-Life", "Quest", " drama "]
_LAST_NAMES = ["Orr", "Pike", "Quill", "Rao", "Sun"]
_NAMES = [
    f"{first} {last}"
    for first in ("Ana", "Bo", "Céline", "Дима")
    for last in _LAST_NAMES
]


@cache
def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    movies, ratings = _movies(rng), _ratings(rng)
    events = _make_rating_events(rng)
    return {
        "movies": movies,
        "ratings": ratings,
        "movie_lines": _make_line_rows("movies", _make_movie_lines(movies)),
        "rating_lines": _make_line_rows("ratings", _make_rating_lines(ratings)),
        "rating_events": events,
        "movie_changes": _make_movie_changes(rng),
        "movie_requests": _make_movie_requests(rng, events),
    }


def _random_credits(rng: random.Random) -> tuple[str, str, str]:
    return (
        "|".join(rng.sample(_GENRES, rng.randint(1, 2))),
        rng.choice(_NAMES),
        "|".join(rng.sample(_NAMES, 2)),
    )


def _movies(rng: random.Random) -> list[tuple]:
    shared_credits = _random_credits(rng)
    rows = [
        (
            movie,
            f"Film {movie}",
            *(shared_credits if 30 <= movie < 50 else _random_credits(rng)),
        )
        for movie in MOVIE_IDS[:-4]
    ]
    rows += [
        (movie, f"Film {movie}", *_random_credits(rng)) for movie in MOVIE_IDS[-3:]
    ]
    return [
        *rows,
        *rows[:3],
        (2, None, "Quest", "A", "B"),
        (3, "A smaller title", None, "Bo Orr", None),
        (None, "No id", "Drama", "Ana Orr", "Bo Pike"),
        (100, None, None, None, None),
        (101, "", " ", "\t", "  "),
        (
            4,
            ' "Quoted", with \\ and\r\nbreaks\r\n\r ',
            "Drama||Farce|drama",
            "  Ana Orr",
            "Bo  Pike|\x0bBo Pike|",
        ),
        (5, "", "", "Ana Orr", "Ana Orr|ANA ORR"),
        (
            6,
            "1984",
            "Quest",
            "Céline Rao",
            "|".join(f"Extra {number}" for number in range(300)),
        ),
    ]


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user in USER_IDS:
        n_movies = 55 if user <= 3 else rng.choice([1, 2, 4, 8, 22])
        for movie in {1, *rng.sample(MOVIE_IDS, n_movies)}:
            rows.append(
                (
                    user,
                    movie,
                    rng.choice(_RATING_VALUES[3:]),
                    rng.randrange(1_546_300_800, NEW_YEAR_SECONDS),
                )
            )
    five_star_rows = [
        (user, movie, 5.0, NEW_YEAR_SECONDS)
        for user in range(10, 40)
        for movie in (1, 2, 10, 2**32 + 1)
    ]
    similar_user_rows = [
        (user, movie, 3.0, 1_600_000_000)
        for user in range(200, 204)
        for movie in range(user - 195, user - 170)
    ]
    path_graph_rows = [
        (300 + index, 900 + index + offset, 4.0, 0)
        for index in range(12)
        for offset in (0, 1)
    ]
    edge_case_rows = [
        (None, 1, 4.0, 1),
        (1, None, 4.0, 1),
        (None, None, None, None),
        (5, 1, None, 2_000_000_000),
        (6, 1, math.nan, 2_000_000_000),
        (7, 1, math.inf, 2_000_000_000),
        (8, 1, -math.inf, 2_000_000_000),
        (400, 2, 2.0, None),
        (400, 2, 1.0, -5),
        (401, 2, 2.0, 7),
        (401, 2, 4.5, 7),
        (402, 950, 0.0, None),
        (403, 3, -1.0, 1_700_000_000_000),
        (403, 4, 10.0, 4_102_444_799),
        (403, 5, 3.75, 4_102_444_800),
        (1, 6, -1.0, 1_800_000_000),
        (2, 7, 0.0, 1_800_000_000),
    ]
    return [
        *rows,
        *rows[::9],
        *five_star_rows,
        *similar_user_rows,
        *path_graph_rows,
        *edge_case_rows,
    ]


def _make_line_rows(file_prefix: str, lines: list[str]) -> list[tuple]:
    return [
        (index, f"{file_prefix}_{index % 3}.csv", index // 3 + 1, line)
        for index, line in enumerate(lines)
    ]


def _make_rating_lines(ratings: list[tuple]) -> list[str]:
    edge_case_lines = [
        "",
        " ",
        '"1", "2" ,"3.5",4',
        '" 1",2,3,4',
        '""1"",2,3,4',
        '",2,3,4',
        ",,,",
        "1,2,3",
        "1,2,3,5,4",
        "1;2;3;4",
        "+1,2,3,4",
        "1,2,3.,4",
        "1,2,1e3,4",
        "1,2,3,4\n",
        "1,2,3,2024-01-01",
        "١,2,3,4",
        "-0,0000000000000000000000007,-2.50,-9223372036854775808",
        "9223372036854775808,2,3,4",
        ",2,123456789012345678901234567890,4",
        "userId,movieId,rating,timestamp",
    ]
    data_lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    return [*["userId,movieId,rating,timestamp"] * 3, *data_lines, *edge_case_lines]


def _make_movie_lines(movies: list[tuple]) -> list[str]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    edge_case_lines = [
        "",
        '"70","""","",",","a""b,c"',
        '71,"never closed,a,b,c',
        '72,stray"quote,a,b,c',
        '73,"a"b,a,b,c',
        "74,a,b,c",
        "75,a,b,c,d,e",
        " 76,a,b,c,d",
        "tt77,a,b,c,d",
        "78,back\\,slash\\,c,d",
        ",,,,",
        '79,"' + 'long "", ' * 20_000 + '",a,b,c',
    ]
    return [
        *["movieId,title,genres,director,actors"] * 3,
        *(",".join(map(format_csv_field, row)) for row in movies),
        *edge_case_lines,
    ]


def _make_rating_events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in range(600):
        user = (
            1
            if event_id % 3 == 0
            else rng.choice([*USER_IDS[:12], 500, 501, 2**40, None])
        )
        movie = rng.choice([1, 1, 1, 2, 3, 4, 5, 100, 777, 2**32 + 1, None])
        rated_at = NEW_YEAR_SECONDS + 900 * rng.randrange(300) + rng.choice([0, 0, 1])
        received_at = NEW_YEAR + timedelta(
            seconds=rated_at - NEW_YEAR_SECONDS + rng.choice([0, 3600.9, 3601, 90_000])
        )
        rated_at = rng.choices(
            [rated_at, None, -rated_at, rated_at * 1000, 1_600_000_000],
            [90, 3, 2, 2, 3],
        )[0]
        event_type = rng.choices(["rate", "remove", "RATE", None], [80, 14, 3, 3])[0]
        rows.append(
            (
                event_id,
                user,
                movie,
                rng.choice([*_RATING_VALUES * 2, None, math.nan]),
                rated_at,
                event_type,
                received_at,
            )
        )
    tie_break_events = [
        (600, 401, 2, 1.0, 7, "rate", NEW_YEAR),
        (601, 402, 950, None, 0, "remove", NEW_YEAR),
        (602, 502, 778, 5.0, NEW_YEAR_SECONDS, "rate", NEW_YEAR),
    ]
    return [*rows, *tie_break_events, *rows[::7]]


def _make_movie_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(60):
        movie = rng.choice([*range(2, 14), 600, 601, 602, None])
        credits = rng.choice([_random_credits(rng), ("Brand-New", None, None)])
        change_type = rng.choices(["upsert", "delete", "Delete", None], [60, 30, 5, 5])[
            0
        ]
        changed_at = NEW_YEAR + timedelta(hours=rng.randrange(4))
        rows.append(
            (change_id, movie, f"Cut {change_id}", *credits, change_type, changed_at)
        )
    return [*rows, *rows[::5]]


def _make_movie_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    in_range_events = [
        event
        for event in events
        if event[4] and 0 <= event[4] - NEW_YEAR_SECONDS < 10**6
    ]
    rows = []
    for request_id, (_, user, movie, _, rated_at, *_) in enumerate(
        rng.sample(in_range_events, 90)
    ):
        delay_seconds = rng.choice([-0.5, -1, 0, 40, 86_399.5, 86_400, 86_400.5])
        rows.append(
            (
                request_id,
                user,
                movie,
                NEW_YEAR
                + timedelta(seconds=rated_at - NEW_YEAR_SECONDS - delay_seconds),
            )
        )
    rows += [
        (100 + movie, rng.choice([None, 1, 2, 50, 999]), movie, NEW_YEAR)
        for movie in range(1, 50)
    ]
    return [*rows, *rows[::6]]
