"""Generate small source tables with a high rate of edge cases. All names and feed lines are synthetic."""

import json
import random
from datetime import timedelta
from itertools import cycle

from tests.support import at

EDGE_CASE_STRINGS = [
    None,
    "",
    "0",
    "N/A",
    "007",
    " pad ",
    "pad",
    'say "hi", ok',
    "back\\slash",
    "two\nlines",
    "🎸" * 255,
]
EMAILS = [
    *EDGE_CASE_STRINGS,
    "Ann@example.com",
    "ann@example.com",
    "ann@example.com ",
    *(f"u{n}@example.com" for n in range(9)),
]
TITLES = [
    *EDGE_CASE_STRINGS,
    "Sol",
    "sol",
    "ツキ",
    "￮",
    "t" * 3000,
    *(f"title {n}" for n in range(12)),
]
ARTISTS = [
    *EDGE_CASE_STRINGS,
    "Rosalía Norte",
    "ROSALIA NORTE",
    "Rosalía Norte",
    "Rosalia Nort",
    "Rosalia Fort",
    "Bo",
    "Do",
]
GENRES = [None, "", "0", "null", "pop", "Pop", "rock, pop", " Rock ,, rock", "dúb"]
NUMBERS = [
    None,
    "",
    "n/a",
    "1.2.3",
    ".",
    "5",
    "12",
    "12",
    "37.5",
    "90%",
    "-40",
    "1,234",
    "3:45",
    " 7 ",
    "0.25 min",
]
COUNTRIES = [None, "", "XA", "xa", "XB"]
DATES = [
    None,
    "",
    "2023-01-31",
    "01/02/2023",
    "2022-12-01",
    "0000-00-00",
    "30/02/2023",
    "2023-3-1",
    "2023-04-01 ",
]

# Play intervals and arrival delays that cover the boundary cases of the session gap and lateness thresholds.
_MICROSECOND = timedelta(microseconds=1)
_HALF_HOUR = timedelta(minutes=30)
_DAY = timedelta(days=1)
PLAY_INTERVALS = [
    timedelta(0),
    *[timedelta(minutes=4)] * 5,
    _HALF_HOUR,
    _HALF_HOUR + _MICROSECOND,
    5 * _HALF_HOUR,
    4 * _DAY,
]
DELAYS = [
    None,
    *[timedelta(minutes=5)] * 6,
    _DAY,
    -_DAY,
    _DAY + _MICROSECOND,
    -_DAY - _MICROSECOND,
    40 * _DAY,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all source tables, with nulls, duplicates, conflicting keys and skew on one listener and title."""
    rng = random.Random(seed)

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
        return rows + rows[: count // 5]

    def generate_prior_summary(keys: list[tuple], *measures: list) -> list[tuple]:
        return [
            (*key, *map(rng.choice, (*measures, [None, at("2023-11-05T10:00")])))
            for key in keys
        ]

    def sample_keys(names: list) -> list[tuple]:
        return [(name,) for name in [*rng.sample(names[1:], len(names) // 2), "gone"]]

    counts = [None, 0, 1, 2]
    means = [None, 0.0, 12.0, 37.5]
    return {
        "user_replays": _generate_plays(rng),
        "songs": generate_rows(
            45, TITLES[:-2], ARTISTS, [None, "", "One", "Two"], NUMBERS
        ),
        "artists": generate_rows(20, ARTISTS[:-1], GENRES, NUMBERS),
        "playlists": generate_rows(
            25,
            [*EMAILS, "owner@example.com"],
            [None, "", "Gym", "Work"],
            NUMBERS,
            NUMBERS,
        ),
        "users": _assign_signup_dates(
            generate_rows(
                20,
                [*EMAILS[:-2], "idle@example.com"],
                EDGE_CASE_STRINGS,
                COUNTRIES,
                [None],
            )
        ),
        "albums": generate_rows(
            25, [None, "", "One", " two"], ARTISTS, ["2020-01-01"], NUMBERS
        ),
        "feed_lines": _generate_feed_lines(rng),
        "prior_artist_summary": generate_prior_summary(
            sample_keys(ARTISTS), means, counts, counts
        ),
        "prior_listening_summary": generate_prior_summary(
            sample_keys(EMAILS), counts, counts, means
        ),
        "prior_playlist_summary": generate_prior_summary(
            [*sample_keys(EMAILS), ("x" * 256,)], counts, means, counts
        ),
        "prior_genre_summary": generate_prior_summary(
            sample_keys(GENRES), counts, counts, means, means
        ),
        "prior_user_genre_summary": generate_prior_summary(
            [
                user + genre
                for user in sample_keys(EMAILS)
                for genre in sample_keys(GENRES)
            ],
            counts,
            means,
        ),
    }


def _assign_signup_dates(users: list[tuple]) -> list[tuple]:
    return [(*user[:3], signup_date) for user, signup_date in zip(users, cycle(DATES))]


def _generate_plays(rng: random.Random) -> list[tuple]:
    plays = []
    for email in [*EMAILS, *[EMAILS[-1]] * 10]:
        start_time = at("2024-01-28T22:30")
        for _ in range(rng.randrange(1, 40)):
            start_time += rng.choice(PLAY_INTERVALS)
            title = "Sol" if rng.random() < 1 / 3 else rng.choice(TITLES)
            play = (
                email,
                title,
                rng.choice(NUMBERS),
                start_time if rng.random() > 0.05 else None,
            )
            for delay in rng.choices(DELAYS, k=rng.choice([1, 1, 1, 2])):
                plays.append((*play, delay and start_time + delay))
    rng.shuffle(plays)
    return plays


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    malformed_lines = [
        "",
        "   ",
        "\t",
        "error 502",
        '{"artist_name": "cut',
        "[{}]",
        "{} {}",
        'a,"b,c,d',
        "a,b,c",
        "a,b,c,d,e",
    ]
    lines_by_feed = {
        "users": [
            json.dumps({"user_email": email, "country": 7, "extra": [1]})
            for email in EMAILS
        ],
        "artists": [
            json.dumps(
                {"popularity": 57, "genres": "g" * 256, "artist_name": "Long Genre"}
            ),
            json.dumps(
                {"artist_name": "Loud", "genres": "noise", "popularity": "9" * 50}
            ),
        ],
        "playlists": [
            json.dumps({"user_email": "u1@example.com", "total_time": "2147483648"}),
            "{}",
        ],
        "songs": [
            "song_title,artist_name,album_name,popularity",
            'Sol,Long Genre,"One, ""Live""",',
            "title 1,Loud, x\\,3",
            f"title 2,{'n' * 256},,{'9' * 400}",
        ],
        "albums": [
            "album_name,artist_name,release_date,songs_number",
            ',"",,',
            "One,Bo,2020-01-01,9",
        ],
        "lyrics": ["{}"],
    }
    file_names = ["a.txt", "b c+d%41=é.txt", ""]
    rows = [
        (feed, rng.choice(file_names), line)
        for feed, lines in lines_by_feed.items()
        for line in [*lines, lines[-1], *malformed_lines]
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]
