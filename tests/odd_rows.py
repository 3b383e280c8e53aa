"""Small test tables with many edge cases. All data is synthetic, including the malformed text."""

from __future__ import annotations

import json
from datetime import date, datetime
from random import Random

from reeltide.schemas import GENRE_ENDPOINT, MOVIE_ENDPOINT
from tests.builders import timestamp_at, make_fact

SKEWED_MOVIE_ID = 7
MOVIE_IDS = [-(2**63), -5, 0, *range(1, 33), 2**63 - 1]
GENRE_NAMES = [
    "Heist",
    "Heist",
    "heist",
    "Époque",
    "TV Special",
    "Tearjerker",
    "",
    "ｚ",
    "😀",
    "a'b",
    "50%s",
]
GENRE_IDS = [-1, *range(1, 14), 2**40]
TEXTS = [
    "Alpha",
    "Alpha",
    " padded ",
    "",
    "1917",
    "null",
    'a "<b>" & \\',
    "二\nつ 😀",
    "%s {0}",
    "word " * 230,
]
OVERVIEWS = [
    None,
    "",
    "Plot",
    "x" * 160,
    "😀" * 161,
    "ab " * 80,
    " " + "y" * 200,
    "line\n" * 50,
]
RELEASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1999, 12, 31),
    date(2000, 1, 1),
    date(2026, 3, 9),
]
POPULARITIES = [
    None,
    -3.25,
    0,
    0.000001,
    12.25,
    12.25,
    12.35,
    30.005,
    30.01,
    99.995,
    250,
    4000.123456,
]
VOTE_COUNTS = [None, 0, 0, 0, 1, 5, 5, 120, -(2**31), 2**31 - 1]

VALID_FIELD_VALUES = {
    "title": TEXTS,
    "original_title": TEXTS[:2],
    "original_language": ["en", "en", "EN", ""],
    "release_date": ["", "1999-12-31", "2024-02-29", "0001-01-01"],
    "overview": OVERVIEWS[:3],
    "poster_path": ["/p.jpg", "/p.jpg", "", None],
    "popularity": [*POPULARITIES, "41", "-7.25", 1e-7, 5e-7, 6.300000000000001, 1e11],
    "vote_average": [0, 7, 6.9999995, "7.25", 10.0],
    "vote_count": [*VOTE_COUNTS, "41", 7.0],
}
INVALID_FIELD_VALUES = [
    None,
    True,
    3,
    7.6,
    3e9,
    1e12,
    "n/a",
    " 4",
    "1e2",
    "2026-02-30",
    "2026-3-1",
    "[1]",
    [],
    [1, None],
    ["1"],
    {},
]
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"title": "Listed"}]',
    '{"title": "Cut',
    '{"title": "Twice"} x',
    "<html>",
]

# Day 8 is the start of daylight saving in North America, when clocks skip from 02:00 to 03:00.
PULL_TIMES = [
    *(timestamp_at(day, 0) for day in (1, 2)),
    timestamp_at(2, 24, -1),
    timestamp_at(4, 12, -1),
    timestamp_at(6, 0),
    *(timestamp_at(8, hours) for hours in (1.5, 2.5, 3)),
    *(timestamp_at(day) for day in (9, 10, 16, 23)),
    timestamp_at(23, 6, 1),
    timestamp_at(30),
]
FACT_DAYS = [-70, -60, -42, -41, -13, *range(-6, 3), *range(4, 17)]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, guaranteeing only key and NOT NULL constraints."""
    rng = Random(seed)
    stored_movie_ids = rng.sample(MOVIE_IDS, 24)
    return {
        "api_responses": _make_responses(rng),
        "movie_raw": _make_raw_movie_rows(rng),
        "genre_raw": [
            (3 * n - 4, _genres_body(rng), rng.choice(PULL_TIMES[2:]))
            for n in range(14)
        ],
        "genre": list(zip(GENRE_IDS, GENRE_NAMES)),
        "movie": [
            (
                movie_id,
                *map(
                    rng.choice,
                    (TEXTS, [None, "Alpha"], [None, "", "en", "EN"], RELEASE_DATES),
                ),
            )
            + (rng.choice(OVERVIEWS), rng.choice([None, "", " /p.jpg"]))
            for movie_id in stored_movie_ids
        ],
        "movie_genre": [
            (movie_id, genre_id)
            for movie_id in MOVIE_IDS
            for genre_id in rng.sample(GENRE_IDS, rng.choice([0, 1, 1, 2, 2, 3, 4, 12]))
        ],
        "movie_daily_stat": [
            make_fact(
                movie_id,
                day,
                *map(
                    rng.choice, (POPULARITIES, [None, 0, 6.999999, 7, 8.5], VOTE_COUNTS)
                ),
            )
            for day in FACT_DAYS
            for movie_id in rng.sample(MOVIE_IDS, rng.choice([1, 3, 12, 30]))
        ],
    }


def _make_movie_payload(rng: Random, movie_id) -> dict:
    # Usually seed from the movie ID so that attributes change occasionally rather than on every pull.
    attribute_rng = rng if rng.random() < 0.4 else Random(str(movie_id))
    payload = {"id": movie_id, "nested": {"title": "Inner", "popularity": 1}}
    payload |= {
        field: attribute_rng.choice(values)
        for field, values in VALID_FIELD_VALUES.items()
    }
    payload["popularity"] = rng.choice(VALID_FIELD_VALUES["popularity"])
    payload["genre_ids"] = attribute_rng.choices(
        [*GENRE_IDS, 99], k=attribute_rng.randrange(4)
    )
    if rng.random() < 0.35:
        field = rng.choice([*VALID_FIELD_VALUES, "title", "genre_ids"])
        payload[field.capitalize()] = payload.pop(field)
        if rng.random() < 0.8:
            payload[field] = rng.choice(INVALID_FIELD_VALUES)
    return payload


def _to_json_random_format(rng: Random, document) -> str:
    return json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _make_raw_movie_rows(rng: Random) -> list[tuple]:
    rows = []
    for raw_id in sorted(rng.sample(range(-50, 10**6), 360)):
        movie_id = SKEWED_MOVIE_ID if rng.random() < 1 / 3 else rng.choice(MOVIE_IDS)
        is_malformed = rng.random() < 0.05
        payload = (
            rng.choice(NON_OBJECT_PAYLOADS)
            if is_malformed
            else _to_json_random_format(rng, _make_movie_payload(rng, movie_id))
        )
        is_late = rng.random() < 0.2
        on_time_index = len(rows) * len(PULL_TIMES) // 360
        pulled_at = PULL_TIMES[
            rng.randint(0, on_time_index) if is_late else on_time_index
        ]
        endpoint = rng.choice([MOVIE_ENDPOINT, MOVIE_ENDPOINT, "movie/other"])
        rows.append(
            (raw_id, movie_id, endpoint, rng.choice([None, 1, 2]), payload, pulled_at)
        )
    rng.shuffle(rows)
    return rows


def _genres_body(rng: Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(
            [
                "{}",
                '{"genres": null}',
                '{"genres": []}',
                '{"genres": {"id": 1, "name": "One"}}',
            ]
        )
    entries = [
        {"id": rng.choice(GENRE_IDS), "name": rng.choice(GENRE_NAMES)}
        for _ in range(12)
    ]
    entries += [
        None,
        5,
        {"id": 3},
        {"id": "4", "name": "Quoted"},
        {"id": 5.5, "name": "Half"},
        {"id": 6, "name": 6},
    ]
    return _to_json_random_format(rng, {"genres": rng.sample(entries, 14)})


def _make_responses(rng: Random) -> list[tuple]:
    valid_body = _to_json_random_format(rng, {"results": [_make_movie_payload(rng, 1)]})
    edge_cases: list[tuple[str, int | None, str | None]] = [
        (MOVIE_ENDPOINT, None, valid_body),
        (GENRE_ENDPOINT, 429, "{}"),
        (MOVIE_ENDPOINT, 200, None),
        (MOVIE_ENDPOINT, 200, valid_body[:-1]),
        (MOVIE_ENDPOINT, 200, rng.choice(NON_OBJECT_PAYLOADS)),
        (
            MOVIE_ENDPOINT,
            200,
            '{"results": [{"id": 2, "title": "Kept"}, {"id": "3"}, {"id": 4.5}, null, 6]}',
        ),
        ("Movie/Popular", 200, '{"results": [{}]}'),
        ("Movie/Popular", 200, valid_body),
        (GENRE_ENDPOINT, 200, valid_body),
        (MOVIE_ENDPOINT, 200, '{"results": [{"id": 8.0, "title": "Whole"}]}'),
        *(
            (MOVIE_ENDPOINT, 200, body)
            for body in ("{}", '{"results": null}', '{"results": []}', '{"results": 3}')
        ),
    ]
    rng.shuffle(edge_cases)
    rows = []
    for batch_no, (endpoint, status, body) in zip(
        [-(2**62), *range(12), 2**62], edge_cases, strict=True
    ):
        pulled_at: datetime = rng.choice(
            [
                timestamp_at(9),
                timestamp_at(23),
                timestamp_at(30),
                timestamp_at(31),
                timestamp_at(32, 0),
                timestamp_at(32),
            ]
        )
        rows.append((batch_no, endpoint, rng.choice([-1, 9]), pulled_at, status, body))
        if rng.random() < 0.7:
            rows.append(
                (batch_no, GENRE_ENDPOINT, 0, pulled_at, 200, _genres_body(rng))
            )
        for page_number in rng.sample(range(1, 5), rng.randrange(4)):
            results = [
                _make_movie_payload(rng, movie_id)
                for movie_id in rng.choices([*MOVIE_IDS, 40, 41], k=6)
            ]
            rows.append(
                (
                    batch_no,
                    MOVIE_ENDPOINT,
                    page_number,
                    pulled_at,
                    200,
                    _to_json_random_format(rng, {"results": results}),
                )
            )
    return rows + rng.choices(rows, k=12)
