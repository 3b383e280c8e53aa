"""Test each plan against hand-calculated results on a small dataset that targets an easily misread rule.

All payloads and responses, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import pytest

from reeltide.plans.index import PLANS
from reeltide.schemas import MOVIE_ENDPOINT
from tests.builders import (
    timestamp_at,
    day,
    make_fact,
    make_failed_response,
    make_raw_genre_list,
    make_genre_response,
    make_movie,
    make_page_response,
    make_raw_movie,
)
from tests.compare import sorted_rows


class Example(NamedTuple):
    """A plan test case: the input `tables`, the output `columns` to compare and the `expected` rows."""

    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]


def make_raw_payload_row(
    raw_id: int, payload: str, page_number: int | None = 1
) -> tuple:
    return raw_id, 1, MOVIE_ENDPOINT, page_number, payload, timestamp_at(1)


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


# Two ids share a name, and two names differ only in case.
GENRES = [(1, "Heist"), (2, "Heist"), (3, "heist")]

EXAMPLES = {
    # Movies are deduplicated per genre name, null popularity ranks first, and movie 9 is not in the movie table.
    "genre_leaders": Example(
        {
            "genre": GENRES,
            "movie": [make_movie(1), make_movie(2)],
            "movie_genre": [(1, 1), (1, 2), (2, 1), (9, 1), (1, 3)],
            "movie_daily_stat": [
                make_fact(1, 1, 50),
                make_fact(2, 1),
                make_fact(9, 1, 99),
            ],
        },
        "genre_name list_position movie_id",
        [("Heist", 1, 2), ("Heist", 2, 1), ("heist", 1, 1)],
    ),
    # Day 1 is in the 7-day window of day 7 but not of day 8, and averages exclude forward-filled values.
    "calendar_popularity": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1, 10),
                make_fact(1, 8),
                make_fact(1, 9, 3.005),
            ]
        },
        "calendar_date is_observed last_popularity week_avg_popularity",
        [
            *((day(n), n == 1, 10, 10) for n in range(1, 8)),
            (day(8), True, 10, None),
            (day(9), True, 3.005, 3.01),
        ],
    ),
    # Exactly twice the baseline is a spike; 1e-6 less is not, and neither is any increase from a zero baseline.
    "popularity_spikes": Example(
        {
            "movie": [make_movie(1), make_movie(2), make_movie(3)],
            "movie_daily_stat": [
                *(make_fact(1, 1, 0.1), make_fact(1, 2, 0.2), make_fact(1, 30, 0.3)),
                *(make_fact(2, 1, 10), make_fact(2, 2, 19.999999)),
                *(make_fact(3, 1, 0), make_fact(3, 2, 5)),
            ],
        },
        "movie_id snapshot_date baseline spike_ratio",
        [(1, day(2), 0.1, 2), (1, day(30), 0.15, 2)],
    ),
    # Null and empty-string languages are grouped separately. Day 1 is a Sunday.
    "language_calendar_trend": Example(
        {
            "movie": [make_movie(1), (2, "B", None, "", None, None, None)],
            "movie_daily_stat": [
                make_fact(1, 1, 1),
                make_fact(1, 7, 2),
                make_fact(2, 1, 5),
                make_fact(2, 2),
            ],
        },
        "is_weekend original_language fact_count movie_count avg_popularity list_share",
        [
            (False, "", 1, 1, None, 1),
            (True, "", 1, 1, 5, 1 / 3),
            (True, None, 2, 1, 1.5, 2 / 3),
        ],
    ),
    # Daily averages are compared after rounding, so both genre names tie for first on day 1.
    "genre_consistency": Example(
        {
            "genre": GENRES,
            "movie_genre": [(1, 1), (2, 3)],
            "movie_daily_stat": [
                make_fact(1, 1, 10.004),
                make_fact(2, 1, 9.995),
                make_fact(1, 2, 12),
                make_fact(2, 2),
            ],
        },
        "genre_name days_tracked avg_daily_popularity daily_stddev days_on_top",
        [("Heist", 2, 11, math.sqrt(2), 2), ("heist", 1, 10, None, 1)],
    ),
    # The seven days before the release are week -1.
    "release_age_curve": Example(
        {
            "genre": GENRES,
            "movie": [make_movie(1, released=day(10))],
            "movie_genre": [(1, 1), (1, 2)],
            "movie_daily_stat": [make_fact(1, n, n) for n in (2, 3, 9, 10, 16, 17)],
        },
        "weeks_since_release fact_count avg_popularity",
        [(-1, 2, 6), (-2, 1, 2), (0, 2, 13), (1, 1, 17)],
    ),
    # Three movies have a known genre; movie 4 has only an unknown one.
    "genre_pairs": Example(
        {
            "genre": GENRES,
            "movie_genre": [(1, 1), (1, 2), (1, 3), (2, 2), (3, 3), (4, 99)],
        },
        "genre_a genre_b movie_count lift",
        [("Heist", "heist", 1, 1 * 3 / (2 * 2))],
    ),
    # Ties are broken by vote count, nulls last. Movie 3's null rating does not fall back to its earlier one.
    "top_rated_by_decade": Example(
        {
            "movie": [
                make_movie(n, released=date(1996 + n, 1, 1)) for n in range(1, 5)
            ],
            "movie_daily_stat": [
                *(make_fact(1, 1, rating=8), make_fact(2, 1, rating=8, votes=0)),
                *(
                    make_fact(3, 1, rating=9),
                    make_fact(3, 2),
                    make_fact(4, 1, rating=1),
                ),
            ],
        },
        "decade list_position movie_id",
        [(1990, 1, 2), (1990, 2, 1), (2000, 1, 4)],
    ),
    # The fact with a null vote count is skipped, and negative vote deltas are preserved.
    "vote_growth": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1, rating=7.1, votes=10),
                make_fact(1, 2, rating=9),
                make_fact(1, 5, rating=7, votes=8),
            ]
        },
        "snapshot_date previous_date votes_gained votes_per_day rating_change",
        [(day(5), day(1), -2, -0.5, -0.1)],
    ),
    # There is no snapshot between days 1 and 5, so movie 1 counts as retained.
    "list_churn": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1),
                make_fact(2, 1),
                make_fact(1, 5),
                make_fact(2, 6),
                make_fact(3, 6),
            ]
        },
        "snapshot_date listed_movies new_movies stayed_movies returned_movies left_movies",
        [(day(1), 2, 2, 0, 0, 0), (day(5), 1, 0, 1, 0, 1), (day(6), 2, 1, 0, 1, 1)],
    ),
    # Weeks start on Monday, so day 1 (a Sunday) and day 2 fall in consecutive weeks.
    "entrant_retention": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1),
                make_fact(2, 1),
                make_fact(1, 2),
                make_fact(1, 3),
                make_fact(2, 16),
                make_fact(3, 2),
            ]
        },
        "cohort_week weeks_since cohort_size listed_movies retention",
        [
            (day(-5), 0, 2, 2, 1),
            (day(-5), 1, 2, 1, 0.5),
            (day(-5), 3, 2, 1, 0.5),
            (day(2), 0, 1, 1, 1),
        ],
    ),
    # Day 1 is in the 28-day window ending on day 28, but not in the one ending on day 29.
    "approx_genre_reach": Example(
        {
            "genre": GENRES,
            "movie_genre": [(1, 1), (1, 2), (2, 2)],
            "movie_daily_stat": [make_fact(1, 1), make_fact(2, 28), make_fact(2, 29)],
        },
        "snapshot_date movies_28d",
        [(day(1), 1), (day(28), 2), (day(29), 1)],
    ),
    # Row 5 is late-arriving (loaded last but pulled earlier), and an invalid popularity ranks first.
    "rank_change_from_raw": Example(
        {
            "movie_raw": [
                *(
                    make_raw_movie(1, 1, timestamp_at(1), popularity=5),
                    make_raw_movie(2, 2, timestamp_at(1), popularity=9),
                ),
                *(
                    make_raw_movie(
                        3, 1, timestamp_at(4), title="New", popularity="n/a"
                    ),
                    make_raw_movie(5, 1, timestamp_at(1, 5), popularity=99),
                ),
            ]
        },
        "movie_id snapshot_date title daily_rank rank_change",
        [
            (1, day(1), "New", 2, None),
            (1, day(4), "New", 1, 1),
            (2, day(1), "Movie 2", 1, None),
        ],
    ),
    # The as-of timestamp is inclusive; a row pulled one microsecond later is excluded.
    "catalogue_as_of": Example(
        {
            "movie_raw": [
                make_raw_movie(1, 1, timestamp_at(1)),
                make_raw_movie(2, 1, timestamp_at(1, microseconds=1)),
                make_raw_movie(3, 2, timestamp_at(15)),
                make_raw_movie(4, 3, timestamp_at(0)),
            ]
        },
        "movie_id raw_id seen_later",
        [(1, 1, True), (3, 4, False)],
    ),
    # A measure-only change creates no version, but reverting to an old title does. Row 3 loses the tie-break.
    "movie_attribute_history": Example(
        {
            "movie_raw": [
                *(
                    make_raw_movie(1, 1, timestamp_at(1), title="A"),
                    make_raw_movie(2, 1, timestamp_at(9), title="A", popularity=2),
                ),
                *(
                    make_raw_movie(3, 1, timestamp_at(10), title="X"),
                    make_raw_movie(4, 1, timestamp_at(10), title="a"),
                    make_raw_movie(5, 1, timestamp_at(11), title="A"),
                ),
            ]
        },
        "version_no valid_from valid_to title",
        [
            (1, timestamp_at(1), timestamp_at(10), "A"),
            (2, timestamp_at(10), timestamp_at(11), "a"),
            (3, timestamp_at(11), None, "A"),
        ],
    ),
    # A list with no complete entries drops no genres, and a genre that reappears is recorded as added again.
    "genre_name_history": Example(
        {
            "genre_raw": [
                *(
                    make_raw_genre_list(1, timestamp_at(1), (1, "Hiest"), (2, "Saga")),
                    make_raw_genre_list(2, timestamp_at(2), (1, None)),
                ),
                *(
                    make_raw_genre_list(3, timestamp_at(3), (1, "X"), (1, "Heist")),
                    make_raw_genre_list(4, timestamp_at(4), (1, "Heist"), (2, "Saga")),
                ),
            ]
        },
        "genre_id pulled_at change_kind old_name new_name",
        [
            *(
                (1, timestamp_at(1), "added", None, "Hiest"),
                (1, timestamp_at(3), "renamed", "Hiest", "Heist"),
            ),
            *(
                (2, timestamp_at(1), "added", None, "Saga"),
                (2, timestamp_at(3), "dropped", "Saga", None),
            ),
            (2, timestamp_at(4), "added", None, "Saga"),
        ],
    ),
    # A genre list supplies names for its entire pull date, even if pulled after the movie, but not for earlier dates.
    "genre_trend_as_pulled": Example(
        {
            "movie_raw": [
                make_raw_movie(n, 1, timestamp_at(n), popularity=n, genre_ids=[1, 1])
                for n in (1, 2, 3)
            ],
            "genre_raw": [
                make_raw_genre_list(1, timestamp_at(2, 23), (1, "Heist")),
                make_raw_genre_list(2, timestamp_at(3), (2, "Saga")),
            ],
        },
        "snapshot_date genre_name movie_count avg_popularity",
        [(day(1), None, 1, 1), (day(2), "Heist", 1, 2), (day(3), "Heist", 1, 3)],
    ),
    # Genre 9 is superseded by a later pull on the same day, and genre 1 is absent from the latest snapshot.
    "replay_genre_links": Example(
        {
            "movie_raw": [
                make_raw_movie(1, 1, timestamp_at(1, 5), genre_ids=[9]),
                *(
                    make_raw_movie(2, 1, timestamp_at(1), genre_ids=[1, 2]),
                    make_raw_movie(3, 1, timestamp_at(3), genre_ids=[2]),
                ),
            ]
        },
        "genre_id first_date last_date is_current",
        [(1, day(1), day(1), False), (2, day(1), day(3), True)],
    ),
    # A failed page does not count as skipped, and its duplicates count as a single bad response.
    "check_pulls": Example(
        {
            "api_responses": [
                make_page_response(1, 1, timestamp_at(1), 1),
                *[make_failed_response(1, 4, timestamp_at(1))] * 2,
                make_genre_response(2, timestamp_at(2)),
            ]
        },
        "batch_no response_count repeated_rows bad_responses skipped_pages has_genre_list loadable",
        [(1, 2, 1, 1, 2, False, False), (2, 1, 0, 0, 0, True, True)],
    ),
    # An empty or wrongly typed title passes the not-null check.
    "check_not_null": Example(
        {
            "movie_raw": [
                make_raw_movie(1, 1, timestamp_at(1), title=None),
                make_raw_movie(2, 1, timestamp_at(2), title=""),
                make_raw_movie(3, 2, timestamp_at(1), title=5),
            ],
            "genre_raw": [
                make_raw_genre_list(7, timestamp_at(1), (1, "Heist"), (2, None))
            ],
        },
        "source_table raw_id entry_no field_name is_newest",
        [("genre_raw", 7, 2, "name", True), ("movie_raw", 1, 0, "title", False)],
    ),
    # A duplicate key is ambiguous only if its payloads differ within the day's latest pull.
    "check_unique_key": Example(
        {
            "movie_raw": [
                *(
                    make_raw_movie(8, 1, timestamp_at(1, 5), title="A"),
                    make_raw_movie(9, 1, timestamp_at(1, 5), title="B"),
                    make_raw_movie(1, 1, timestamp_at(1)),
                    make_raw_movie(2, 1, timestamp_at(1)),
                ),
                *(
                    make_raw_movie(3, 2, timestamp_at(1), popularity=1),
                    make_raw_movie(4, 2, timestamp_at(1), popularity=1.0),
                ),
                *(
                    make_raw_movie(5, 3, timestamp_at(1)),
                    make_raw_movie(6, 3, timestamp_at(1, 7), title="B"),
                    make_raw_movie(7, 3, timestamp_at(2)),
                ),
            ]
        },
        "movie_id row_count pull_count tied_rows winner_id is_ambiguous",
        [(1, 4, 2, 2, 2, False), (2, 2, 1, 2, 4, True), (3, 2, 2, 1, 6, False)],
    ),
    # Movie 2 has no title, so its child rows are orphans. Its link is both stored and incoming, but counts once per rule.
    "check_foreign_key": Example(
        {
            "movie_raw": [
                make_raw_movie(1, 1, timestamp_at(1), genre_ids=[5]),
                make_raw_movie(2, 2, timestamp_at(1), title=None, genre_ids=[9]),
            ],
            "genre_raw": [make_raw_genre_list(1, timestamp_at(1), (5, "Saga"))],
            "movie_genre": [(2, 9)],
            "movie_daily_stat": [make_fact(2, 1), make_fact(2, 2)],
        },
        "rule_name parent_id child_rows",
        [("fact_movie", 2, 2), ("link_genre", 9, 1), ("link_movie", 2, 1)],
    ),
    # A null page number forms its own group but is excluded from the pull's page count.
    "page_load_counts": Example(
        {
            "movie_raw": [
                make_raw_payload_row(1, "{}"),
                make_raw_payload_row(2, "{}"),
                make_raw_payload_row(3, "{}", page_number=None),
            ]
        },
        "page_number row_count movie_count pull_rows pull_pages",
        [(1, 2, 1, 3, 1), (None, 1, 1, 3, 1)],
    ),
    # A one-microsecond delay counts as late, although it rounds down to zero seconds.
    "late_row_audit": Example(
        {
            "movie_raw": [
                make_raw_movie(1, 1, timestamp_at(2, microseconds=1)),
                make_raw_movie(2, 2, timestamp_at(2)),
                make_raw_movie(3, 3, timestamp_at(1, microseconds=2)),
            ]
        },
        "pull_date row_count late_rows max_delay_seconds",
        [(day(1), 1, 1, 86_399), (day(2), 2, 1, 0)],
    ),
    # Keys are case-sensitive; nested keys and non-object payloads are ignored.
    "payload_key_profile": Example(
        {
            "movie_raw": [
                make_raw_payload_row(1, '{"a": "4", "A": {"b": 1}}'),
                make_raw_payload_row(2, '{"a": null}'),
                make_raw_payload_row(3, '[{"a": 1}]'),
            ]
        },
        "key_name json_type row_count",
        [("A", "object", 1), ("a", "null", 1), ("a", "string", 1)],
    ),
    # Measures are compared to six decimal places, and an invalid raw value matches a stored null.
    "reconcile_layers": Example(
        {
            "movie_raw": [
                make_raw_movie(
                    1, 1, timestamp_at(1), popularity=1.0000004, vote_count="n/a"
                ),
                *(
                    make_raw_movie(2, 2, timestamp_at(1), popularity=1.0000005),
                    make_raw_movie(3, 3, timestamp_at(2)),
                ),
            ],
            "movie_daily_stat": [
                make_fact(1, 1, 1),
                make_fact(2, 1, 1),
                make_fact(3, 1),
            ],
        },
        "snapshot_date stored_only raw_only same_rows different_rows",
        [(day(1), 1, 0, 1, 1), (day(2), 0, 1, 0, 0)],
    ),
    # An empty genre_ids list marks all of the movie's links as stale, whereas an invalid one marks none.
    "stale_genre_links": Example(
        {
            "genre": GENRES,
            "movie_genre": [(1, 1), (1, 9), (2, 1)],
            "movie_raw": [
                *(
                    make_raw_movie(1, 1, timestamp_at(1), genre_ids=[1]),
                    make_raw_movie(2, 1, timestamp_at(2), genre_ids=[]),
                ),
                make_raw_movie(3, 2, timestamp_at(1), genre_ids="1"),
            ],
        },
        "movie_id genre_id genre_name last_listed_at",
        [(1, 1, "Heist", timestamp_at(1)), (1, 9, None, None)],
    ),
    # Genre lists are deduplicated and parsed even if their pull failed. Invalid values become null.
    "read_genre_lists": Example(
        {
            "api_responses": [
                *[make_genre_response(1, timestamp_at(1), (1.5, "Heist"), (2, 7))] * 2,
                make_failed_response(1, 1, timestamp_at(1)),
            ]
        },
        "entry_no genre_id genre_name",
        [(1, None, "Heist"), (2, 2, None)],
    ),
    # (1 + popularity) quadruples for every movie, which gives day factors of 0.5 and 2.
    "popularity_day_effects": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1, 0),
                make_fact(1, 2, 3),
                make_fact(2, 1, 4),
                make_fact(2, 2, 19),
                make_fact(3, 2, -1),
            ]
        },
        "snapshot_date fact_count day_factor",
        [(day(1), 2, 0.5), (day(2), 2, 2)],
    ),
    # Each of the ten iterations updates movie 1's level to (0 + 1.5 * level) / 2.
    "sustained_popularity": Example(
        {
            "movie_daily_stat": [
                make_fact(1, 1, 0),
                make_fact(1, 2, 100),
                make_fact(1, 3, -5),
                make_fact(2, 1, 1),
                make_fact(2, 2, 3),
            ]
        },
        "movie_id days_used avg_popularity sustained_popularity",
        [(1, 2, 50, 50 * 0.75**10), (2, 2, 2, 2)],
    ),
    # Day 1's latest payload is rejected, so the first refresh's fact is unchanged; movie 2's deferred fact is inserted.
    "refresh_new_days": Example(
        {
            "movie_raw": [
                *(
                    make_raw_movie(1, 1, timestamp_at(1), popularity=1),
                    make_raw_movie(2, 2, timestamp_at(2), title=None, popularity=2),
                    make_raw_movie(3, 1, timestamp_at(3)),
                ),
                *(
                    make_raw_movie(4, 2, timestamp_at(30)),
                    make_raw_movie(
                        5, 1, timestamp_at(1, 7), title="Late", popularity="n/a"
                    ),
                ),
            ]
        },
        "movie_id snapshot_date popularity title outcome",
        [
            *(
                (1, day(1), 1, "Movie 1", "unchanged"),
                (1, day(3), None, "Movie 1", "unchanged"),
            ),
            *(
                (2, day(2), 2, "Movie 2", "inserted"),
                (2, day(30), None, "Movie 2", "inserted"),
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_matches_hand_calculated_result(spark, tables, name):
    example = EXAMPLES[name]
    result_df = PLANS[name](spark, tables(**example.tables).root).select(
        example.columns.split()
    )
    assert [
        tuple(map(up_to_rounding, row)) for row in sorted_rows(result_df)
    ] == example.expected
