"""Test reports against hand-calculated results for a three-day history, and on edge cases."""

from __future__ import annotations

from datetime import date
from itertools import pairwise
from random import Random

import pytest

from reeltide.plans import reports
from reeltide.reports.similarity import similar_movies
from tests.builders import day, make_fact, make_movie, write_tables
from tests.compare import sorted_rows


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    """Write tables with snapshots for Friday, Saturday and Monday, and no data ingested on Sunday."""
    return write_tables(
        tmp_path_factory.mktemp("history"),
        genre=[(1, "Action"), (2, "Comedy"), (3, "Drama")],
        movie=[
            make_movie(10, "Alpha", released=date(1999, 12, 31)),
            make_movie(20, "Beta", released=date(2000, 1, 1)),
            make_movie(30, "Gamma"),
            make_movie(40, "Delta", released=date(1990, 1, 1)),
        ],
        movie_genre=[(10, 1), (10, 3), (20, 2), (40, 3)],
        movie_daily_stat=[
            make_fact(10, 6, 30, 7.0, 101),
            make_fact(10, 7, 30.01, 7.2, 110),
            make_fact(10, 9, 60, 7.4, 120),
            make_fact(20, 6, 40, 6.0, 200),
            make_fact(20, 7, 20, 6.0, 210),
            make_fact(20, 9, 12.25, 6.2, 221),
            make_fact(30, 6, 40, 8.0, 10),
            make_fact(30, 9, 12.25, 8.0, 12),
            make_fact(40, 9, 5, 5.0, 50),
        ],
    )


def collect_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def test_rolling_means_round_ties_away_from_zero(spark, history):
    means = collect_tuples(
        reports.rolling_popularity(spark, history), "rolling_7day_avg_popularity"
    )
    assert [mean for (mean,) in means] == [
        30.0,
        30.01,
        40.0,
        40.0,
        30.0,
        24.08,
        40.0,
        26.13,
        5.0,
    ]


def test_rank_change_ranks_ties_equally_and_uses_previous_observation(spark, history):
    assert collect_tuples(
        reports.rank_change(spark, history),
        "snapshot_date",
        "title",
        "daily_rank",
        "rank_change",
    ) == [
        (day(9), "Alpha", 1, 0),
        (day(9), "Beta", 2, 0),
        (day(9), "Gamma", 2, -1),
        (day(9), "Delta", 4, None),
        (day(7), "Alpha", 1, 2),
        (day(7), "Beta", 2, -1),
        (day(6), "Beta", 1, None),
        (day(6), "Gamma", 1, None),
        (day(6), "Alpha", 3, None),
    ]


def test_genre_trend_gives_movie_full_weight_in_each_genre(spark, history):
    assert collect_tuples(reports.genre_trend(spark, history))[:4] == [
        ("Action", day(9), 60.0, 1),
        ("Drama", day(9), 32.5, 2),
        ("Comedy", day(9), 12.25, 1),
        ("Action", day(7), 30.01, 1),
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.vote_correlation, [(-0.5128,)]),
        (
            reports.popularity_volatility,
            [
                (30, "Gamma", 2, 26.13, 19.62),
                (10, "Alpha", 3, 40.0, 17.32),
                (20, "Beta", 3, 24.08, 14.32),
            ],
        ),
        (reports.new_entrants, [(day(6), 3), (day(9), 1)]),
        (reports.rating_by_decade, [(2000, 1, 6.07), (1990, 2, 6.65)]),
        (reports.hidden_gems, [(30, "Gamma", 8.0, 12)]),
        (
            reports.biggest_movers,
            [(1, 10, "Alpha", 0), (2, 20, "Beta", 0), (3, 30, "Gamma", -1)],
        ),
        (reports.top_genre, [("Action", 60.0)]),
    ],
)
def test_small_reports_return_expected_rows_in_order(spark, history, report, expected):
    assert collect_tuples(report(spark, history)) == expected


def test_dimensions(spark, history):
    assert sorted_rows(reports.dim_date(spark, history)) == [
        (day(6), 5, 3, 2026, False),
        (day(7), 6, 3, 2026, True),
        (day(9), 1, 3, 2026, False),
    ]
    genres = sorted_rows(
        reports.movie_with_genres(spark, history).select("movie_id", "genres")
    )
    assert genres == [
        (10, ["Action", "Drama"]),
        (20, ["Comedy"]),
        (30, [None]),
        (40, ["Drama"]),
    ]


def test_ingestion_gap_does_not_break_streaks(spark, history):
    streaks = sorted_rows(
        reports.chart_streaks(spark, history).select(
            "movie_id", "days_listed", "is_open"
        )
    )
    assert streaks == [
        (10, 3, True),
        (20, 3, True),
        (30, 1, False),
        (30, 1, True),
        (40, 1, True),
    ]


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (reports.rolling_popularity, lambda row: (row.movie_id, row.snapshot_date)),
        (
            reports.rank_change,
            lambda row: (-row.snapshot_date.toordinal(), row.daily_rank),
        ),
        (
            reports.genre_trend,
            lambda row: (
                -row.snapshot_date.toordinal(),
                row.avg_popularity is not None,
                -(row.avg_popularity or 0),
            ),
        ),
        (
            reports.popularity_volatility,
            lambda row: (row.popularity_stddev is None, -(row.popularity_stddev or 0)),
        ),
        (reports.hidden_gems, lambda row: -row.vote_average),
    ],
)
def test_large_reports_are_sorted(spark, sample_folder, report, key):
    rows = report(spark, sample_folder).collect()
    assert rows and all(key(first) <= key(second) for first, second in pairwise(rows))


@pytest.mark.parametrize(
    ("genres", "sizes"), [(12, range(1, 8)), (22, [11]), (60, [1, 2, 3, 3, 3, 40])]
)
def test_similar_movies_match_brute_force_jaccard_similarity(tables, genres, sizes):
    rng = Random(3)
    genres_by_movie = {
        m: {1, 2} if m % 3 == 0 else set(rng.sample(range(genres), rng.choice(sizes)))
        for m in range(240)
    }
    genres_by_movie[999] = {99}
    popularity = {m: rng.choice([None, 1, 2, 3, 4]) for m in genres_by_movie}
    source = tables(
        movie_genre=[
            (m, genre)
            for m, genre_ids in genres_by_movie.items()
            for genre in genre_ids
        ],
        movie_daily_stat=[
            row
            for m in genres_by_movie
            for row in (make_fact(m, 1, 50 - m), make_fact(m, 2, popularity[m]))
        ],
    )

    expected = []
    for m, movie_genres in genres_by_movie.items():
        similarity = {
            o: len(movie_genres & other_genres) / len(movie_genres | other_genres)
            for o, other_genres in genres_by_movie.items()
            if o != m and movie_genres & other_genres
        }
        nearest = sorted(
            similarity, key=lambda o: (-similarity[o], -(popularity[o] or 0), o)
        )[:5]
        expected += [(m, rank, o, similarity[o]) for rank, o in enumerate(nearest, 1)]
    result_df = similar_movies(source.links(), source.facts())
    assert sorted(sorted_rows(result_df)) == expected
