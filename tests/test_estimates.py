from __future__ import annotations

from collections import defaultdict

import pytest

from reeltide.plans import reports
from tests.compare import sorted_rows, run_sql


def is_within_rank_error(
    estimate, values: list, quantile: float, relative_error: float
) -> bool:
    """Return whether the estimate occurs within `relative_error * len(values) + 1` ranks of the target quantile."""
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    return any(
        abs(rank - quantile * len(values)) <= relative_error * len(values) + 1
        for rank in ranks
    )


@pytest.fixture(params=["odd_folder", "large_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_popularity_quantiles_are_within_rank_error(spark, folder):
    values_by_date = defaultdict(list)
    for snapshot_date, popularity in run_sql(
        "SELECT snapshot_date, popularity FROM movie_daily_stat", folder
    )[1]:
        values_by_date[snapshot_date] += (
            [] if popularity is None else [float(popularity)]
        )

    rows = reports.approx_popularity_quantiles(spark, folder).collect()
    assert {row.snapshot_date: row.value_count for row in rows} == {
        day: len(values) for day, values in values_by_date.items()
    }
    for row in rows:
        values = values_by_date[row.snapshot_date]
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert (
                is_within_rank_error(estimate, values, quantile, 0.002)
                if values
                else estimate is None
            )


def test_underrated_movies_are_exact_given_approx_lower_quartile_cutoff(spark, folder):
    _, latest_stats = run_sql(
        """SELECT movie_id, title, vote_average::DOUBLE, vote_count
           FROM movie_daily_stat LEFT JOIN movie USING (movie_id)
           QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY movie_id)""",
        folder,
    )
    underrated_movies = sorted_rows(reports.approx_underrated_movies(spark, folder))
    cutoff = underrated_movies[0][-1]

    assert is_within_rank_error(
        cutoff, [votes for *_, votes in latest_stats if votes is not None], 0.25, 0.01
    )
    expected = [
        (*row, cutoff)
        for row in latest_stats
        if None not in row and row[2] >= 7 and row[3] <= cutoff
    ]
    assert sorted(underrated_movies) == sorted(expected)
