from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reeltide.models.genre_suggestion import suggest_genres
from reeltide.models.outlook import forecast_popularity, predict_list_exits
from reeltide.plans import models
from reeltide.sources.folder import TableFolder
from tests.builders import make_fact, make_movie
from tests.compare import sorted_rows, run_sql


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_regression_matches_numpy_least_squares(spark, folder):
    _, rows = run_sql(
        """SELECT vote_average::DOUBLE, 1, ln(vote_count), ln(1 + popularity), (year(release_date) - 2000) / 10
           FROM movie_daily_stat JOIN movie USING (movie_id)
           WHERE release_date IS NOT NULL AND vote_average IS NOT NULL AND vote_count >= 1 AND popularity >= 0""",
        folder,
    )
    data = np.array(rows)
    expected = np.linalg.lstsq(data[:, 1:], data[:, 0])[0]

    fit = to_pandas(models.rating_regression(spark, folder))
    assert list(fit.term) == [
        "intercept",
        "log_votes",
        "log_popularity",
        "release_decades",
    ]
    assert list(fit.coefficient) == pytest.approx(expected, rel=1e-9)
    assert set(fit.fact_count) == {len(rows)}


@pytest.mark.parametrize(
    "facts",
    [
        pytest.param(
            [make_fact(m, 1, m, m, m * m) for m in (1, 2, 3)], id="too few facts"
        ),
        pytest.param(
            [make_fact(m, 1, m, m, 3) for m in range(1, 9)], id="a constant term"
        ),
        pytest.param(
            [make_fact(m, 1, m * m - 1, m, m) for m in range(1, 9)],
            id="dependent terms",
        ),
    ],
)
def test_rank_deficient_regression_returns_null_coefficients(spark, tables, facts):
    source = tables(
        movie=[make_movie(m, released=date(1990 + m, 1, 1)) for m in range(9)],
        movie_daily_stat=facts,
    )
    assert (
        sorted_rows(models.rating_regression(spark, source.root).drop("term"))
        == [(None, len(facts))] * 4
    )


def test_forecasts_cover_all_repeat_observations_on_latest_dates(spark, folder):
    _, expected = run_sql(
        """SELECT movie_id, snapshot_date, popularity::DOUBLE,
                  lag(popularity::DOUBLE) OVER (PARTITION BY movie_id ORDER BY snapshot_date) AS previous
           FROM movie_daily_stat WHERE popularity >= 0
           QUALIFY previous IS NOT NULL AND dense_rank() OVER (ORDER BY snapshot_date DESC) <= 14""",
        folder,
    )
    rows = sorted(sorted_rows(models.popularity_forecast(spark, folder)))
    assert [row[:4] for row in rows] == sorted(expected)

    actual, previous, predicted = np.log1p([row[2:] for row in rows]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((previous - actual) ** 2)


def test_forecasts_beat_naive_baseline_with_oversized_snapshot_in_test_period(
    spark, sample_folder
):
    tables = TableFolder(spark, sample_folder)
    (busiest_date,) = tables.facts().selectExpr("mode(snapshot_date)").first()
    facts = tables.facts().where(f"snapshot_date <= DATE '{busiest_date}' + 5")
    rows = forecast_popularity(facts, tables.movies()).collect()
    actual, previous, predicted = np.log1p(
        np.array([row[2:] for row in rows], dtype=float)
    ).T
    assert np.mean((predicted - actual) ** 2) < np.mean((previous - actual) ** 2)


def test_exits_are_labelled_on_dates_before_latest_snapshot(spark, folder):
    _, expected = run_sql(
        """SELECT movie_id, snapshot_date,
                  lead(age) OVER (PARTITION BY movie_id ORDER BY snapshot_date) IS DISTINCT FROM age - 1
           FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM movie_daily_stat)
           QUALIFY age BETWEEN 2 AND 15""",
        folder,
    )
    rows = sorted(sorted_rows(models.list_exit_prediction(spark, folder)))
    assert [row[:3] for row in rows] == sorted(expected)
    assert all(0 <= probability <= 1 for *_, probability in rows)


def test_exit_probabilities_meet_auc_threshold(spark, sample_folder):
    scored = to_pandas(models.list_exit_prediction(spark, sample_folder))
    positive_scores, negative_scores = (
        scored.exit_probability[scored.left_list == label].to_numpy()
        for label in (True, False)
    )
    area_under_curve = (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2
    assert area_under_curve >= 0.8


@pytest.mark.parametrize(
    ("model", "prediction", "unaffected"),
    [
        (forecast_popularity, "predicted_popularity", "<="),
        (predict_list_exits, "exit_probability", "<"),
    ],
)
def test_predictions_have_no_future_data_leakage(
    spark, sample_folder, model, prediction, unaffected
):
    tables = TableFolder(spark, sample_folder)
    (cutoff_date,) = (
        tables.facts().selectExpr("date_sub(max(snapshot_date), 7)").first()
    )
    is_future = f"snapshot_date >= DATE '{cutoff_date}'"
    perturbed_facts = (
        tables.facts()
        .where(f"NOT ({is_future} AND movie_id % 4 = 0)")
        .withColumn(
            "popularity",
            F.expr(f"if({is_future}, popularity + movie_id % 90, popularity)"),
        )
    )

    def collect_predictions(facts) -> dict:
        rows = (
            model(facts, tables.movies())
            .where(f"snapshot_date {unaffected} DATE '{cutoff_date}'")
            .collect()
        )
        return {(row.movie_id, row.snapshot_date): row[prediction] for row in rows}

    original = collect_predictions(tables.facts())
    perturbed = collect_predictions(perturbed_facts)
    assert perturbed and perturbed == pytest.approx(
        {key: original[key] for key in perturbed}, rel=1e-9
    )


def test_predictions_fall_back_without_training_data(spark, tables):
    source = tables(
        movie_daily_stat=[make_fact(1, 1, 8), make_fact(1, 2, 20), make_fact(2, 1)]
    ).root
    (forecast,) = models.popularity_forecast(spark, source).collect()
    assert forecast.predicted_popularity == pytest.approx(8)
    assert sorted_rows(
        models.list_exit_prediction(spark, source).drop("snapshot_date")
    ) == [(1, False, 0.5), (2, True, 0.5)]


def test_profiles_are_compact_clusters_ordered_by_level(spark, folder):
    _, expected = run_sql(
        """SELECT movie_id, count(*), avg(y), max(y) - min(y)
           FROM (SELECT *, ln(1 + popularity::DOUBLE) AS y FROM movie_daily_stat WHERE popularity >= 0)
           GROUP BY movie_id HAVING count(*) >= 2 ORDER BY movie_id""",
        folder,
    )
    movies = to_pandas(models.popularity_profiles(spark, folder).orderBy("movie_id"))
    assert movies.drop(columns="profile").to_numpy() == pytest.approx(
        np.array(expected)
    )

    points = np.column_stack([movies.level, movies.swing, np.log(movies.days_used)])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = movies.profile.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum() <= (points**2).sum() / 2
    )


@pytest.mark.parametrize(
    ("levels", "profiles"),
    [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([90, 5, 90], [2, 1, 2])],
)
def test_profiles_with_fewer_points_than_clusters(spark, tables, levels, profiles):
    source = tables(
        movie_daily_stat=[
            make_fact(m, day, level) for m, level in enumerate(levels) for day in (1, 2)
        ]
    )
    assert [
        row[-1] for row in sorted_rows(models.popularity_profiles(spark, source.root))
    ] == profiles


def test_suggestions_beat_most_common_genre_baseline_on_held_out_movies(
    spark, large_folder
):
    _, rows = run_sql(
        "SELECT movie_id, genre_id FROM movie LEFT JOIN movie_genre USING (movie_id) WHERE overview <> ''",
        large_folder,
    )
    genres_by_movie = defaultdict(set)
    for movie_id, genre_id in rows:
        genres_by_movie[movie_id] |= {genre_id} - {None}
    held_out = [m for m in genres_by_movie if genres_by_movie[m] and m % 5 == 0]
    ((most_common, _),) = Counter(
        genre for m in genres_by_movie if m % 5 for genre in genres_by_movie[m]
    ).most_common(1)

    suggestions = {
        row.movie_id: row
        for row in models.genre_suggestion(spark, large_folder).collect()
    }
    assert {m: row.is_held_out for m, row in suggestions.items()} == {
        m: bool(genres_by_movie[m])
        for m in genres_by_movie
        if m % 5 == 0 or not genres_by_movie[m]
    }
    hit_rate = np.mean(
        [suggestions[m].suggested_genre_id in genres_by_movie[m] for m in held_out]
    )
    assert (
        hit_rate >= np.mean([most_common in genres_by_movie[m] for m in held_out]) + 0.3
    )


def test_suggestions_use_full_overview_and_exclude_held_out_labels(tables):
    max_bigint = 2**63 - 1
    overviews = {
        1: "ship storm",
        2: "bank vault",
        3: "!!!",
        5: "the " * 5000 + "Vault",
        6: "STORM",
        7: "",
        8: None,
    }
    source = tables(
        movie=[make_movie(m, overview=overview) for m, overview in overviews.items()],
        movie_genre=[(1, 10), (2, max_bigint), (3, 30), (5, 99), (7, 10)],
    )
    assert sorted_rows(suggest_genres(source.movies(), source.links())) == [
        (5, True, max_bigint),
        (6, False, 10),
    ]
    untrained_df = suggest_genres(source.movies().where("movie_id > 4"), source.links())
    assert sorted_rows(untrained_df) == [(5, True, None), (6, False, None)]
