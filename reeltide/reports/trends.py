"""Reports on movie popularity trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import is_weekend
from reeltide.functions.numbers import rounded_mean, rounded_ratio
from reeltide.reports.star import MOVIE_WINDOW, with_title


def rolling_popularity(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each movie's rolling average popularity over its last seven observations, regardless of date gaps."""
    rolling_avg = facts.selectExpr(
        "movie_id",
        "snapshot_date",
        "popularity",
        f"round(avg(popularity) OVER ({MOVIE_WINDOW} ROWS 6 PRECEDING), 2) AS rolling_7day_avg_popularity",
    )
    return with_title(rolling_avg, movies).orderBy("movie_id", "snapshot_date")


def calendar_popularity(facts: DataFrame) -> DataFrame:
    """Build a gap-free daily series per movie with forward-filled popularity and a 7-day mean of observed values."""
    fill_end_expr = f"coalesce(date_sub(lead(snapshot_date) OVER ({MOVIE_WINDOW}), 1), snapshot_date)"
    daily_series = (
        facts.selectExpr(
            "*",
            f"{fill_end_expr} AS last_covered",
            f"last(popularity, true) OVER ({MOVIE_WINDOW} ROWS UNBOUNDED PRECEDING) AS last_popularity",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(last_covered, snapshot_date))) AS days_on",
        )
        .selectExpr(
            "*",
            "date_add(snapshot_date, days_on) AS calendar_date",
            "days_on = 0 AS is_observed",
        )
    )
    week_window = "PARTITION BY movie_id ORDER BY calendar_date ROWS 6 PRECEDING"
    return daily_series.selectExpr(
        "movie_id",
        "calendar_date",
        "is_observed",
        "last_popularity",
        f"round(avg(if(is_observed, popularity, NULL)) OVER ({week_window}), 2) AS week_avg_popularity",
    )


def popularity_volatility(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return popularity mean and standard deviation for movies tracked on multiple days, most volatile first."""
    per_movie = facts.groupBy("movie_id").agg(
        F.expr("count(*) AS days_tracked"),
        F.expr(f"{rounded_mean('popularity')} AS avg_popularity"),
        F.expr("round(stddev_samp(popularity), 2) AS popularity_stddev"),
    )
    multi_day_movies = with_title(per_movie.filter("days_tracked > 1"), movies)
    return multi_day_movies.orderBy(F.desc_nulls_last("popularity_stddev"), "movie_id")


def popularity_spikes(
    facts: DataFrame, movies: DataFrame, factor: float = 2, window_size: int = 7
) -> DataFrame:
    """Find days when popularity is at least `factor` times its mean over the previous `window_size` observations."""
    baseline_window = (
        f"OVER ({MOVIE_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    spikes = (
        facts.selectExpr(
            "*",
            f"sum(popularity) {baseline_window} AS total",
            f"count(popularity) {baseline_window} AS known",
        )
        .filter(f"total > 0 AND popularity * known >= total * {factor}")
        .selectExpr(
            "movie_id",
            "snapshot_date",
            "popularity",
            "double(total) / known AS baseline",
        )
    )
    return with_title(spikes, movies).selectExpr(
        "movie_id",
        "snapshot_date",
        "title",
        "popularity",
        "baseline",
        "popularity / baseline AS spike_ratio",
    )


def language_calendar_trend(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts, list share and average scores by month, weekend flag and original language."""
    period_cols = ["year", "month", "is_weekend"]
    per_movie = facts.groupBy(
        "movie_id",
        F.expr("year(snapshot_date) AS year"),
        F.expr("month(snapshot_date) AS month"),
        F.expr(f"{is_weekend('snapshot_date')} AS is_weekend"),
    ).agg(
        F.expr("count(*) AS days"),
        F.expr("sum(popularity) AS popularity_total"),
        F.expr("count(popularity) AS popularity_days"),
        F.expr("sum(vote_average) AS rating_total"),
        F.expr("count(vote_average) AS rating_days"),
    )
    return (
        per_movie.join(movies, "movie_id")
        .groupBy(*period_cols, "original_language")
        .agg(
            F.expr("sum(days) AS fact_count"),
            F.expr("count(*) AS movie_count"),
            F.expr(
                f"{rounded_ratio('sum(popularity_total)', 'sum(popularity_days)')} AS avg_popularity"
            ),
            F.expr(
                f"{rounded_ratio('sum(rating_total)', 'sum(rating_days)')} AS avg_rating"
            ),
        )
        .selectExpr(
            "*",
            f"fact_count / sum(fact_count) OVER (PARTITION BY {', '.join(period_cols)}) AS list_share",
        )
    )
