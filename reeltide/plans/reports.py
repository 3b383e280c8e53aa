"""Views and reports on the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.plans.support import normalize_numeric_types
from reeltide.reports import (
    charts,
    estimates,
    genres,
    ratings,
    similarity,
    star,
    trends,
    turnover,
)
from reeltide.sources.folder import TableFolder


def dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movie dimension: every stored movie's attributes."""
    return star.view("dim_movie", movie=TableFolder(spark, folder).movies())


def dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genre dimension: every stored genre's name."""
    return star.view("dim_genre", genre=TableFolder(spark, folder).genres())


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension: calendar attributes for every date in the fact table."""
    return normalize_numeric_types(
        star.view("dim_date", movie_daily_stat=TableFolder(spark, folder).facts())
    )


def fact_movie_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact view: each movie's measures for every day it was listed."""
    return normalize_numeric_types(
        star.view(
            "fact_movie_snapshot", movie_daily_stat=TableFolder(spark, folder).facts()
        )
    )


def movie_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie with its sorted genre names, or a single null if it has no genre links."""
    tables = TableFolder(spark, folder)
    return star.view(
        "movie_with_genres",
        movie=tables.movies(),
        movie_genre=tables.links(),
        genre=tables.genres(),
    )


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's latest snapshot, including movies that are no longer listed."""
    return normalize_numeric_types(
        star.get_latest_facts(TableFolder(spark, folder).facts())
    )


def rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily popularity ranks and each movie's rank change since its previous snapshot."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(charts.rank_change(tables.facts(), tables.movies()))


def top_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most popular movies on the latest date."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(charts.top_trending(tables.facts(), tables.movies()))


def biggest_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three movies with the largest rank gains on the latest date."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        charts.biggest_movers(tables.facts(), tables.movies())
    )


def genre_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five movies per genre and day."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        charts.genre_leaders(
            tables.facts(), tables.movies(), tables.links(), tables.genres()
        )
    )


def rolling_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a rolling average of popularity over each movie's last seven observations."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        trends.rolling_popularity(tables.facts(), tables.movies())
    )


def calendar_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's gap-filled popularity for every calendar day, with a weekly mean."""
    return normalize_numeric_types(
        trends.calendar_popularity(TableFolder(spark, folder).facts())
    )


def popularity_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the volatility of each movie's popularity."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        trends.popularity_volatility(tables.facts(), tables.movies())
    )


def popularity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a movie's popularity was at least double its recent level."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        trends.popularity_spikes(tables.facts(), tables.movies())
    )


def language_calendar_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each language's share of the list and mean scores by month and weekend flag."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        trends.language_calendar_trend(tables.facts(), tables.movies())
    )


def genre_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean popularity and movie count per genre and day."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        genres.genre_trend(tables.facts(), tables.links(), tables.genres())
    )


def top_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most popular genre on the latest date."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        genres.top_genre(tables.facts(), tables.links(), tables.genres())
    )


def genre_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each genre's popularity level and stability, and how often it ranks first."""
    tables = TableFolder(spark, folder)
    return genres.genre_consistency(tables.facts(), tables.links(), tables.genres())


def release_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre's mean popularity in the weeks before and after release."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        genres.release_age_curve(
            tables.facts(), tables.movies(), tables.links(), tables.genres()
        )
    )


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift of each genre pair: its co-occurrence relative to chance."""
    tables = TableFolder(spark, folder)
    return genres.genre_pairs(tables.links(), tables.genres())


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find each movie's five nearest neighbors by genre similarity."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        similarity.similar_movies(tables.links(), tables.facts())
    )


def vote_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between vote count and rating."""
    return ratings.vote_correlation(TableFolder(spark, folder).facts())


def rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute movie count and mean rating per release decade."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        ratings.rating_by_decade(tables.facts(), tables.movies())
    )


def top_rated_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-rated movies per release decade."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        ratings.top_rated_by_decade(tables.facts(), tables.movies())
    )


def vote_count_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's latest snapshot with its exact vote count quartile."""
    return normalize_numeric_types(
        ratings.vote_count_quartiles(TableFolder(spark, folder).facts())
    )


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    """Find movies rated 7 or higher in the lowest vote count quartile."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(ratings.hidden_gems(tables.facts(), tables.movies()))


def vote_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vote count and rating changes between each movie's consecutive observations."""
    return normalize_numeric_types(
        ratings.vote_growth(TableFolder(spark, folder).facts())
    )


def new_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Count the movies listed for the first time on each day."""
    return turnover.new_entrants(TableFolder(spark, folder).facts())


def list_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily list churn: new, retained, returning and exiting movies."""
    return turnover.list_churn(TableFolder(spark, folder).facts())


def chart_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each movie's streaks of consecutive list appearances."""
    return normalize_numeric_types(
        turnover.chart_streaks(TableFolder(spark, folder).facts())
    )


def entrant_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly cohort of new entrants still listed in later weeks."""
    return turnover.entrant_retention(TableFolder(spark, folder).facts())


def approx_genre_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct movies listed per genre in the last 28 days."""
    tables = TableFolder(spark, folder)
    return genres.genre_reach(tables.facts(), tables.links(), tables.genres())


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each day's 50th, 90th and 99th popularity percentiles."""
    return estimates.popularity_quantiles(TableFolder(spark, folder).facts())


def approx_underrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Find movies rated 7 or higher with a vote count at or below the approximate lower quartile."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        estimates.hidden_gems(tables.facts(), tables.movies())
    )
