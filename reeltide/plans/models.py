"""Statistical models and iterative analyses on the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.models import levels, outlook, regression
from reeltide.models.genre_suggestion import suggest_genres
from reeltide.plans.support import normalize_numeric_types
from reeltide.sources.folder import TableFolder


def popularity_day_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each date's effect on overall popularity, controlling for which movies are listed."""
    return levels.day_effects(TableFolder(spark, folder).facts())


def sustained_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's mean popularity after capping spikes."""
    return normalize_numeric_types(
        levels.sustained_popularity(TableFolder(spark, folder).facts())
    )


def popularity_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group movies into four clusters by popularity level, volatility and duration."""
    return normalize_numeric_types(
        levels.popularity_profiles(TableFolder(spark, folder).facts())
    )


def rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of rating on votes, popularity and release year."""
    tables = TableFolder(spark, folder)
    return regression.rating_regression(tables.facts(), tables.movies())


def popularity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast popularity one step ahead for the latest 14 dates, training on earlier dates."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        outlook.forecast_popularity(tables.facts(), tables.movies())
    )


def list_exit_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each movie's probability of leaving the list for the 14 dates before the latest."""
    tables = TableFolder(spark, folder)
    return outlook.predict_list_exits(tables.facts(), tables.movies())


def genre_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre from the overview for held-out movies and movies without genre links."""
    tables = TableFolder(spark, folder)
    return suggest_genres(tables.movies(), tables.links())
