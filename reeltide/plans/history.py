"""Queries over the raw (bronze) history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.history import genre_lists, readings, versions
from reeltide.plans.support import normalize_numeric_types
from reeltide.reports import charts
from reeltide.sources.folder import TableFolder


def movie_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's attributes from its latest payload."""
    return readings.movie_master(TableFolder(spark, folder).movie_raw())


def daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot for each movie and day."""
    return normalize_numeric_types(
        readings.daily_snapshots(TableFolder(spark, folder).movie_raw())
    )


def latest_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genres in the most recently pulled list."""
    return genre_lists.latest_genre_list(TableFolder(spark, folder).genre_raw())


def rank_change_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily ranks and rank changes from raw payloads, without requiring a refresh."""
    return normalize_numeric_types(
        charts.rank_change_from_raw(TableFolder(spark, folder).movie_raw())
    )


def catalogue_as_of(spark: SparkSession, folder: str, days_back: int = 14) -> DataFrame:
    """Return the source's movie catalogue as of `days_back` days before the latest pull."""
    movie_raw = TableFolder(spark, folder).movie_raw()
    as_of = movie_raw.selectExpr(
        f"max(pulled_at) - make_dt_interval({days_back})"
    ).scalar()
    return normalize_numeric_types(readings.catalogue_as_of(movie_raw, as_of))


def movie_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each movie's attributes with its validity period (SCD Type 2)."""
    return normalize_numeric_types(
        versions.build_attribute_history(TableFolder(spark, folder).movie_raw())
    )


def genre_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each genre was added, renamed or dropped."""
    return genre_lists.genre_name_history(TableFolder(spark, folder).genre_raw())


def genre_trend_as_pulled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily genre metrics using the genre links and names as of each day."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        versions.genre_trend_as_pulled(tables.movie_raw(), tables.genre_raw())
    )


def replay_genre_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return every genre link a nightly refresh would have stored, and when the source listed it."""
    return versions.replay_genre_links(TableFolder(spark, folder).movie_raw())
