"""Publish the standard analyst reports as Parquet, one folder per report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reeltide.reports import charts, genres, ratings, trends, turnover
from reeltide.session import run_together
from reeltide.sources.folder import StarSchema

PUBLISHED_REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "rolling_popularity": lambda star: trends.rolling_popularity(
        star.facts, star.movies
    ),
    "rank_change": lambda star: charts.rank_change(star.facts, star.movies),
    "genre_trend": lambda star: genres.genre_trend(star.facts, star.links, star.genres),
    "vote_correlation": lambda star: ratings.vote_correlation(star.facts),
    "popularity_volatility": lambda star: trends.popularity_volatility(
        star.facts, star.movies
    ),
    "new_entrants": lambda star: turnover.new_entrants(star.facts),
    "rating_by_decade": lambda star: ratings.rating_by_decade(star.facts, star.movies),
    "hidden_gems": lambda star: ratings.hidden_gems(star.facts, star.movies),
}


def publish(star: StarSchema, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite every report under `output_dir` and return DataFrames that read the written files.

    The star schema's files were listed when it was opened, so all reports see the same snapshot.
    """
    spark = star.facts.sparkSession

    def write_report(name: str) -> DataFrame:
        report = PUBLISHED_REPORTS[name](star)
        path = f"{output_dir}/{name}"
        report.write.mode("overwrite").parquet(path)
        return spark.read.schema(report.schema).parquet(path)

    return dict(
        zip(
            PUBLISHED_REPORTS,
            run_together(
                spark, [partial(write_report, name) for name in PUBLISHED_REPORTS]
            ),
        )
    )
