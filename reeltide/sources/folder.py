"""Read-only access to a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reeltide.schemas import (
    API_RESPONSES,
    GENRE,
    GENRE_RAW,
    MOVIE,
    MOVIE_DAILY_STAT,
    MOVIE_GENRE,
    MOVIE_RAW,
    Table,
)


class StarSchema(NamedTuple):
    """A snapshot of the four silver tables."""

    genres: DataFrame
    movies: DataFrame
    links: DataFrame
    facts: DataFrame


@dataclass(frozen=True)
class TableFolder:
    """A root directory with one Parquet file or subdirectory per table, named `<table>.parquet`."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, without schema inference."""
        return (
            self.spark.read.schema(table.ddl)
            .parquet(self.path(table))
            .selectExpr(*table.columns)
        )

    def responses(self) -> DataFrame:
        return self.read(API_RESPONSES)

    def movie_raw(self) -> DataFrame:
        return self.read(MOVIE_RAW)

    def genre_raw(self) -> DataFrame:
        return self.read(GENRE_RAW)

    def genres(self) -> DataFrame:
        return self.read(GENRE)

    def movies(self) -> DataFrame:
        return self.read(MOVIE)

    def links(self) -> DataFrame:
        return self.read(MOVIE_GENRE)

    def facts(self) -> DataFrame:
        return self.read(MOVIE_DAILY_STAT)

    def star(self) -> StarSchema:
        return StarSchema(self.genres(), self.movies(), self.links(), self.facts())
