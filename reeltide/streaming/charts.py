"""Streaming jobs that update daily charts as later API pulls revise earlier snapshots.

A revision can lower one movie's rank and promote any other, so the chart alone is not enough state.
Each job stores the latest snapshot per movie and date, partitioned by date, and recomputes only the
dates that a micro-batch may have affected.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.history.payloads import PAYLOAD_FIELDS
from reeltide.history.readings import MOVIE_DAY_KEY, get_daily_snapshots, keep_newest
from reeltide.operators.spans import merge_intervals
from reeltide.reports.charts import (
    daily_leaders,
    daily_movers,
    with_daily_rank,
    with_rank_change,
)
from reeltide.reports.genres import daily_figures
from reeltide.reports.star import filter_known_movies
from reeltide.schemas import MOVIE_BUCKETS, SCORE, Table
from reeltide.sources.files import staging
from reeltide.streaming.job import StreamJob

_READING = Table(
    "reading",
    {
        "movie_id": "bigint",
        "snapshot_date": "date",
        "raw_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "popularity": SCORE,
    },
    key=tuple(MOVIE_DAY_KEY),
    partition="snapshot_date",
)
_CHART_POSITION = Table(
    "place",
    {"snapshot_date": "date", "list_position": "int", "movie_id": "bigint"},
    key=("snapshot_date", "list_position"),
)


class ChartStream(StreamJob):
    """Merges each micro-batch into `readings`, then replaces the affected dates in `chart`."""

    readings: Table
    chart: Table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fields = [name for name in self.readings.columns if name in PAYLOAD_FIELDS]
        with staging(self.spark) as stage:
            incoming = stage(
                get_daily_snapshots(batch_df, fields).select(
                    *MOVIE_DAY_KEY, "raw_id", "pulled_at", *fields
                )
            )
            updated_dates = self.warehouse.table(self.readings).merge(
                incoming, self.merge_readings
            )
        if updated_dates:
            self.warehouse.table(self.chart).upsert(
                self.redo(updated_dates), key=["snapshot_date"]
            )

    def merge_readings(
        self, existing: DataFrame, incoming: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Merge existing and incoming snapshots for the affected dates, keeping the latest per key."""
        return keep_newest(existing, incoming, key)

    @abstractmethod
    def redo(self, dates: list[str]) -> DataFrame:
        """Recompute the chart for every date that updates to `dates` (sorted ascending) may affect."""

    def result(self) -> DataFrame:
        return self.warehouse.read(self.chart)


class TopTrendingStream(ChartStream):
    """Maintains the five most popular movies per day."""

    name = "top_trending"
    readings = _READING.extended({"title": "string"}, name="top_trending_reading")
    chart = _CHART_POSITION.extended(
        {"title": "string", "popularity": SCORE}, name="top_trending"
    )

    def redo(self, dates: list[str]) -> DataFrame:
        return daily_leaders(self.warehouse.table(self.readings).read(dates))


class BiggestMoversStream(ChartStream):
    """Maintains the three largest rank gains per day. Ranks are persisted, so only updated dates are re-ranked.

    Each movie's intervals of consecutive listed days are stored in `spells`. They identify the earlier
    partitions that hold the previous ranks, so all other earlier partitions can be pruned.
    """

    name = "biggest_movers"
    readings = _READING.extended(
        {"daily_rank": "bigint"}, name="biggest_movers_reading"
    )
    chart = _CHART_POSITION.extended(
        {"daily_rank": "bigint", "rank_change": "bigint"}, name="biggest_movers"
    )
    spells = Table(
        "biggest_movers_spell",
        {"movie_id": "bigint", "first_day": "date", "last_day": "date"},
        key=("movie_id", "first_day"),
        buckets=MOVIE_BUCKETS,
    )

    def merge_readings(
        self, existing: DataFrame, incoming: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        existing = existing.drop("daily_rank")
        return with_daily_rank(
            keep_newest(existing, incoming, key), like=existing.unionByName(incoming)
        )

    def redo(self, dates: list[str]) -> DataFrame:
        snapshots = self.warehouse.table(self.readings)
        intervals = self.warehouse.table(self.spells)
        intervals.merge(snapshots.read(dates), _merge_listing_intervals)

        start_date = f"DATE '{dates[0]}'"
        affected = [date for date in snapshots.partitions() if date >= dates[0]]
        history = filter_known_movies(
            intervals.read().filter(f"first_day < {start_date}"),
            snapshots.read(affected),
        )
        previous = history.groupBy("movie_id").agg(
            F.expr(f"least(max(last_day), {start_date} - 1) AS snapshot_date")
        )
        ranks = snapshots.read([*snapshots.partitions_of(previous), *affected]).select(
            *MOVIE_DAY_KEY, "daily_rank"
        )
        return daily_movers(
            with_rank_change(ranks).filter(f"snapshot_date >= {start_date}")
        )


class GenreTrendStream(ChartStream):
    """Maintains daily average popularity and movie count per genre, using each snapshot's own genre IDs."""

    name = "genre_trend"
    readings = _READING.extended(
        {"genre_ids": "array<bigint>"}, name="genre_trend_reading"
    )
    chart = Table(
        "genre_trend",
        {
            "genre_name": "string",
            "snapshot_date": "date",
            "avg_popularity": "decimal(18,2)",
            "movie_count": "bigint",
        },
        key=("genre_name", "snapshot_date"),
    )

    def redo(self, dates: list[str]) -> DataFrame:
        # Group snapshots with no matching genre under a null name, so that the upsert replaces every updated date.
        return daily_figures(
            self.warehouse.table(self.readings)
            .read(dates)
            .selectExpr("*", "explode_outer(genre_ids) AS genre_id")
            .join(self.lookups.genres(), "genre_id", "left")
            .groupBy(*MOVIE_DAY_KEY, "popularity", "genre_name")
            .agg(F.expr("int(count(*)) AS link_count"))
        )

    def result(self) -> DataFrame:
        return super().result().filter("genre_name IS NOT NULL")


def _merge_listing_intervals(
    spells: DataFrame, readings: DataFrame, key: Sequence[str]
) -> DataFrame:
    daily_intervals = readings.selectExpr(
        "movie_id", "snapshot_date AS first_day", "snapshot_date AS last_day"
    )
    return merge_intervals(
        spells.unionByName(daily_intervals),
        "movie_id",
        "first_day",
        "last_day",
        "INTERVAL 1 DAY",
    )
