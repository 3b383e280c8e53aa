"""Streaming monitors for first appearances, listing sessions, and load volume and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import hour_start
from reeltide.history.payloads import is_missing, format_invalid_fields, parse_payloads
from reeltide.history.readings import MOVIE_DAY_KEY, OLDEST_FIRST, with_snapshot_date
from reeltide.operators.merging import anti_join
from reeltide.operators.picking import first_per_key
from reeltide.operators.spans import merge_intervals
from reeltide.reports.star import filter_known_movies
from reeltide.schemas import ATTRIBUTES, MEASURES, MOVIE_BUCKETS, SCORE, Table
from reeltide.sources.files import staging
from reeltide.streaming.job import StreamJob

ENTRANT = Table(
    "entrant",
    {
        "movie_id": "bigint",
        "raw_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "title": "string",
        "popularity": SCORE,
        "is_new": "boolean",
    },
    key=("movie_id",),
    buckets=MOVIE_BUCKETS,
)

LISTING_SESSION = Table(
    "stay",
    {
        "movie_id": "bigint",
        "first_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
        "row_count": "bigint",
        "delivery_no": "bigint",
    },
    key=("movie_id", "first_seen_at"),
    buckets=MOVIE_BUCKETS,
)

HOURLY_LOAD = Table(
    "hourly_load",
    {
        "hour_start": "timestamp_ntz",
        "row_count": "bigint",
        "missing_title": "bigint",
        "missing_popularity": "bigint",
        "misfit_rows": "bigint",
    },
    key=("hour_start",),
)

# Longer than a day, so that a movie's rows from the same day always belong to the same session.
SESSION_GAP = "INTERVAL 36 HOURS"


class EntrantStream(StreamJob):
    """Tracks each movie's first appearance, flagging it as new if the fact table has no earlier snapshot."""

    name = "entrants"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(ENTRANT)
        existing = table.read(table.partitions_of(batch_df)).selectExpr(
            "movie_id", "(pulled_at, raw_id) AS held"
        )
        earliest = first_per_key(
            with_snapshot_date(batch_df), ENTRANT.key, OLDEST_FIRST
        ).join(existing, "movie_id", "left")
        with staging(self.spark) as stage:
            new_or_earlier = earliest.filter(
                "held IS NULL OR (pulled_at, raw_id) < held"
            )
            updates = stage(parse_payloads(new_or_earlier, ["title", "popularity"]))
            history = filter_known_movies(self.lookups.facts(), updates).groupBy(
                "movie_id"
            )
            enriched = updates.join(
                history.agg(F.expr("min(snapshot_date) AS tracked_since")),
                "movie_id",
                "left",
            )
            table.upsert(
                enriched.selectExpr(
                    "*", "coalesce(tracked_since >= snapshot_date, true) AS is_new"
                )
            )

    def result(self) -> DataFrame:
        entrants = self.warehouse.read(ENTRANT)
        return entrants.selectExpr(
            "movie_id", "pulled_at AS first_seen_at", "title", "popularity", "is_new"
        )


class ListingSessionStream(StreamJob):
    """Sessionizes each movie's appearances on the list. A late row can extend a session or merge two.

    Row counts are additive, so a micro-batch must not be applied twice. For idempotency, a movie's sessions
    are replaced together and record the last applied batch ID in `delivery_no`.
    """

    name = "stays"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table(LISTING_SESSION)
        daily_intervals = (
            with_snapshot_date(batch_df)
            .groupBy(MOVIE_DAY_KEY)
            .agg(
                F.expr("min(pulled_at) AS first_seen_at"),
                F.expr("max(pulled_at) AS last_seen_at"),
                F.expr("count(*) AS row_count"),
            )
        )
        with staging(self.spark) as stage:
            incoming = stage(daily_intervals.drop("snapshot_date"))
            existing = filter_known_movies(
                table.read(table.partitions_of(incoming)), incoming
            )
            already_applied = existing.filter(f"delivery_no = {batch_id}")
            intervals = anti_join(
                existing.drop("delivery_no").unionByName(incoming),
                already_applied,
                ["movie_id"],
            )
            sessions = merge_intervals(
                intervals,
                "movie_id",
                "first_seen_at",
                "last_seen_at",
                SESSION_GAP,
                "row_count",
            )
            table.upsert(
                stage(sessions.withColumn("delivery_no", F.lit(batch_id))),
                key=["movie_id"],
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(LISTING_SESSION).drop("delivery_no")


class LoadMonitorStream(StreamJob):
    """Counts rows and data quality issues per hour. The state store holds the totals; changed hours are upserted."""

    name = "load_monitor"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        fields = [*ATTRIBUTES, *MEASURES]
        return (
            parse_payloads(stream, fields)
            .groupBy(F.expr(f"{hour_start('pulled_at')} AS hour_start"))
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"count_if({is_missing('title')}) AS missing_title"),
                F.expr(f"count_if({is_missing('popularity')}) AS missing_popularity"),
                F.expr(f"count({format_invalid_fields(fields)}) AS misfit_rows"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging(self.spark) as stage:
            self.warehouse.table(HOURLY_LOAD).upsert(stage(batch_df))

    def result(self) -> DataFrame:
        return self.warehouse.read(HOURLY_LOAD)
