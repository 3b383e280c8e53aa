"""Incrementally merge raw rows into the four silver tables, regardless of arrival order.

State tables track the raw row that each movie and fact last came from, so a late-arriving row never
overwrites a newer one. If a movie's latest payload is rejected, the movie is deleted along with its links
and facts, which stay in the state tables until a newer, valid payload restores them. A movie that was
stored before the stream first saw it is never deleted, since the stream could not restore its history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.history.offers import (
    IS_ACCEPTED,
    VERDICT_COLUMNS,
    Offer,
    offer_facts,
    offer_genres,
    offer_links,
    offer_movies,
)
from reeltide.history.readings import keep_newest
from reeltide.operators.merging import anti_join
from reeltide.reports.star import filter_known_movies
from reeltide.schemas import (
    MEASURES,
    MOVIE,
    MOVIE_BUCKETS,
    MOVIE_DAILY_STAT,
    MOVIE_GENRE,
    Table,
)
from reeltide.session import run_together
from reeltide.sources.files import staging
from reeltide.streaming.job import StreamJob
from reeltide.warehouse.refresh import quarantine_outside_a_run, staged_offers

MOVIE_VERSION = Table(
    "movie_version",
    {
        "movie_id": "bigint",
        "raw_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "is_inherited": "boolean",
        "is_stored": "boolean",
        # Whether this version deleted or restored the movie. Lets a replayed micro-batch reapply the change.
        "is_turn": "boolean",
    },
    key=MOVIE.key,
    buckets=MOVIE_BUCKETS,
)
FACT_VERSION = MOVIE_DAILY_STAT.extended(
    VERDICT_COLUMNS, name="fact_version", layer=None
)
ACCEPTED_LINK = MOVIE_GENRE.extended({}, name="accepted_link", layer=None)


class RefreshStream(StreamJob):
    """Keeps the silver tables in sync with the raw rows, tolerating out-of-order and duplicate delivery."""

    name = "refresh"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.warehouse.table
        run_parallel = partial(run_together, self.spark)
        with staging(self.spark) as stage:
            genres, movies, incoming_facts = staged_offers(
                stage,
                offer_genres(self.lookups.genre_raw()),
                offer_movies(batch_df, self.warehouse.promoted_keys()),
                offer_facts(batch_df),
            )
            buckets, days = run_parallel(
                [
                    partial(
                        table(MOVIE_VERSION).merge, movies.rows, self._newest_versions
                    ),
                    partial(
                        table(FACT_VERSION).merge, incoming_facts.rows, keep_newest
                    ),
                ]
            )
            versions = stage(
                filter_known_movies(table(MOVIE_VERSION).read(buckets), movies.rows)
            )
            latest_rows, status_changes = run_parallel(
                [
                    partial(stage, movies.rows.join(versions, "raw_id", "left_semi")),
                    partial(
                        stage,
                        versions.filter("is_turn").join(
                            movies.rows, "raw_id", "left_semi"
                        ),
                    ),
                ]
            )
            latest_movies = movies.with_rows(latest_rows)
            stored_ids = versions.filter("is_stored").select("movie_id")

            facts = Offer(
                MOVIE_DAILY_STAT,
                filter_known_movies(table(FACT_VERSION).read(days), versions),
            )
            if has_status_changes := not status_changes.isEmpty():
                # Outside this batch's date partitions, only facts of deleted or restored movies can change.
                other_day_facts = (
                    table(FACT_VERSION)
                    .read()
                    .filter(~F.col("snapshot_date").cast("string").isin(days))
                )
                affected_facts = stage(
                    filter_known_movies(other_day_facts, status_changes)
                )
                facts = facts.with_rows(facts.rows.unionByName(affected_facts))
                days = sorted(
                    {*days, *table(FACT_VERSION).partitions_of(affected_facts)}
                )

            links = offer_links(latest_movies).requiring(
                genres, self.warehouse.genres()
            )
            links, facts = staged_offers(
                stage,
                links.requiring(latest_movies, stored_ids),
                facts.requiring(latest_movies, stored_ids),
            )

            # Preserve referential integrity: write parent rows first and delete them last.
            run_parallel(
                [
                    partial(table(offer.table).upsert, offer.accepted())
                    for offer in (genres, latest_movies)
                ]
            )
            run_parallel(
                [
                    partial(self._store_links, links, stored_ids, buckets),
                    partial(self._store_facts, facts, days),
                    partial(
                        quarantine_outside_a_run,
                        self.warehouse,
                        genres,
                        movies,
                        links,
                        facts,
                    ),
                ]
            )
            if has_status_changes:
                for target in (MOVIE_GENRE, MOVIE):
                    table(target).remove(
                        status_changes.filter("NOT is_stored").select("movie_id")
                    )

    def result(self) -> DataFrame:
        enriched_facts = self.warehouse.facts().join(
            self.warehouse.movies(), "movie_id"
        )
        return enriched_facts.select(
            "movie_id",
            "snapshot_date",
            *MEASURES,
            "title",
            "release_date",
            "poster_path",
        )

    def _newest_versions(
        self, existing: DataFrame, incoming: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        stored_movies = self.warehouse.movies().selectExpr(
            "movie_id", "true AS is_present"
        )
        updates = (
            incoming.selectExpr(
                "movie_id", "raw_id", "pulled_at", f"{IS_ACCEPTED} AS is_accepted"
            )
            .join(
                existing.selectExpr("movie_id", "struct(*) AS held"), "movie_id", "left"
            )
            .filter(
                "held IS NULL OR (pulled_at, raw_id) > (held.pulled_at, held.raw_id)"
            )
            .join(stored_movies, "movie_id", "left")
            .selectExpr(
                "*", "coalesce(held.is_inherited, is_present, false) AS is_inherited"
            )
            .selectExpr("*", "is_accepted OR is_inherited AS is_stored")
            .selectExpr("*", "coalesce(is_stored <> held.is_stored, false) AS is_turn")
        )
        return keep_newest(existing, updates, key)

    def _store_links(
        self, links: Offer, stored_movies: DataFrame, buckets: list[str]
    ) -> None:
        link_state = self.warehouse.table(ACCEPTED_LINK)
        link_state.insert_absent(links.accepted())
        self.warehouse.table(MOVIE_GENRE).insert_absent(
            filter_known_movies(link_state.read(buckets), stored_movies)
        )

    def _store_facts(self, facts: Offer, days: list[str]) -> None:
        table = self.warehouse.table(MOVIE_DAILY_STAT)
        unchanged = anti_join(table.read(days), facts.rows, MOVIE_DAILY_STAT.key)
        table.rewrite(unchanged.unionByName(facts.accepted()), days)
