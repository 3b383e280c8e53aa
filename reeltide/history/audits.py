"""Data quality audits on the raw history: constraint violations and load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions import json_values
from reeltide.functions.dates import whole_seconds
from reeltide.history.genre_lists import explode_entries, get_latest_raw_list
from reeltide.history.offers import movie_verdicts, offer_genres, offer_links
from reeltide.history.payloads import PAYLOAD_FIELDS, is_missing
from reeltide.history.readings import (
    MOVIE_DAY_KEY,
    parse_all_payloads,
    daily_snapshots,
    with_snapshot_date,
    get_latest_records,
)
from reeltide.operators.constraints import find_orphaned_keys
from reeltide.operators.merging import union_all
from reeltide.operators.ordering import RangePartitionedOrder
from reeltide.operators.reuse import broadcast_if_small, checkpoint, spread
from reeltide.schemas import MEASURES
from reeltide.sources.folder import StarSchema


def find_missing_required_values(
    movie_raw: DataFrame, genre_raw: DataFrame
) -> DataFrame:
    """Find movies without a title and genre entries without an id or name, flagging those a refresh would use."""
    missing_titles_df = (
        parse_all_payloads(movie_raw, ["title"])
        .filter(is_missing("title"))
        .selectExpr(
            "'movie_raw' AS source_table",
            "raw_id",
            "0 AS entry_no",
            "'title' AS field_name",
        )
    )
    presence_checks = ", ".join(
        f"'{key}', {json_values.is_present(json_values.get_member('entry', key))}"
        for key in ("id", "name")
    )
    incomplete_genres_df = (
        explode_entries(with_snapshot_date(genre_raw))
        .selectExpr(
            "raw_id",
            "entry_no",
            f"explode(map({presence_checks})) AS (field_name, is_present)",
        )
        .filter("NOT is_present")
        .selectExpr("'genre_raw' AS source_table", "raw_id", "entry_no", "field_name")
    )
    return _flag_latest(
        missing_titles_df,
        get_latest_records(with_snapshot_date(movie_raw), ["movie_id"]),
    ).unionByName(_flag_latest(incomplete_genres_df, get_latest_raw_list(genre_raw)))


def find_invalid_values(movie_raw: DataFrame) -> DataFrame:
    """Find payload values that are invalid for their target column type, including in superseded rows."""
    stack_args = ", ".join(f"'{field}', {field}_misfit" for field in PAYLOAD_FIELDS)
    return (
        parse_all_payloads(movie_raw, PAYLOAD_FIELDS)
        .selectExpr(
            "raw_id",
            "movie_id",
            f"stack({len(PAYLOAD_FIELDS)}, {stack_args}) AS (field_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
        .select("raw_id", "field_name", "movie_id", "bad_value")
    )


def find_duplicate_snapshots(movie_raw: DataFrame) -> DataFrame:
    """Find movies with multiple rows in a day, flagging conflicting payloads in that day's latest pull.

    Counting needs only keys and timestamps. Payloads are compared only when rows tie on the latest `pulled_at`.
    """
    pull_key = [*MOVIE_DAY_KEY, "pulled_at"]
    pull_counts_df = (
        with_snapshot_date(movie_raw)
        .groupBy(pull_key)
        .agg(F.expr("count(*) AS pull_rows"), F.expr("max(raw_id) AS last_id"))
    )
    duplicates_df = checkpoint(
        pull_counts_df.groupBy(MOVIE_DAY_KEY)
        .agg(
            F.expr("sum(pull_rows) AS row_count"),
            F.expr("count(*) AS pull_count"),
            F.expr("max_by(pull_rows, pulled_at) AS tied_rows"),
            F.expr("max_by(last_id, pulled_at) AS winner_id"),
            F.expr("max(pulled_at) AS pulled_at"),
        )
        .filter("row_count > 1")
    )
    tied_keys_df = broadcast_if_small(
        duplicates_df.filter("tied_rows > 1").select(pull_key)
    )
    tied_payloads = (
        with_snapshot_date(movie_raw)
        .join(tied_keys_df, pull_key, "left_semi")
        .groupBy(MOVIE_DAY_KEY)
    )
    conflict_flags_df = tied_payloads.agg(
        F.expr("min(raw_payload) <> max(raw_payload) AS is_ambiguous")
    )
    return (
        duplicates_df.drop("pulled_at")
        .join(conflict_flags_df, MOVIE_DAY_KEY, "left")
        .fillna(False, "is_ambiguous")
    )


def find_missing_parents(
    movie_raw: DataFrame, genre_raw: DataFrame, stored: StarSchema
) -> DataFrame:
    """Find foreign keys in stored or incoming links and facts that would have no movie or genre after a refresh."""
    incoming_movies = movie_verdicts(movie_raw)
    movie_keys_df = incoming_movies.keys_afterwards(stored.movies)
    genre_keys_df = offer_genres(genre_raw).keys_afterwards(stored.genres)
    links_df = stored.links.unionByName(offer_links(incoming_movies).accepted())
    facts_df = stored.facts.select(MOVIE_DAY_KEY).unionByName(
        with_snapshot_date(movie_raw).select(MOVIE_DAY_KEY)
    )
    foreign_key_rules = {
        "link_movie": (links_df, movie_keys_df, "movie_id"),
        "link_genre": (links_df, genre_keys_df, "genre_id"),
        "fact_movie": (facts_df, movie_keys_df, "movie_id"),
    }
    return union_all(
        [
            find_orphaned_keys(child_df.distinct(), parent_df, [key]).selectExpr(
                f"'{rule}' AS rule_name",
                f"{key} AS parent_id",
                "row_count AS child_rows",
            )
            for rule, (child_df, parent_df, key) in foreign_key_rules.items()
        ]
    )


def page_load_counts(movie_raw: DataFrame) -> DataFrame:
    """Count the rows and distinct movies loaded per page, along with the totals for each pull."""
    pull_key = ["pulled_at", "source_endpoint"]
    page_counts_df = movie_raw.groupBy(*pull_key, "page_number").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT movie_id) AS movie_count"),
    )
    pull_counts_df = movie_raw.groupBy(pull_key).agg(
        F.expr("count(*) AS pull_rows"),
        F.expr("count(DISTINCT page_number) AS pull_pages"),
    )
    return page_counts_df.join(pull_counts_df, pull_key)


def count_late_arriving_rows(movie_raw: DataFrame) -> DataFrame:
    """For each pull date, count the rows loaded after a newer pull and report their maximum delay."""
    pull_times_df = movie_raw.select("id", "pulled_at")
    return (
        RangePartitionedOrder.fit(pull_times_df, "id", "id")
        .running_max(pull_times_df, "newest_so_far", "pulled_at")
        .groupBy(F.expr("cast(pulled_at AS date) AS pull_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(newest_so_far > pulled_at) AS late_rows"),
            F.expr(
                f"{whole_seconds('max(newest_so_far - pulled_at)')} AS max_delay_seconds"
            ),
        )
    )


def payload_key_profile(movie_raw: DataFrame) -> DataFrame:
    """Return the row count and first and last seen timestamps for each top-level payload key and JSON type."""
    members_expr = json_values.parse_members("raw_payload")
    return (
        spread(movie_raw, F.col("id"))
        .selectExpr("pulled_at", f"{members_expr} AS members")
        .selectExpr("pulled_at", "explode(members) AS (key_name, value)")
        .groupBy("key_name", F.expr(f"{json_values.json_type('value')} AS json_type"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(pulled_at) AS first_seen"),
            F.expr("max(pulled_at) AS last_seen"),
        )
    )


def reconcile_layers(movie_raw: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Reconcile stored facts with raw snapshots, counting equal, differing and unmatched rows per day."""
    measures_expr = f"struct({', '.join(MEASURES)})"
    stored_df = facts_df.selectExpr(*MOVIE_DAY_KEY, f"{measures_expr} AS stored")
    raw_df = daily_snapshots(movie_raw).selectExpr(
        *MOVIE_DAY_KEY, f"{measures_expr} AS raw"
    )
    return (
        stored_df.join(raw_df, MOVIE_DAY_KEY, "full")
        .groupBy("snapshot_date")
        .agg(
            F.expr("count_if(raw IS NULL) AS stored_only"),
            F.expr("count_if(stored IS NULL) AS raw_only"),
            F.expr("count_if(stored = raw) AS same_rows"),
            F.expr("count_if(stored <> raw) AS different_rows"),
        )
    )


def _flag_latest(violations_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    flags_df = latest_df.selectExpr("raw_id", "true AS is_newest")
    return violations_df.join(flags_df, "raw_id", "left").selectExpr(
        *violations_df.columns, "is_newest IS NOT NULL AS is_newest"
    )
