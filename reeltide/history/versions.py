"""Reconstruct from raw data the attribute and genre link history that the stored tables do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import week_start
from reeltide.functions.numbers import rounded_mean
from reeltide.history.genre_lists import with_genre_name_as_of
from reeltide.history.payloads import parse_payloads, explode_genre_ids
from reeltide.history.readings import (
    parse_all_payloads,
    get_daily_snapshots,
    with_snapshot_date,
    get_latest_records,
    get_latest_payloads,
)
from reeltide.operators.reuse import broadcast_if_small, checkpoint
from reeltide.schemas import ATTRIBUTES


def build_attribute_history(movie_raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of movie attributes, with a validity period for each version.

    Changes are detected by hashing the attributes, and only rows that start a version are read again.
    Unchanged rows are first dropped within each week, so the window over a movie's full history
    processes only its changes plus one row per week, regardless of pull frequency.
    """
    hash_expr = f"unhex(sha2(to_json(struct({', '.join(ATTRIBUTES)})), 256)) AS digest"
    hashed_df = parse_all_payloads(movie_raw, ATTRIBUTES).selectExpr(
        "movie_id", "raw_id", "pulled_at", "snapshot_date", hash_expr
    )
    deduped_df = get_latest_records(hashed_df, ["movie_id", "pulled_at"])
    changes_df = _filter_changed_rows(
        _filter_changed_rows(deduped_df, f"movie_id, {week_start('snapshot_date')}"),
        "movie_id",
    )
    window_spec = "OVER (PARTITION BY movie_id ORDER BY pulled_at)"
    versions_df = changes_df.selectExpr(
        "raw_id",
        f"row_number() {window_spec} AS version_no",
        f"lead(pulled_at) {window_spec} AS valid_to",
    )
    history_df = parse_payloads(
        with_snapshot_date(movie_raw).join(broadcast_if_small(versions_df), "raw_id"),
        ATTRIBUTES,
    )
    return history_df.selectExpr(
        "movie_id", "version_no", "pulled_at AS valid_from", "valid_to", *ATTRIBUTES
    )


def replay_genre_links(movie_raw: DataFrame) -> DataFrame:
    """Reconstruct the movie-genre links that end-of-day refreshes would have accumulated, flagging current ones.

    Days without genres are filtered out last, because one of them may be the movie's latest snapshot.
    """
    return (
        get_daily_snapshots(movie_raw, ["genre_ids"])
        .selectExpr("movie_id", "snapshot_date", "explode_outer(genre_ids) AS genre_id")
        .groupBy("movie_id", "genre_id")
        .agg(
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("max(snapshot_date) AS last_date"),
        )
        .selectExpr(
            "*", "last_date = max(last_date) OVER (PARTITION BY movie_id) AS is_current"
        )
        .filter("genre_id IS NOT NULL")
    )


def stale_genre_links(
    movie_raw: DataFrame, links_df: DataFrame, genres_df: DataFrame
) -> DataFrame:
    """Find stored links that are absent from the movie's latest payload. A refresh never deletes them.

    Older payloads are parsed only for the few movies that have a stale link.
    """
    link_key = ["movie_id", "genre_id"]
    joined_df = links_df.join(get_latest_payloads(movie_raw, ["genre_ids"]), "movie_id")
    stale_df = checkpoint(
        joined_df.filter("NOT array_contains(genre_ids, genre_id)").select(link_key)
    )
    affected_raw_df = movie_raw.join(
        broadcast_if_small(stale_df.select("movie_id")), "movie_id", "left_semi"
    )
    last_listed_df = (
        explode_genre_ids(parse_all_payloads(affected_raw_df, ["genre_ids"]))
        .groupBy(link_key)
        .agg(F.expr("max(pulled_at) AS last_listed_at"))
    )
    return (
        stale_df.join(last_listed_df, link_key, "left")
        .join(genres_df, "genre_id", "left")
        .select(*link_key, "genre_name", "last_listed_at")
    )


def genre_trend_as_pulled(movie_raw: DataFrame, genre_raw: DataFrame) -> DataFrame:
    """Compute daily metrics per genre using point-in-time links and names instead of the current ones."""
    metrics_df = (
        explode_genre_ids(get_daily_snapshots(movie_raw, ["popularity", "genre_ids"]))
        .groupBy("genre_id", "snapshot_date")
        .agg(
            F.expr("count(*) AS movie_count"),
            F.expr(f"{rounded_mean('popularity')} AS avg_popularity"),
        )
    )
    return with_genre_name_as_of(metrics_df, genre_raw).select(
        "genre_id", "snapshot_date", "genre_name", "movie_count", "avg_popularity"
    )


def _filter_changed_rows(df: DataFrame, partition_by: str) -> DataFrame:
    previous_hash_expr = (
        f"lag(digest) OVER (PARTITION BY {partition_by} ORDER BY pulled_at)"
    )
    flagged_df = df.selectExpr(
        "*", f"digest IS DISTINCT FROM {previous_hash_expr} AS is_change"
    )
    return flagged_df.filter("is_change").drop("is_change")
