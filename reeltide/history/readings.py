"""Deduplicate the raw history to the latest payload per movie, or per movie and day.

Rows are deduplicated before parsing, which costs several times as much as comparing them. Partial
aggregation also reduces a heavily skewed movie key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.history.payloads import parse_payloads
from reeltide.operators.picking import first_per_key
from reeltide.operators.reuse import spread
from reeltide.schemas import ATTRIBUTES, MEASURES

# All rows in a pull share a timestamp, so ties are broken in favour of the last row loaded.
NEWEST_FIRST = "pulled_at DESC, raw_id DESC"
OLDEST_FIRST = "pulled_at, raw_id"
MOVIE_DAY_KEY = ["movie_id", "snapshot_date"]


def with_snapshot_date(raw_df: DataFrame) -> DataFrame:
    """Raw rows with their id as `raw_id` and their calendar day as `snapshot_date`."""
    return raw_df.selectExpr(
        "id AS raw_id", "* EXCEPT (id)", "cast(pulled_at AS date) AS snapshot_date"
    )


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key by `pulled_at`, using load order only to break ties."""
    return first_per_key(df, key, NEWEST_FIRST)


def keep_newest(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert incoming rows, keeping the latest per key. The merge is idempotent and order-independent."""
    return get_latest_records(stored.unionByName(incoming.select(stored.columns)), key)


def parse_all_payloads(movie_raw: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse the given fields from every raw row, including superseded rows."""
    return parse_payloads(with_snapshot_date(spread(movie_raw, F.col("id"))), fields)


def get_latest_payloads(movie_raw: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse the given fields from each movie's latest payload."""
    return parse_payloads(
        get_latest_records(with_snapshot_date(movie_raw), ["movie_id"]), fields
    )


def get_daily_snapshots(movie_raw: DataFrame, fields: Collection[str]) -> DataFrame:
    """Parse the given fields from the latest payload per movie and day."""
    return parse_payloads(
        get_latest_records(with_snapshot_date(movie_raw), MOVIE_DAY_KEY), fields
    )


def movie_master(movie_raw: DataFrame) -> DataFrame:
    """Return each movie's latest attributes, with the id and timestamp of the source row."""
    return get_latest_payloads(movie_raw, ATTRIBUTES).select(
        "movie_id", "raw_id", "pulled_at", *ATTRIBUTES
    )


def daily_snapshots(movie_raw: DataFrame) -> DataFrame:
    """Return one snapshot of the measures per movie and day, regardless of the number of pulls."""
    return get_daily_snapshots(movie_raw, MEASURES).select(
        *MOVIE_DAY_KEY, "raw_id", *MEASURES
    )


def catalogue_as_of(movie_raw: DataFrame, cutoff: Column) -> DataFrame:
    """Return each movie's latest record at or before `cutoff`, flagging movies that also appear later."""
    fields = ["title", "release_date", *MEASURES]
    is_within_cutoff = F.col("pulled_at") <= cutoff
    seen_later_df = (
        movie_raw.filter(~is_within_cutoff)
        .select("movie_id")
        .distinct()
        .selectExpr("*", "true AS seen_later")
    )
    return (
        get_latest_payloads(movie_raw.filter(is_within_cutoff), fields)
        .join(seen_later_df, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "raw_id",
            "pulled_at",
            *fields,
            "seen_later IS NOT NULL AS seen_later",
        )
    )
