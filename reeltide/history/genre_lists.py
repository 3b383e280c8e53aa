"""Parse raw genre lists. An entry is *complete* if it has an integer id and a string name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions import json_values
from reeltide.history.readings import with_snapshot_date, get_latest_records
from reeltide.operators.ordering import RangePartitionedOrder
from reeltide.operators.reuse import checkpoint

IS_COMPLETE = "(genre_id IS NOT NULL AND genre_name IS NOT NULL)"


def get_latest_raw_list(genre_raw: DataFrame) -> DataFrame:
    """Return the most recently pulled list, even if it has no entries. Empty input returns no rows."""
    return (
        with_snapshot_date(genre_raw)
        .orderBy(["pulled_at", "raw_id"], ascending=False)
        .limit(1)
    )


def with_entries(lists_df: DataFrame) -> DataFrame:
    """Add an `entries` column with each payload's `genres` array, or null if there is no such array."""
    parsed_df = lists_df.selectExpr(
        "*", f"{json_values.parse_object('raw_payload', ['genres'])} AS document"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (document)", f"{json_values.as_array('document.genres')} AS entries"
    )


def explode_entries(lists_df: DataFrame) -> DataFrame:
    """Explode each list into one row per entry, including incomplete entries, and drop the payload."""
    entries_df = with_entries(lists_df).selectExpr(
        "*", "posexplode(entries) AS (position, entry)"
    )
    return entries_df.selectExpr(
        "* EXCEPT (raw_payload, entries, position)",
        "position + 1 AS entry_no",
        f"{json_values.as_integer(json_values.get_member('entry', 'id'))} AS genre_id",
        f"{json_values.as_text(json_values.get_member('entry', 'name'))} AS genre_name",
    )


def get_genre_names_per_list(lists_df: DataFrame) -> DataFrame:
    """Return one name per list and genre id, taken from the last complete entry for that id."""
    return (
        explode_entries(lists_df)
        .filter(IS_COMPLETE)
        .groupBy("raw_id", "pulled_at", "genre_id")
        .agg(F.expr("max_by(genre_name, entry_no) AS genre_name"))
    )


def latest_genre_list(genre_raw: DataFrame) -> DataFrame:
    """Return the genre lookup from the latest pull, with no fallback to older lists."""
    return get_genre_names_per_list(get_latest_raw_list(genre_raw)).select(
        "genre_id", "genre_name", "pulled_at"
    )


def genre_name_history(genre_raw: DataFrame) -> DataFrame:
    """Build a change log of genres added, renamed or dropped between consecutive usable lists."""
    names_df = checkpoint(
        get_genre_names_per_list(
            get_latest_records(with_snapshot_date(genre_raw), ["pulled_at"])
        )
    )
    lists_df = names_df.select("raw_id", "pulled_at").distinct()
    lists_df = checkpoint(
        RangePartitionedOrder.fit(names_df, "pulled_at", "raw_id").running_total(
            lists_df, "list_no"
        )
    )
    numbered_df = names_df.join(lists_df.drop("pulled_at"), "raw_id")
    previous_df = numbered_df.selectExpr(
        "list_no + 1 AS list_no", "genre_id", "genre_name AS old_name"
    )
    current_df = numbered_df.selectExpr("list_no", "genre_id", "genre_name AS new_name")
    change_kind_expr = "CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'renamed' END"
    return (
        previous_df.join(current_df, ["list_no", "genre_id"], "full")
        .filter("old_name IS DISTINCT FROM new_name")
        .join(lists_df, "list_no")
        .selectExpr(
            "genre_id",
            "pulled_at",
            f"{change_kind_expr} AS change_kind",
            "old_name",
            "new_name",
        )
    )


def with_genre_name_as_of(df: DataFrame, genre_raw: DataFrame) -> DataFrame:
    """Add the latest `genre_name` listed on or before each snapshot date. Expects one row per genre and day."""
    all_names_df = get_genre_names_per_list(with_snapshot_date(genre_raw)).selectExpr(
        "*", "cast(pulled_at AS date) AS snapshot_date"
    )
    genre_day_key = ["genre_id", "snapshot_date"]
    daily_names_df = get_latest_records(all_names_df, genre_day_key).select(
        *genre_day_key, "genre_name"
    )
    forward_fill_expr = (
        "last(genre_name, true) OVER (PARTITION BY genre_id ORDER BY snapshot_date)"
    )
    return (
        df.selectExpr("*", "true AS is_wanted")
        .unionByName(daily_names_df, allowMissingColumns=True)
        .selectExpr(*df.columns, "is_wanted", f"{forward_fill_expr} AS genre_name")
        .filter("is_wanted")
        .drop("is_wanted")
    )
