"""Find raw rows that would fail a strict refresh if they were the latest, returning `raw_id` and `reasons`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.history.genre_lists import IS_COMPLETE, explode_entries
from reeltide.history.offers import IS_ACCEPTED, broken_rules
from reeltide.history.payloads import PAYLOAD_FIELDS, is_missing, format_invalid_fields
from reeltide.history.readings import parse_all_payloads, with_snapshot_date
from reeltide.operators.reuse import broadcast_if_small
from reeltide.schemas import ATTRIBUTES, MEASURES


def find_invalid_genre_lists(genre_raw: DataFrame) -> DataFrame:
    """Find genre lists with an incomplete entry or duplicate ids among their complete entries."""
    rules = {
        "incomplete_genre": f"bool_or(NOT {IS_COMPLETE})",
        "repeated_genre": f"count_if({IS_COMPLETE}) > count(DISTINCT if({IS_COMPLETE}, genre_id, NULL))",
    }
    validated_df = (
        explode_entries(with_snapshot_date(genre_raw))
        .groupBy("raw_id")
        .agg(F.expr(f"{broken_rules(rules)} AS reasons"))
    )
    return validated_df.filter(f"NOT {IS_ACCEPTED}")


def find_invalid_payloads(movie_raw: DataFrame, genre_ids_df: DataFrame) -> DataFrame:
    """Find movie rows with a missing title, an invalid attribute or measure, or a genre not in `genre_ids_df`."""
    rules = {
        "missing_title": is_missing("title"),
        "misfit_attribute": f"{format_invalid_fields(ATTRIBUTES)} IS NOT NULL",
        "misfit_measure": f"{format_invalid_fields(MEASURES)} IS NOT NULL",
    }
    known_genres_df = broadcast_if_small(
        genre_ids_df.selectExpr("genre_id", "true AS is_known")
    )
    genre_violations_expr = broken_rules(
        {"unknown_genre": "genre_id IS NOT NULL AND is_known IS NULL"}
    )
    return (
        parse_all_payloads(movie_raw, PAYLOAD_FIELDS)
        .selectExpr("raw_id", "genre_ids", f"{broken_rules(rules)} AS reasons")
        .selectExpr("raw_id", "reasons", "explode_outer(genre_ids) AS genre_id")
        .join(known_genres_df, "genre_id", "left")
        .selectExpr(
            "raw_id", f"explode(concat(reasons, {genre_violations_expr})) AS reason"
        )
        .groupBy("raw_id")
        .agg(F.expr("sort_array(collect_set(reason)) AS reasons"))
    )
