"""New entrant, streak, churn and retention reports for the popular list. Dates with no snapshot are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import week_start
from reeltide.reports.star import MOVIE_WINDOW, aggregate_by_date


def new_entrants(facts: DataFrame) -> DataFrame:
    """Count the movies first listed on each date. Returning movies are not counted again."""
    first_seen = facts.groupBy("movie_id").agg(
        F.expr("min(snapshot_date) AS snapshot_date")
    )
    return (
        first_seen.groupBy("snapshot_date")
        .agg(F.expr("count(*) AS new_movies_today"))
        .orderBy("snapshot_date")
    )


def chart_streaks(facts: DataFrame) -> DataFrame:
    """Return each movie's streaks of consecutive snapshot dates, with their length and peak popularity."""
    # Gaps and islands: within a streak, `dates_after` falls as the row number rises, so their sum is constant.
    streak_id_expr = f"dates_after + row_number() OVER ({MOVIE_WINDOW})"
    return (
        facts.join(aggregate_by_date(facts), "snapshot_date")
        .selectExpr("*", f"{streak_id_expr} AS run")
        .groupBy("movie_id", "run")
        .agg(
            F.expr("min(snapshot_date) AS start_date"),
            F.expr("max(snapshot_date) AS end_date"),
            F.expr("count(*) AS days_listed"),
            F.expr("max(popularity) AS peak_popularity"),
            F.expr("min(dates_after) = 0 AS is_open"),
        )
        .drop("run")
    )


def list_churn(facts: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned movies per snapshot date, relative to the previous snapshot."""
    dates = aggregate_by_date(facts)
    status_counts = (
        facts.join(dates, "snapshot_date")
        .selectExpr(
            "dates_after",
            f"lag(dates_after) OVER ({MOVIE_WINDOW}) - dates_after AS gap",
        )
        .groupBy("dates_after")
        .agg(
            F.expr("count(*) AS listed_movies"),
            F.expr("count_if(gap IS NULL) AS new_movies"),
            F.expr("count_if(gap = 1) AS stayed_movies"),
            F.expr("count_if(gap > 1) AS returned_movies"),
        )
    )
    previous_counts = dates.selectExpr(
        "dates_after - 1 AS dates_after", "fact_count AS listed_before"
    )
    return (
        status_counts.join(dates, "dates_after")
        .join(previous_counts, "dates_after", "left")
        .selectExpr(
            "snapshot_date",
            *status_counts.columns[1:],
            "coalesce(listed_before, 0) - stayed_movies AS left_movies",
        )
    )


def entrant_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping movies by the week they were first listed."""
    return (
        facts.groupBy("movie_id")
        .agg(F.expr(f"collect_set({week_start('snapshot_date')}) AS weeks"))
        .selectExpr("weeks", "array_min(weeks) AS cohort_week")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", F.expr("datediff(week, cohort_week) DIV 7 AS weeks_since")
        )
        .agg(F.expr("count(*) AS listed_movies"))
        .selectExpr(
            "*", "max(listed_movies) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "listed_movies",
            "listed_movies / cohort_size AS retention",
        )
    )
