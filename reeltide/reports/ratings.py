"""Reports on ratings and votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import decade
from reeltide.functions.numbers import correlation, rounded_ratio
from reeltide.operators.ordering import RangePartitionedOrder
from reeltide.operators.picking import top_k
from reeltide.operators.reuse import checkpoint
from reeltide.reports.star import MOVIE_WINDOW, get_latest_facts, with_title

GEM_RATING = 7.0


def vote_correlation(facts: DataFrame) -> DataFrame:
    """Return one row with the correlation of vote count and rating over all facts (null if undefined)."""
    rated_df = facts.filter("vote_count IS NOT NULL AND vote_average IS NOT NULL")
    return rated_df.selectExpr(
        "double(vote_count) AS votes", "double(vote_average) AS rating"
    ).selectExpr(
        f"round({correlation('votes', 'rating')}, 4) AS vote_count_vs_avg_correlation"
    )


def rating_by_decade(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count and mean rating per release decade, weighting the mean by each movie's rated days."""
    movie_totals_df = facts.groupBy("movie_id").agg(
        F.expr("sum(vote_average) AS total"),
        F.expr("count(vote_average) AS rated_days"),
    )
    return (
        movie_totals_df.join(_with_decade(movies), "movie_id")
        .groupBy("decade")
        .agg(
            F.expr("count(*) AS movie_count"),
            F.expr(f"{rounded_ratio('sum(total)', 'sum(rated_days)')} AS avg_rating"),
        )
        .orderBy(F.desc("decade"))
    )


def top_rated_by_decade(facts: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` movies per release decade by latest rating, breaking ties by higher vote count."""
    rated_df = (
        get_latest_facts(facts)
        .filter("vote_average IS NOT NULL")
        .join(_with_decade(movies), "movie_id")
    )
    top_rated_df = top_k(
        rated_df,
        k,
        "vote_average DESC, vote_count DESC NULLS LAST, movie_id",
        ["decade"],
    )
    return top_rated_df.select(
        "decade", "list_position", "movie_id", "title", "vote_average", "vote_count"
    )


def vote_count_quartiles(facts: DataFrame) -> DataFrame:
    """Return each movie's latest fact with its exact vote count quartile. Ties can fall in different quartiles."""
    latest_df = checkpoint(get_latest_facts(facts))
    return RangePartitionedOrder.fit(latest_df, "vote_count", "movie_id").ntile(
        latest_df, "vote_count_quartile", 4
    )


def hidden_gems(
    facts: DataFrame, movies: DataFrame, min_rating: float = GEM_RATING
) -> DataFrame:
    """Find highly rated movies in the lowest vote count quartile, sorted by descending rating."""
    filtered_df = vote_count_quartiles(facts).filter(
        f"vote_count_quartile = 1 AND vote_average >= {min_rating}"
    )
    with_title_df = with_title(
        filtered_df.select("movie_id", "vote_average", "vote_count"), movies
    )
    return with_title_df.orderBy(F.desc("vote_average"), "movie_id")


def vote_growth(facts: DataFrame) -> DataFrame:
    """Compute the change, possibly negative, between each movie's consecutive non-null vote counts."""
    lag_expr = (
        f"lag(struct(snapshot_date, vote_count, vote_average)) OVER ({MOVIE_WINDOW})"
    )
    return (
        facts.filter("vote_count IS NOT NULL")
        .selectExpr("*", f"{lag_expr} AS previous")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "movie_id",
            "snapshot_date",
            "previous.snapshot_date AS previous_date",
            "bigint(vote_count) - previous.vote_count AS votes_gained",
            "votes_gained / datediff(snapshot_date, previous_date) AS votes_per_day",
            "vote_average - previous.vote_average AS rating_change",
        )
    )


def _with_decade(movies: DataFrame) -> DataFrame:
    released_df = movies.filter("release_date IS NOT NULL")
    return released_df.selectExpr(
        "movie_id", "title", f"{decade('release_date')} AS decade"
    )
