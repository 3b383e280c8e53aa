"""Approximate reports built on mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.operators.reuse import checkpoint
from reeltide.reports.ratings import GEM_RATING
from reeltide.reports.star import get_latest_facts, with_title

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def popularity_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate each day's p50, p90 and p99 popularity, which are robust to a few outliers."""
    quantiles_expr = f"percentile_approx(double(popularity), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        facts.groupBy("snapshot_date")
        .agg(
            F.expr("count(popularity) AS value_count"),
            F.expr(f"{quantiles_expr} AS levels"),
        )
        .selectExpr(
            "snapshot_date",
            "value_count",
            "levels[0] AS p50",
            "levels[1] AS p90",
            "levels[2] AS p99",
        )
    )


def hidden_gems(
    facts: DataFrame, movies: DataFrame, min_rating: float = GEM_RATING
) -> DataFrame:
    """Find highly rated movies with a vote count at or below the approximate lower quartile.

    A single cutoff ensures that movies with equal vote counts are treated the same.
    """
    latest_df = checkpoint(
        get_latest_facts(facts).select("movie_id", "vote_average", "vote_count")
    )
    (cutoff,) = latest_df.selectExpr(
        f"percentile_approx(vote_count, 0.25, {QUANTILE_ACCURACY})"
    ).first()
    filtered_df = latest_df.withColumn("vote_cutoff", F.lit(cutoff).cast("int")).filter(
        f"vote_count <= vote_cutoff AND vote_average >= {min_rating}"
    )
    return with_title(filtered_df, movies)
