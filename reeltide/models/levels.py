"""Popularity levels adjusted for date effects and outliers, and clustering into popularity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.numbers import literal_array
from reeltide.models.features import EPSILON, with_log_popularity, with_features
from reeltide.operators.reuse import checkpoint
from reeltide.reports.star import aggregate_by_date


def day_effects(facts_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each date's multiplicative effect on all listed movies, by alternating means of log popularity.

    Facts are shuffled once, into one row per movie. Each iteration then scans those rows and
    returns one value per date.
    """
    scored_df = with_log_popularity(facts_df)
    days_df = aggregate_by_date(scored_df, "avg(score) AS day_mean").withColumnRenamed(
        "dates_after", "day"
    )
    day_means = [
        mean for _, mean in sorted(days_df.select("day", "day_mean").collect())
    ]
    movie_stats_df = checkpoint(
        scored_df.join(days_df, "snapshot_date")
        .groupBy("movie_id")
        .agg(F.expr("collect_list(day) AS days"), F.expr("avg(score) AS mean"))
    )

    def compute_mean_levels(effects: list[float]) -> DataFrame:
        total_effect_expr = f"aggregate(days, 0D, (total, day) -> total + {literal_array(effects, 'double')}[day])"
        movie_levels_df = movie_stats_df.selectExpr(
            "days", f"mean - {total_effect_expr} / size(days) AS level"
        )
        by_day = movie_levels_df.selectExpr("explode(days) AS day", "level").groupBy(
            "day"
        )
        return by_day.agg(F.expr("avg(level) AS mean_level"))

    levels_df = compute_mean_levels([0.0] * len(day_means))
    for _ in range(iterations - 1):
        levels_df = compute_mean_levels(
            [day_means[day] - level for day, level in sorted(levels_df.collect())]
        )
    return levels_df.join(days_df, "day").selectExpr(
        "snapshot_date", "fact_count", "exp(day_mean - mean_level) AS day_factor"
    )


def sustained_popularity(
    facts_df: DataFrame, cap: float = 1.5, iterations: int = 10
) -> DataFrame:
    """Compute each movie's mean popularity, iteratively capping daily values at `cap` times the current mean.

    A movie has one value per day, so all iterations run on its array after a single shuffle.
    """

    def build_mean_expr(value_expr: str) -> str:
        return f"aggregate(days, 0D, (total, day) -> total + {value_expr}) / size(days)"

    capped_mean_expr = build_mean_expr(f"least(day, {cap}D * level)")
    return (
        facts_df.filter("popularity >= 0")
        .groupBy("movie_id")
        .agg(F.expr("sort_array(collect_list(double(popularity))) AS days"))
        .selectExpr("*", f"{build_mean_expr('day')} AS avg_popularity")
        .selectExpr(
            "movie_id",
            "size(days) AS days_used",
            "avg_popularity",
            f"aggregate(array_repeat(0, {iterations}), avg_popularity, (level, _) -> {capped_mean_expr})"
            " AS sustained_popularity",
        )
    )


def popularity_profiles(
    facts_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster movies by mean and range of log popularity and by days listed. Profile 1 has the lowest mean."""
    movie_stats_df = checkpoint(
        with_log_popularity(facts_df)
        .groupBy("movie_id")
        .agg(
            F.expr("count(*) AS days_used"),
            F.expr("avg(score) AS level"),
            F.expr("max(score) - min(score) AS swing"),
        )
        .filter("days_used >= 2")
    )
    feature_exprs = ["level", "swing", "ln(days_used)"]
    moments = movie_stats_df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in feature_exprs)
    ).first()
    standardized_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D"
        for expr, (mean, stddev) in zip(feature_exprs, moments)
        if (stddev or 0) > EPSILON
    ]
    if not standardized_exprs:
        return movie_stats_df.selectExpr("*", "1 AS profile")

    features_df = with_features(movie_stats_df, standardized_exprs)
    clustered_df = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01)
        .fit(features_df)
        .transform(features_df)
    )
    sorted_clusters = sorted(
        clustered_df.groupBy("prediction").avg("level").collect(),
        key=lambda cluster: cluster[1],
    )
    cluster_ids = literal_array(
        (cluster.prediction for cluster in sorted_clusters), "int"
    )
    return clustered_df.selectExpr(
        *movie_stats_df.columns, f"array_position({cluster_ids}, prediction) AS profile"
    )
