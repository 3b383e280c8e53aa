"""Feature engineering helpers for the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Popularity is heavy-tailed, so models use its logarithm. Negative values map to null.
LOG_POPULARITY_EXPR = "if(popularity >= 0, log1p(double(popularity)), NULL)"
# A standard deviation below this is rounding error, so the column is treated as constant.
EPSILON = 1e-12


def with_log_popularity(facts_df: DataFrame) -> DataFrame:
    """Filter to facts with non-negative popularity and add log1p(popularity) as `score`."""
    return facts_df.filter("popularity >= 0").selectExpr(
        "*", f"{LOG_POPULARITY_EXPR} AS score"
    )


def with_features(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Assemble the expressions into an MLlib `features` vector, replacing nulls with 0."""
    values_sql = ", ".join(f"coalesce(double({expr}), 0D)" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values_sql})")))
