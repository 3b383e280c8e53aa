"""Time interval merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap: str,
    *sum_cols: str,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing `sum_cols`."""
    window = f"PARTITION BY {key_col} ORDER BY {start_col}"
    previous_max_end = f"max({end_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        df.selectExpr(
            "*", f"{start_col} - {previous_max_end} > {max_gap} AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window}) AS span_no")
        .groupBy(key_col, "span_no")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .drop("span_no")
    )
