"""Top-k selection per group and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_k(
    df: DataFrame,
    k: int,
    order_by: str,
    partition_by: Sequence[str] = (),
    rank_col: str = "list_position",
) -> DataFrame:
    """Return the first `k` rows of each group by the SQL ordering `order_by`, numbered from 1 in `rank_col`.

    Spark plans a filter on `row_number` as a limit on both sides of the shuffle, so a task emits
    at most `k` rows per group, regardless of the group's size.
    """
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS {rank_col}"
    )
    return ranked_df.filter(f"{rank_col} <= {k}")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Its nulls are never filled from other rows."""
    return top_k(df, 1, order_by, key, "_position").drop("_position")
