"""Materialized intermediate tables that survive executor loss, and skew-tolerant joins against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.operators.joining import salted_join
from reeltide.session import new_work_folder

# Broadcast threshold on a table's measured number of fixed-width values, equivalent to 8 MB.
MAX_BROADCAST_VALUES = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and read it back, so that it survives executor loss."""
    spark = df.sparkSession
    path = new_work_folder(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    """Check whether a materialized table is small enough to broadcast.

    Pass `values_per_row` if the table has array or string columns.
    """
    row_size = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_VALUES


def hint_if_small(df: DataFrame, values_per_row: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough."""
    return F.broadcast(df) if is_broadcastable(df, values_per_row) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    values_per_row: Column | None = None,
) -> DataFrame:
    """Join a DataFrame with a possibly skewed join key to a materialized lookup table with one row per key."""
    if is_broadcastable(lookup_df, values_per_row):
        return df.join(F.broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, how)
