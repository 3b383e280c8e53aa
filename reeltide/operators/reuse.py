"""Checkpoint, broadcast and repartition helpers for reusing DataFrames in ways that tolerate executor loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.session import get_checkpoint_folder

MAX_BROADCAST_ROWS = 500_000


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint folder."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Spark cannot estimate the size of an aggregate, so it would shuffle the other side of a join
    before discovering that a broadcast was possible.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition across all cores before expensive work if there are fewer input files than cores.

    Large tables already have more files than the cluster has cores and are returned unchanged.
    Without partition columns, rows are distributed round-robin.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if 0 < len(df.inputFiles()) < num_cores
        else df
    )
