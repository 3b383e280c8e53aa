"""Salted joins for skewed join keys."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.session import get_shuffle_partitions

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 1_000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of `left_df` to spread them across tasks.

    With P shuffle partitions, only the P most frequent keys can hold more than 1/P of the rows, so
    at most P keys are collected and broadcast. Finding them takes an extra scan of `left_df`,
    unless `counts` already provides the row `count` for each key.
    """
    spark = left_df.sparkSession
    partitions = get_shuffle_partitions(spark)
    key_hash = F.xxhash64(*key)
    counts = left_df.groupBy(*key).count() if counts is None else counts
    frequent_keys_df = counts.filter(F.col("count") > ROWS_PER_SALT).select(
        key_hash, "count"
    )
    hot_keys = frequent_keys_df.orderBy(F.desc("count")).take(partitions)
    if not hot_keys:
        return left_df.join(right_df, list(key), how)

    salt_counts = [
        {"_hot_key": hashed, "_parts": min(count // ROWS_PER_SALT + 1, partitions)}
        for hashed, count in hot_keys
    ]
    hot_keys_df = spark.sql(
        "SELECT inline(from_json(:parts, 'array<struct<_hot_key: bigint, _parts: bigint>>'))",
        {"parts": json.dumps(salt_counts)},
    )
    num_salts = F.coalesce("_parts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hot_key"), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = with_salt(left_df, F.pmod(F.xxhash64(*left_df.columns), num_salts))
    replicated_df = with_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
