"""Upserts and related helpers for merging incoming rows into stored rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `incoming` into `stored` by key. Matched rows are fully replaced, even by null values.

    If every column is part of the key, there is nothing to update and the result is the distinct union.
    """
    incoming = incoming.select(stored.columns)
    if set(stored.columns) == set(key):
        return stored.union(incoming).distinct()
    return anti_join(stored, incoming, key).union(incoming)


def anti_join(left_df: DataFrame, right_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left_df` whose key does not occur in `right_df`."""
    return left_df.join(right_df.select(*key), list(key), "left_anti").select(
        left_df.columns
    )


def with_merge_outcome(
    after_df: DataFrame, before_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table as `inserted`, `updated` or `unchanged`."""
    values_expr = (
        f"struct({', '.join(name for name in after_df.columns if name not in key)})"
    )
    previous_values_df = before_df.dropDuplicates(list(key)).selectExpr(
        *key, f"{values_expr} AS _before"
    )
    return after_df.join(previous_values_df, list(key), "left").selectExpr(
        *after_df.columns,
        "CASE WHEN _before IS NULL THEN 'inserted'"
        f" WHEN _before <=> {values_expr} THEN 'unchanged' ELSE 'updated' END AS outcome",
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df)
    return result_df
