"""Queries that validate a `Table`'s constraints, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.operators.merging import anti_join, union_all
from reeltide.schemas import Table


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return _count_by(df, key).filter("row_count > 1")


def find_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the non-null foreign keys with no matching parent row, with their child `row_count`.

    Aggregating before the join leaves one row per key, so a parent with many children causes no skew.
    """
    return anti_join(_count_by(child_df.dropna(subset=list(key)), key), parent_df, key)


def count_constraint_violations(
    table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return one row per table constraint, with the number of rows that violate it."""
    df = read_table(table)
    required_cols = [*table.key, *table.required]
    null_counts_df = df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in required_cols)
    )
    key_checks = [("unique", table.key, find_duplicate_keys(df, table.key))] + [
        (
            "has_parent",
            parent.key,
            find_orphaned_keys(df, read_table(parent), parent.key),
        )
        for parent in table.parents
    ]
    violation_count_dfs = [
        null_counts_df.unpivot(
            [], required_cols, "column_names", "violations"
        ).withColumn("rule_name", F.lit("not_null")),
        *(
            invalid_keys_df.selectExpr(
                f"'{rule}' AS rule_name",
                f"'{', '.join(key)}' AS column_names",
                "coalesce(sum(row_count), 0) AS violations",
            )
            for rule, key, invalid_keys_df in key_checks
        ),
    ]
    return union_all(violation_count_dfs).selectExpr(
        f"'{table.name}' AS table_name", "rule_name", "column_names", "violations"
    )


def _count_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.expr("count(*) AS row_count"))
