"""Data quality checks and audits for the landing, bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.history import audits, responses, versions
from reeltide.operators.constraints import count_constraint_violations
from reeltide.operators.merging import union_all
from reeltide.plans.support import normalize_numeric_types, clone_warehouse
from reeltide.schemas import BRONZE, SILVER
from reeltide.sources.folder import TableFolder
from reeltide.warehouse.layout import PAGE_LOAD_COUNT


def check_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed pull's failed, repeated and skipped responses, and whether it would load."""
    return responses.pull_health(TableFolder(spark, folder).responses())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find required values that are missing from raw rows."""
    tables = TableFolder(spark, folder)
    return normalize_numeric_types(
        audits.find_missing_required_values(tables.movie_raw(), tables.genre_raw())
    )


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find payload values that do not fit their target column's type."""
    return audits.find_invalid_values(TableFolder(spark, folder).movie_raw())


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find movies with multiple raw rows in a day, and the row that deduplication keeps."""
    return audits.find_duplicate_snapshots(TableFolder(spark, folder).movie_raw())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing movies and genres that links or facts would reference after a refresh."""
    tables = TableFolder(spark, folder)
    return audits.find_missing_parents(
        tables.movie_raw(), tables.genre_raw(), tables.star()
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows violating each not-null, unique key and foreign key constraint on the six tables."""
    tables = TableFolder(spark, folder)
    return union_all(
        [
            count_constraint_violations(table, tables.read)
            for table in (*BRONZE, *SILVER)
        ]
    )


def page_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the number of raw rows loaded per pull and page to an audit table."""
    tables = TableFolder(spark, folder)
    audit_table = clone_warehouse(tables).table(PAGE_LOAD_COUNT)
    audit_table.overwrite(audits.page_load_counts(tables.movie_raw()))
    return normalize_numeric_types(audit_table.read())


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's late-arriving raw rows and measure their delay."""
    return audits.count_late_arriving_rows(TableFolder(spark, folder).movie_raw())


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types in source payloads, and when they were seen."""
    return audits.payload_key_profile(TableFolder(spark, folder).movie_raw())


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily mismatches between silver facts and raw snapshots."""
    tables = TableFolder(spark, folder)
    return audits.reconcile_layers(tables.movie_raw(), tables.facts())


def stale_genre_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored movie-genre links that the source no longer lists."""
    tables = TableFolder(spark, folder)
    return versions.stale_genre_links(
        tables.movie_raw(), tables.links(), tables.genres()
    )
