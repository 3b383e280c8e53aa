"""Warehouse storage layout: the six data tables plus the quarantine, audit and outbox tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from reeltide.history.offers import VERDICT_COLUMNS
from reeltide.operators.merging import union_all
from reeltide.schemas import (
    API_RESPONSES,
    GENRE_RAW,
    MOVIE,
    MOVIE_RAW,
    Table,
    movie_table,
)
from reeltide.session import run_together
from reeltide.sources.files import exists, read_bytes, write_bytes
from reeltide.sources.folder import TableFolder
from reeltide.sources.stored import StoredTable

# Raw rows carry lineage columns for their source response. Each load is one partition, so it appears atomically.
_STORAGE_SCHEMAS = {
    MOVIE_RAW: MOVIE_RAW.extended(
        {"batch_no": "bigint", "entry_no": "int", "load_no": "int"}, partition="load_no"
    ),
    GENRE_RAW: GENRE_RAW.extended(
        {"batch_no": "bigint", "page_number": "int", "load_no": "int"},
        partition="load_no",
    ),
}

FAILED_RESPONSE = API_RESPONSES.extended({"fault": "string"}, name="failed_response")

LOADED_PAGE = Table(
    "loaded_page",
    {
        "batch_no": "bigint",
        "source_endpoint": "string",
        "page_number": "int",
        "pulled_at": "timestamp_ntz",
        "row_count": "bigint",
    },
    key=API_RESPONSES.key,
)

LOADED_PULL = Table(
    "loaded_pull",
    {
        "batch_no": "bigint",
        "source_endpoint": "string",
        "pulled_at": "timestamp_ntz",
        "page_count": "bigint",
        "row_count": "bigint",
    },
    key=("batch_no", "source_endpoint"),
)

PAGE_LOAD_COUNT = Table(
    "page_load_count",
    {
        "pulled_at": "timestamp_ntz",
        "source_endpoint": "string",
        "page_number": "int",
        "row_count": "bigint",
        "movie_count": "bigint",
        "pull_rows": "bigint",
        "pull_pages": "bigint",
    },
    key=("pulled_at", "source_endpoint", "page_number"),
)

REJECTED_ROW = Table(
    "refused_row",
    {
        "run_no": "bigint",
        "table_name": "string",
        **VERDICT_COLUMNS,
        "offered_row": "string",
    },
    key=("run_no", "table_name", "raw_id", "offered_row"),
    partition="run_no",
)

QUARANTINED_ROW = Table(
    "set_aside_row",
    {"source_table": "string", "raw_id": "bigint", "reasons": "array<string>"},
    key=("source_table", "raw_id"),
)

REFRESH_LOG = Table(
    "refresh_log",
    {
        "run_no": "bigint",
        "is_rebuild": "boolean",
        "last_movie_row": "bigint",
        "last_genre_list": "bigint",
        "rows_set_aside": "bigint",
        "new_raw_rows": "bigint",
        "days": "array<date>",
        "follows_run": "bigint",
        "table_name": "string",
        "rows_before": "bigint",
        "rows_offered": "bigint",
        "rows_refused": "bigint",
        "rows_after": "bigint",
    },
    key=("run_no", "table_name"),
    partition="run_no",
)

QUALITY_GATE_REPORT = Table(
    "gate_report",
    {
        "rule_name": "string",
        "checked": "bigint",
        "violations": "bigint",
        "published": "boolean",
    },
    key=("rule_name",),
)

STAGE_COUNT = Table(
    "stage_count",
    {"run_no": "bigint", "stage": "string", "row_count": "bigint"},
    key=("run_no", "stage"),
)

DIGEST_CAPTION = Table(
    "digest_caption",
    {"snapshot_date": "date", "caption": "string"},
    key=("snapshot_date",),
)

OUTBOX = DIGEST_CAPTION.extended(
    {
        "leader_id": "bigint",
        "message_kind": "string",
        "photo_url": "string",
        "payload": "string",
    },
    name="outbox",
)


@dataclass(frozen=True)
class Warehouse(TableFolder):
    """A writable table folder. Tables that have not been written yet read as empty.

    When registered, its catalog databases are named after the layers, prefixed with `catalog_prefix`.
    """

    catalog_prefix: str = ""

    def table(self, table: Table) -> StoredTable:
        catalog_name = table.layer and f"{self.database(table.layer)}.{table.name}"
        return StoredTable(
            self.spark,
            self.path(table),
            _STORAGE_SCHEMAS.get(table) or self._current(table),
            catalog_name,
        )

    def database(self, layer: str) -> str:
        return f"{self.catalog_prefix}{layer}"

    def read(self, table: Table) -> DataFrame:
        table = self._current(table)
        return self.table(table).read().selectExpr(*table.columns)

    def row_counts(self, tables: Collection[Table]) -> dict[str, int]:
        """Return row counts keyed by table name, computed in a single query."""
        names_df = union_all(
            [self.read(table).selectExpr(f"'{table.name}' AS name") for table in tables]
        )
        return {table.name: 0 for table in tables} | dict(
            names_df.groupBy("name").count().collect()
        )

    def promoted_keys(self) -> list[str]:
        """Return the payload keys that have been promoted to columns of the movie table."""
        path = self._promoted_keys_file
        return (
            read_bytes(self.spark, path).decode().split()
            if exists(self.spark, path)
            else []
        )

    def record_promoted_keys(self, keys: Sequence[str]) -> None:
        write_bytes(
            self.spark, self._promoted_keys_file, "\n".join(keys).encode(), replace=True
        )

    def import_tables(self, source: TableFolder, tables: Collection[Table]) -> None:
        """Bootstrap the warehouse from existing tables. Fails before copying if any target table has rows."""
        existing = [table for table in tables if exists(self.spark, self.path(table))]
        non_empty = [table.name for table in existing if not self.read(table).isEmpty()]
        if non_empty:
            raise FileExistsError(f"{self.root} already holds {', '.join(non_empty)}")
        run_together(
            self.spark,
            [partial(self.import_rows, table, source.read(table)) for table in tables],
        )

    def import_rows(self, table: Table, df: DataFrame) -> None:
        """Append rows unchanged. Raw rows form one load and keep their ids, which must exceed the stored ids."""
        target = self.table(table)
        if table in _STORAGE_SCHEMAS:
            load_no = max(map(int, target.partitions()), default=-1) + 1
            missing_columns = [
                name
                for name in target.table.columns
                if name not in (*table.columns, "load_no")
            ]
            df = df.selectExpr(
                "*",
                f"{load_no} AS load_no",
                *(f"NULL AS {name}" for name in missing_columns),
            )
        target.append(df)

    @property
    def _promoted_keys_file(self) -> str:
        return f"{self.path(MOVIE)}/_promoted_keys"

    def _current(self, table: Table) -> Table:
        return movie_table(self.promoted_keys()) if table is MOVIE else table
