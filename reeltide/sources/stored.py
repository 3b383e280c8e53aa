"""A Parquet table with append and merge support.

Rewrites use Spark's dynamic partition overwrite: new files are staged and moved into place when the
job commits. A job can therefore read the partitions it overwrites, tasks can be retried, and a failed
job leaves the table unchanged. Only one writer per table is supported at a time.

The commit is not atomic: it takes two steps per partition. To detect a crash between them, each table
records its partition count. Partitions may become empty, but the count never decreases.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reeltide.operators.merging import anti_join, upsert
from reeltide.schemas import Table
from reeltide.session import run_together, get_shuffle_partitions
from reeltide.sources import files

MergeFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Tables without a partition column get a hidden one: the bucket number, or a constant for all rows.
BUCKET_COLUMN = "bucket"
_SCOPE_COLUMN, _WHOLE_TABLE = "scope", "all"


class MissingPartitionError(OSError):
    """Raised when a partition is missing and reading the table would silently return incomplete data."""


@dataclass(frozen=True)
class StoredTable:
    """Parquet storage for `table` at `path`, optionally registered in the catalog as `catalog_name`."""

    spark: SparkSession
    path: str
    table: Table
    catalog_name: str | None = None

    @property
    def location(self) -> str:
        """The directory to read the table from."""
        return (
            self.path
            if self._is_divided
            else f"{self.path}/{_SCOPE_COLUMN}={_WHOLE_TABLE}"
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. An unwritten table reads as empty."""
        self._ensure_whole()
        pattern = self.location
        if partitions is not None:
            pattern += f"/{self._partition_column}={{{','.join(map(str, partitions))}}}"
        if not files.exists(self.spark, pattern):
            return self.rows_of([]).limit(0)
        reader = self.spark.read.schema(self.table.ddl).option(
            "basePath", self.location
        )
        return reader.parquet(pattern).selectExpr(*self.table.columns)

    def count(self) -> int:
        return self.read().count()

    def rows_of(self, records: Sequence[dict]) -> DataFrame:
        """Create a DataFrame with the table's schema from a few Python records, such as job metrics."""
        return self.spark.sql(
            "SELECT inline(from_json(:records, :schema))",
            {
                "records": json.dumps(records, default=str),
                "schema": f"array<struct<{self.table.ddl}>>",
            },
        )

    def partitions(self) -> list[str]:
        """List the existing partition values from directory names, without scanning data."""
        self._ensure_whole()
        return [
            folder.rpartition("=")[2]
            for folder in files.list_matching_paths(self.spark, self._folder("*"))
        ]

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition values for `df`, or None if the table is neither partitioned nor bucketed."""
        return self._partitions_of(df) if self._is_divided else None

    def append(self, df: DataFrame) -> None:
        self._write(self._writer(df).mode("append"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is kept until all new rows are written."""
        self.rewrite(df, self.partitions())

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace each partition present in `df` as a unit, using dynamic partition overwrite."""
        self._write(
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )

    def rewrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Run `replace_partitions`, then truncate any of the given partitions that received no rows."""
        old_files = self._files_in(partitions)
        self.replace_partitions(df)
        # Only partitions that received no rows still have old files. Comparing listings avoids recomputing `df`.
        stale_partitions = {
            value for value, _ in old_files & self._files_in(partitions)
        }
        if stale_dirs := list(map(self._folder, stale_partitions)):
            empty_df = self.rows_of([]).drop(self._partition_column)
            run_together(
                self.spark,
                [
                    partial(empty_df.write.parquet, folder, "overwrite")
                    for folder in stale_dirs
                ],
            )
            self._sync_catalog()

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, key: Sequence[str] | None = None
    ) -> list[str] | None:
        """Overwrite the affected partitions with `merge_fn(existing, df, key)` and return their partition values.

        `key` defaults to the table's primary key.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions != []:
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), df, key or self.table.key)
            )
        return affected_partitions

    def upsert(self, df: DataFrame, key: Sequence[str] | None = None) -> None:
        """Insert the incoming rows, replacing any existing rows with the same key."""
        self.merge(df, upsert, key)

    def insert_absent(self, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table, without rewriting existing files."""
        self.append(anti_join(df, self.read(), self.table.key))

    def remove(self, keys: DataFrame) -> None:
        """Delete rows that match `keys` on all of its columns, rewriting only the affected partitions."""
        if affected := self._partitions_of(keys):
            self.rewrite(
                anti_join(
                    self.read(affected if self._is_divided else None),
                    keys,
                    keys.columns,
                ),
                affected,
            )

    def register(self) -> None:
        """Register the table in the catalog, or add missing columns to its existing entry.

        Subsequent writes keep the entry in sync. Raises FileExistsError if the name points to another location.
        """
        sql, name = self.spark.sql, self.catalog_name
        location = files.make_folder(self.spark, self.location)
        partition_col = self.table.partition
        layout_clause = (
            f"PARTITIONED BY ({partition_col})"
            if partition_col
            else "OPTIONS (recursiveFileLookup true)"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.table.ddl}) USING parquet {layout_clause}"
            " LOCATION {location} TBLPROPERTIES (folder = {location})",
            location=location,
        )
        if sql(f"SHOW TBLPROPERTIES {name} (folder)").first().value != location:
            raise FileExistsError(
                f"{name} is registered for another folder than {location}"
            )
        registered_cols = self.spark.table(name).columns
        for column, data_type in self.table.columns.items():
            if column not in registered_cols:
                sql(f"ALTER TABLE {name} ADD COLUMN {column} {data_type}")
        self._sync_catalog()

    @property
    def _is_divided(self) -> bool:
        return self._partition_column != _SCOPE_COLUMN

    @property
    def _partition_column(self) -> str:
        return self.table.partition or (
            BUCKET_COLUMN if self.table.buckets else _SCOPE_COLUMN
        )

    @property
    def _partition_value(self) -> Column:
        if self.table.buckets:
            return F.expr(
                f"pmod(xxhash64(bigint({self.table.key[0]})), {self.table.buckets})"
            )
        return (
            F.col(self.table.partition) if self.table.partition else F.lit(_WHOLE_TABLE)
        )

    @property
    def _count_file(self) -> str:
        return f"{self.path}/_partition_count"

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self._partition_column}={value}"

    def _files_in(self, partitions: Collection[str]) -> set[tuple[str, str]]:
        """Return a (partition value, file name) pair for each file in the given partitions."""
        partition_glob = self._folder(f"{{{','.join(partitions)}}}")
        split_paths = (
            path.split("/")
            for path in files.list_matching_paths(self.spark, f"{partition_glob}/*")
        )
        return {(folder.rpartition("=")[2], name) for *_, folder, name in split_paths}

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return sorted(
            str(value)
            for (value,) in df.select(self._partition_value).distinct().collect()
        )

    def _ensure_whole(self) -> None:
        """Recover missing partitions from an interrupted commit, or raise MissingPartitionError if unrecoverable."""
        if not files.exists(self.spark, self._count_file):
            return
        expected = int(files.read_bytes(self.spark, self._count_file) or 0)
        if files.count_matching(self.spark, self._folder("*")) >= expected:
            return
        for staged in files.list_matching_paths(
            self.spark, f"{self.path}/.spark-staging-*/{self._partition_column}=*"
        ):
            folder = self._folder(staged.rpartition("=")[2])
            if not files.exists(self.spark, folder):
                files.rename(self.spark, staged, folder)
        if (found := files.count_matching(self.spark, self._folder("*"))) < expected:
            raise MissingPartitionError(
                f"{self.path} has {found} partitions, but {self._count_file} records {expected}"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        columns = self.table.columns
        partition_col = self._partition_column
        df = df.selectExpr(
            *(f"cast({name} AS {columns[name]}) AS {name}" for name in columns)
        )
        df = df.withColumn(partition_col, self._partition_value)
        if self.table.buckets:
            df = df.hint("rebalance", partition_col)
        elif columns.get(partition_col) == "date":
            # Range partitioning writes one file for a typical date and splits a skewed date across tasks.
            df = df.repartitionByRange(
                get_shuffle_partitions(self.spark), partition_col, *self.table.key
            )
        return df.write.partitionBy(partition_col)

    def _write(self, writer: DataFrameWriter) -> None:
        self._ensure_whole()
        writer.parquet(self.path)
        partition_count = files.count_matching(self.spark, self._folder("*"))
        files.write_bytes(
            self.spark, self._count_file, str(partition_count).encode(), replace=True
        )
        self._sync_catalog()

    def _sync_catalog(self) -> None:
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            if self.table.partition:
                self.spark.sql(f"MSCK REPAIR TABLE {self.catalog_name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.catalog_name)
