"""Shared helpers for plans."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegerType

from reeltide.schemas import Table
from reeltide.session import new_work_folder
from reeltide.sources.folder import TableFolder
from reeltide.warehouse.layout import Warehouse

_TYPE_CASTS = {IntegerType: "bigint", DecimalType: "double"}


def normalize_numeric_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to bigint and decimal columns to double, preserving row order."""
    casts = {field.name: _TYPE_CASTS.get(type(field.dataType)) for field in df.schema}
    return df.selectExpr(
        *(
            f"cast({name} AS {dtype}) AS {name}" if dtype else name
            for name, dtype in casts.items()
        )
    )


def clone_warehouse(source: TableFolder, tables: Collection[Table] = ()) -> Warehouse:
    """Create a warehouse with its own catalog prefix, seeded with copies of the given tables."""
    root = new_work_folder(source.spark)
    warehouse = Warehouse(source.spark, root, catalog_prefix=f"copy_{root[-12:]}_")
    warehouse.import_tables(source, tables)
    return warehouse
