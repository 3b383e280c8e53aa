"""Register the bronze, silver and gold layers in the Spark catalog so analysts can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reeltide.operators.merging import union_all
from reeltide.reports.star import VIEWS
from reeltide.schemas import BRONZE, SILVER
from reeltide.sources.files import make_folder
from reeltide.warehouse.layout import Warehouse

LAYERS = ("bronze", "silver", "gold")


def register(warehouse: Warehouse) -> None:
    """Create the layer databases and six tables if missing, and replace the five views. No data is modified."""
    spark = warehouse.spark
    for layer in LAYERS:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {warehouse.database(layer)} LOCATION {{location}}",
            location=make_folder(spark, f"{warehouse.root}/_catalog/{layer}"),
        )
    for table in (*BRONZE, *SILVER):
        warehouse.table(table).register()
    table_names = {table.name: warehouse.table(table).catalog_name for table in SILVER}
    for view, definition in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.database('gold')}.{view} AS {definition.format(**table_names)}"
        )


def relation_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every registered table and view, queried through the catalog."""
    relations = [(table.layer, table.name, "table") for table in (*BRONZE, *SILVER)]
    relations += [("gold", view, "view") for view in VIEWS]
    return union_all(
        [
            warehouse.spark.table(f"{warehouse.database(layer)}.{name}").selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS relation_name",
                f"'{kind}' AS kind",
                "count(*) AS row_count",
            )
            for layer, name, kind in relations
        ]
    )
