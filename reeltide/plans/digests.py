"""Digests and published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltide.operators.merging import union_all
from reeltide.plans.support import clone_warehouse
from reeltide.reports import digest
from reeltide.session import new_work_folder
from reeltide.sources.folder import TableFolder
from reeltide.warehouse.layout import DIGEST_CAPTION, OUTBOX
from reeltide.warehouse.outbox import backfill_captions, fill_outbox, queue_newest
from reeltide.warehouse.publish import publish


def overview_snippets(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each movie's overview for the digest."""
    return digest.overview_snippets(TableFolder(spark, folder).movies())


def daily_digest(
    spark: SparkSession, folder: str, channel: digest.Channel = digest.Channel()
) -> DataFrame:
    """Queue the latest date's digest message in an outbox."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    queue_newest(warehouse, tables.star(), channel)
    return warehouse.read(OUTBOX).selectExpr(
        "snapshot_date", "caption", "message_kind = 'photo' AS with_photo"
    )


def digest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a digest caption for every date in the history."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    backfill_captions(warehouse, tables.star())
    return warehouse.read(DIGEST_CAPTION)


def digest_outbox(
    spark: SparkSession, folder: str, channel: digest.Channel = digest.Channel()
) -> DataFrame:
    """Populate an outbox with a ready-to-send photo or text message for every date."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    fill_outbox(warehouse, tables.star(), channel)
    return warehouse.read(OUTBOX).drop("caption")


def escaped_digest(
    spark: SparkSession, folder: str, leaders: int = 5, movers: int = 3
) -> DataFrame:
    """Queue every date's message in an outbox as valid HTML with correctly signed rank changes."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    fill_outbox(
        warehouse,
        tables.star(),
        digest.Channel(layout=digest.Layout(leaders, movers, escaped=True)),
    )
    return warehouse.read(OUTBOX).selectExpr(
        "snapshot_date", "caption", "message_kind = 'photo' AS with_photo"
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight standard reports to folders and return their row counts."""
    published = publish(TableFolder(spark, folder).star(), new_work_folder(spark))
    return union_all(
        [
            df.selectExpr(f"'{name}' AS report_name", "count(*) AS row_count")
            for name, df in published.items()
        ]
    )
