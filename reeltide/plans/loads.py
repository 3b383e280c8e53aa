"""Load jobs. Each runs on its own copy of the tables it modifies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltide.history import genre_lists, responses
from reeltide.history.offers import (
    Offer,
    movie_verdicts,
    offer_facts,
    offer_genres,
    offer_links,
    offer_movies,
)
from reeltide.operators.merging import with_merge_outcome
from reeltide.operators.reuse import checkpoint
from reeltide.plans.support import normalize_numeric_types, clone_warehouse
from reeltide.reports.charts import newest_chart
from reeltide.reports.star import (
    enrich_facts,
    count_genres_per_movie,
    summarize_movies,
    view,
)
from reeltide.schemas import (
    BRONZE,
    GENRE_ENDPOINT,
    GENRE_RAW,
    MOVIE,
    MOVIE_DAILY_STAT,
    MOVIE_RAW,
    SILVER,
)
from reeltide.session import new_work_folder
from reeltide.sources.folder import TableFolder
from reeltide.sources.inbox import ARCHIVE, RESPONSES, export_archive
from reeltide.warehouse import catalog
from reeltide.warehouse.daily import run_daily
from reeltide.warehouse.ingest import ingest, read_landed_pages
from reeltide.warehouse.layout import (
    QUALITY_GATE_REPORT,
    OUTBOX,
    REFRESH_LOG,
    Warehouse,
)
from reeltide.warehouse.promotion import promote_key
from reeltide.warehouse.refresh import (
    PARENTS,
    ConstraintError,
    merge_offer,
    rebuild,
    refresh,
)
from reeltide.warehouse.set_aside import set_aside_offenders, usable_history

logger = logging.getLogger(__name__)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest, refresh and digest steps in order and return the chart used for the digest."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, (*BRONZE, *SILVER))
    run = run_daily(warehouse, tables.responses())
    return normalize_numeric_types(
        newest_chart(warehouse.facts(), warehouse.movies(), run.chart)
    )


def strict_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job, stopping on a constraint violation, then quarantine invalid raw rows and rerun."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, (*BRONZE, *SILVER))
    first_run_df = _attempt_strict_run(warehouse, tables.responses(), attempt=1)
    set_aside_offenders(warehouse)
    return normalize_numeric_types(
        first_run_df.union(
            _attempt_strict_run(warehouse, tables.responses(), attempt=2)
        )
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse movies from landed response files, quarantining malformed pages."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    landing_path = f"{warehouse.root}/landing"
    RESPONSES.land(tables.responses(), landing_path)
    return normalize_numeric_types(
        read_landed_pages(warehouse, RESPONSES.read(spark, landing_path))
    )


def read_genre_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of every parseable landed genre list without loading them."""
    return normalize_numeric_types(
        responses.listed_genres(TableFolder(spark, folder).responses())
    )


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid landed pulls to the bronze tables and return the new movie rows."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, BRONZE)
    ingest(warehouse, tables.responses())
    appended_df = warehouse.table(MOVIE_RAW).read().filter("load_no > 0")
    return normalize_numeric_types(
        appended_df.select(
            "batch_no",
            "page_number",
            "entry_no",
            "id",
            "movie_id",
            "source_endpoint",
            "raw_payload",
            "pulled_at",
        )
    )


def ingest_genre_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the genre lists from valid pulls and return the new rows."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, [GENRE_RAW])
    ingest(warehouse, tables.responses(), [GENRE_ENDPOINT])
    appended_df = genre_lists.with_entries(
        warehouse.table(GENRE_RAW).read().filter("load_no > 0")
    )
    genre_count = "coalesce(array_size(entries), 0) AS genre_count"
    return normalize_numeric_types(
        appended_df.selectExpr(
            "batch_no", "page_number", "id", "raw_payload", "pulled_at", genre_count
        )
    )


def upsert_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest genre list and return the genre table with each row's merge outcome."""
    tables = TableFolder(spark, folder)
    return _merge_with_outcome(tables, offer_genres(tables.genre_raw()))


def upsert_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest movie attributes and return the movie table with each row's merge outcome."""
    tables = TableFolder(spark, folder)
    return _merge_with_outcome(tables, offer_movies(tables.movie_raw()))


def insert_movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Insert genre links from the latest payloads and return all links; existing links are never deleted."""
    tables = TableFolder(spark, folder)
    movies = movie_verdicts(tables.movie_raw())
    genres = offer_genres(tables.genre_raw())
    links = (
        offer_links(movies)
        .requiring(genres, tables.genres())
        .requiring(movies, tables.movies())
    )
    return _merge_with_outcome(tables, links).selectExpr(
        "movie_id", "genre_id", "outcome = 'inserted' AS is_new"
    )


def upsert_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each day's latest snapshots and return the fact table with each row's merge outcome."""
    tables = TableFolder(spark, folder)
    movie_raw = tables.movie_raw()
    return _merge_with_outcome(
        tables,
        offer_facts(movie_raw).requiring(offer_movies(movie_raw), tables.movies()),
    )


def refresh_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw history into all four silver tables and return a summary of every movie."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, SILVER)
    refresh(warehouse, tables)
    return normalize_numeric_types(summarize_movies(warehouse.star()))


def refresh_new_days(spark: SparkSession, folder: str, new_days: int = 14) -> DataFrame:
    """Load the last `new_days` days of raw rows in a second refresh; return every fact with its merge outcome."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, SILVER)
    cutoff = (
        tables.movie_raw()
        .selectExpr(f"max(pulled_at) - INTERVAL {new_days} DAYS")
        .scalar()
    )
    is_new = {}
    for table in BRONZE:
        (first_new_id,) = (
            tables.read(table)
            .filter(F.col("pulled_at") > cutoff)
            .selectExpr("min(id)")
            .first()
        )
        is_new[table] = (
            F.lit(False) if first_new_id is None else F.col("id") >= first_new_id
        )
        warehouse.import_rows(table, tables.read(table).filter(~is_new[table]))
    refresh(warehouse)
    facts_before_df = checkpoint(warehouse.facts())

    for table in BRONZE:
        warehouse.import_rows(table, tables.read(table).filter(is_new[table]))
    refresh(warehouse)
    return normalize_numeric_types(
        with_merge_outcome(warehouse.facts(), facts_before_df, MOVIE_DAILY_STAT.key)
        .join(warehouse.movies().select("movie_id", "title"), "movie_id", "left")
        .join(count_genres_per_movie(warehouse.links()), "movie_id", "left")
        .selectExpr(
            *MOVIE_DAILY_STAT.columns,
            "title",
            "coalesce(genre_count, 0) AS genre_count",
            "outcome",
        )
    )


def resume_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after the parent tables, resume it and return its audit counts."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, SILVER)
    refresh(warehouse, tables, phases=[PARENTS])
    refresh(warehouse, tables)
    log_df = warehouse.read(REFRESH_LOG)
    return log_df.select(
        "table_name", "rows_before", "rows_offered", "rows_refused", "rows_after"
    )


def refresh_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the silver tables only if all constraints pass, and return each constraint's violation count."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables, SILVER)
    try:
        refresh(warehouse, tables, strict=True)
    except ConstraintError as error:
        logger.warning("The refresh failed: %s", error)
    return warehouse.read(QUALITY_GATE_REPORT)


def rebuild_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver tables from the raw history alone and return facts enriched with movie attributes."""
    tables = TableFolder(spark, folder)
    warehouse = clone_warehouse(tables)
    rebuild(warehouse, tables)
    return normalize_numeric_types(enrich_facts(warehouse.star()))


def backfill_movie_column(
    spark: SparkSession, folder: str, key: str = "backdrop_path"
) -> DataFrame:
    """Promote a payload key to a movie column, backfill it from the raw history and return the movie dimension."""
    warehouse = clone_warehouse(TableFolder(spark, folder), [MOVIE_RAW, MOVIE])
    promote_key(warehouse, key)
    return view("dim_movie", movie=warehouse.movies())


def register_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Register the six tables and five views in the catalog and return the size of each."""
    warehouse = clone_warehouse(TableFolder(spark, folder), (*BRONZE, *SILVER))
    catalog.register(warehouse)
    return catalog.relation_sizes(warehouse)


def archive_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw movie rows as JSON files by day, read them back and return daily totals."""
    archive_path = new_work_folder(spark)
    export_archive(TableFolder(spark, folder).movie_raw(), archive_path)
    return (
        ARCHIVE.read(spark, archive_path)
        .groupBy(F.expr("cast(pulled_at AS date) AS pull_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT movie_id) AS movie_count"),
            F.expr("count_if(page_number IS NULL) AS rows_without_page"),
            F.expr("max(id) AS max_id"),
            F.expr("max(pulled_at) AS last_pulled_at"),
            F.expr("sum(length(raw_payload)) AS payload_chars"),
        )
    )


def _merge_with_outcome(tables: TableFolder, batch: Offer) -> DataFrame:
    warehouse = clone_warehouse(tables, [batch.table])
    merge_offer(warehouse, batch)
    return normalize_numeric_types(
        with_merge_outcome(
            warehouse.read(batch.table), tables.read(batch.table), batch.table.key
        )
    )


def _attempt_strict_run(
    warehouse: Warehouse, responses_df: DataFrame, attempt: int
) -> DataFrame:
    """Attempt a strict daily run and return a one-row summary of the resulting warehouse state."""
    try:
        run_daily(warehouse, responses_df, strict=True)
    except ConstraintError as error:
        logger.warning("Attempt %d of the daily run failed: %s", attempt, error)
    quality_report = warehouse.read(QUALITY_GATE_REPORT)
    outbox = warehouse.read(OUTBOX)
    key_counts = [
        warehouse.read(table).agg(F.count_distinct(*table.key)) for table in SILVER
    ]
    metrics = {
        "raw_rows": usable_history(warehouse).movie_raw.selectExpr("count(*)"),
        "violations": quality_report.selectExpr("sum(violations)"),
        "published": quality_report.selectExpr("every(published)"),
        **dict(zip(("genres", "movies", "links", "facts"), key_counts)),
        "digest_date": outbox.selectExpr("max(snapshot_date)"),
        "leader_id": outbox.selectExpr("max_by(leader_id, snapshot_date)"),
    }
    attempt_df = warehouse.spark.sql(f"SELECT {attempt} AS attempt")
    return checkpoint(
        attempt_df.withColumns(
            {name: metric_df.scalar() for name, metric_df in metrics.items()}
        )
    )
