"""Evolve the movie table's schema by promoting an existing raw payload key to a column."""

from __future__ import annotations

import re

from reeltide.history.offers import VERDICT_COLUMNS
from reeltide.history.payloads import PAYLOAD_FIELDS
from reeltide.history.readings import get_latest_payloads
from reeltide.schemas import MOVIE, MOVIE_RAW, movie_table
from reeltide.sources.stored import BUCKET_COLUMN
from reeltide.warehouse import catalog
from reeltide.warehouse.layout import Warehouse

# Column names used at any stage between the raw table and the silver movie table.
_RESERVED_COLUMNS = {
    *PAYLOAD_FIELDS,
    *MOVIE_RAW.columns,
    *VERDICT_COLUMNS,
    BUCKET_COLUMN,
    "snapshot_date",
    "payload",
}


def promote_key(warehouse: Warehouse, key: str) -> None:
    """Add a string column for a top-level payload key and backfill it from each stored movie's latest payload.

    The value is null where the key is missing or not a string. Later refreshes keep the column up to date
    and the movie dimension exposes it. The operation is idempotent and safe to rerun after an interruption.
    """
    other_keys = [name for name in warehouse.promoted_keys() if name != key]
    has_conflict = key.lower().removesuffix("_misfit") in _RESERVED_COLUMNS | {
        name.lower() for name in other_keys
    }
    if has_conflict or not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", key):
        raise ValueError(f"{key!r} cannot be the name of a new movie column")

    keys = list(dict.fromkeys([*warehouse.promoted_keys(), key]))
    latest_values = get_latest_payloads(warehouse.movie_raw(), [key]).select(
        "movie_id", key
    )
    backfilled = warehouse.movies().drop(key).join(latest_values, "movie_id", "left")
    warehouse.table(movie_table(keys)).replace_partitions(backfilled)
    warehouse.record_promoted_keys(keys)
    if warehouse.spark.catalog.tableExists(warehouse.table(MOVIE).catalog_name):
        catalog.register(warehouse)
