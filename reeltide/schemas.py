"""Table schemas: landed API responses, two bronze (raw) tables and four silver tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce constraints. The loaders maintain them, and
    `reeltide.operators.constraints` validates them. A table is partitioned by its `partition` column
    or hashed into `buckets` on its first key column, so updates rewrite only the affected partitions.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    partition: str | None = None
    buckets: int | None = None
    layer: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def extended(self, columns: dict[str, str], **overrides) -> Table:
        """Return a copy with additional columns and optional field overrides."""
        return replace(self, columns=self.columns | columns, **overrides)


SCORE = "decimal(18,6)"

# Bucket count for tables with a few rows per movie. It is part of the warehouse's storage layout.
MOVIE_BUCKETS = 16

# Movie dimension attributes and daily fact measures.
ATTRIBUTES = {
    "title": "string",
    "original_title": "string",
    "original_language": "string",
    "release_date": "date",
    "overview": "string",
    "poster_path": "string",
}
MEASURES = {"popularity": SCORE, "vote_average": SCORE, "vote_count": "int"}

# Source API endpoints.
MOVIE_ENDPOINT = "movie/popular"
GENRE_ENDPOINT = "genre/movie/list"

API_RESPONSES = Table(
    "api_responses",
    {
        "batch_no": "bigint",
        "source_endpoint": "string",
        "page_number": "int",
        "pulled_at": "timestamp_ntz",
        "status_code": "int",
        "response_body": "string",
    },
    key=("batch_no", "source_endpoint", "page_number"),
    required=("pulled_at",),
)

MOVIE_RAW = Table(
    "movie_raw",
    {
        "id": "bigint",
        "movie_id": "bigint",
        "source_endpoint": "string",
        "page_number": "int",
        "raw_payload": "string",
        "pulled_at": "timestamp_ntz",
    },
    key=("id",),
    required=("movie_id", "source_endpoint", "raw_payload", "pulled_at"),
    layer="bronze",
)

GENRE_RAW = Table(
    "genre_raw",
    {"id": "bigint", "raw_payload": "string", "pulled_at": "timestamp_ntz"},
    key=("id",),
    required=("raw_payload", "pulled_at"),
    layer="bronze",
)

GENRE = Table(
    "genre",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    required=("genre_name",),
    layer="silver",
)

MOVIE = Table(
    "movie",
    {"movie_id": "bigint", **ATTRIBUTES},
    key=("movie_id",),
    required=("title",),
    buckets=MOVIE_BUCKETS,
    layer="silver",
)

MOVIE_GENRE = Table(
    "movie_genre",
    {"movie_id": "bigint", "genre_id": "bigint"},
    key=("movie_id", "genre_id"),
    parents=(MOVIE, GENRE),
    buckets=MOVIE_BUCKETS,
    layer="silver",
)

MOVIE_DAILY_STAT = Table(
    "movie_daily_stat",
    {"movie_id": "bigint", "snapshot_date": "date", **MEASURES},
    key=("movie_id", "snapshot_date"),
    parents=(MOVIE,),
    partition="snapshot_date",
    layer="silver",
)

BRONZE = (MOVIE_RAW, GENRE_RAW)
SILVER = (GENRE, MOVIE, MOVIE_GENRE, MOVIE_DAILY_STAT)


def movie_table(promoted_keys: Iterable[str]) -> Table:
    """Return the movie table definition with a string column for each promoted payload key."""
    return MOVIE.extended(dict.fromkeys(promoted_keys, "string"))
