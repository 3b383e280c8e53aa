"""Builders for small test tables. All titles, plots and responses in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reeltide.schemas import (
    API_RESPONSES,
    BRONZE,
    GENRE_ENDPOINT,
    MOVIE_ENDPOINT,
    SCORE,
    SILVER,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    SCORE: pa.decimal128(18, 6),
}


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all seven tables as Parquet. Tables with no rows provided are written empty."""
    for table in (API_RESPONSES, *BRONZE, *SILVER):
        schema = pa.schema(
            [
                (name, _ARROW_TYPES[data_type])
                for name, data_type in table.columns.items()
            ]
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.pop(table.name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
        )
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(folder)


def day(day_number: int) -> date:
    """Return the given day of March 2026, rolling over into other months. Day 1 is a Sunday."""
    return date(2026, 3, 1) + timedelta(days=day_number - 1)


def timestamp_at(day_number: int, hours: float = 6, microseconds: int = 0) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time()) + timedelta(
        hours=hours, microseconds=microseconds
    )


def exact(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_movie(
    movie_id: int,
    title: str | None = None,
    *,
    released=None,
    overview=None,
    poster=None,
) -> tuple:
    return (
        movie_id,
        title or f"Movie {movie_id}",
        None,
        None,
        released,
        overview,
        poster,
    )


def make_fact(
    movie_id: int, day_number: int, popularity=None, rating=None, votes=None
) -> tuple:
    return movie_id, day(day_number), exact(popularity), exact(rating), votes


def make_raw_movie(raw_id: int, movie_id: int, pulled_at: datetime, **payload) -> tuple:
    """Build a raw movie row with a default title that the payload can override."""
    return (
        raw_id,
        movie_id,
        MOVIE_ENDPOINT,
        1,
        json.dumps({"title": f"Movie {movie_id}"} | payload),
        pulled_at,
    )


def make_raw_genre_list(raw_id: int, pulled_at: datetime, *entries: tuple) -> tuple:
    return raw_id, _genres_body(entries), pulled_at


def make_page_response(
    batch_no: int, page_number: int, pulled_at: datetime, *entries: dict | int
) -> tuple:
    """Build a successful list page response. An int entry expands to a titled movie with that id and popularity."""
    results = [
        e if isinstance(e, dict) else {"id": e, "title": f"Movie {e}", "popularity": e}
        for e in entries
    ]
    return (
        batch_no,
        MOVIE_ENDPOINT,
        page_number,
        pulled_at,
        200,
        json.dumps({"results": results}),
    )


def make_failed_response(batch_no: int, page_number: int, pulled_at: datetime) -> tuple:
    return batch_no, MOVIE_ENDPOINT, page_number, pulled_at, 503, None


def make_genre_response(batch_no: int, pulled_at: datetime, *entries: tuple) -> tuple:
    return batch_no, GENRE_ENDPOINT, 0, pulled_at, 200, _genres_body(entries)


def _genres_body(entries: tuple[tuple, ...]) -> str:
    return json.dumps(
        {"genres": [{"id": genre_id, "name": name} for genre_id, name in entries]}
    )
