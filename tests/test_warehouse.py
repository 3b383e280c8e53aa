"""Tests for the daily run, catalog registration and published reports."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from reeltide.plans.index import sql_definition
from reeltide.plans.loads import daily_run
from reeltide.schemas import GENRE, MOVIE_DAILY_STAT, SILVER
from reeltide.warehouse import catalog
from tests.builders import timestamp_at, day, make_fact, make_movie, make_page_response
from tests.compare import sorted_rows


def test_daily_run_returns_digest_chart_without_recomputing_ranks(spark, tables):
    # Synthetic rows with a duplicate movie, a duplicate fact, a null key, a null popularity and an orphan fact on a later day.
    source = tables(
        movie=[make_movie(1), make_movie(2), make_movie(2), make_movie(3)],
        movie_daily_stat=[
            make_fact(1, 1, 5),
            make_fact(1, 1, 5),
            make_fact(2, 1, 4),
            make_fact(2, 2),
            make_fact(None, 2, 9),
            make_fact(9, 3, 9),
        ],
        api_responses=[make_page_response(1, 1, timestamp_at(2), 1, 3)],
    )
    chart_df = daily_run(spark, source.root)
    assert sorted_rows(chart_df) == [
        (1, day(2), "Movie 1", 1, 3, -2),
        (2, day(2), "Movie 2", None, 1, 2),
        (2, day(2), "Movie 2", None, 1, 2),
        (3, day(2), "Movie 3", 3, 2, None),
    ]
    assert not [file for file in chart_df.inputFiles() if MOVIE_DAILY_STAT.name in file]


def test_register_rejects_second_warehouse_with_same_catalog_prefix(warehouse):
    first_warehouse = replace(warehouse, catalog_prefix="twice_")
    catalog.register(first_warehouse)
    with pytest.raises(FileExistsError, match="another folder"):
        catalog.register(replace(first_warehouse, root=f"{first_warehouse.root}-other"))


def test_registered_views_reflect_later_writes(spark, tables, warehouse):
    warehouse = replace(
        warehouse, root=f"{warehouse.root} with 'odd' name", catalog_prefix="test_"
    )
    catalog.register(warehouse)
    assert {row.row_count for row in catalog.relation_sizes(warehouse).collect()} == {0}

    source = tables(
        genre=[(1, "Hiest")],
        movie=[make_movie(1)],
        movie_genre=[(1, 1)],
        movie_daily_stat=[make_fact(1, 1)],
    )
    warehouse.import_tables(source, SILVER)
    catalog.register(warehouse)
    assert sorted_rows(spark.sql("SELECT genres FROM test_gold.movie_with_genres")) == [
        (["Hiest"],)
    ]
    assert sorted_rows(spark.sql("SELECT date FROM test_gold.dim_date")) == [(day(1),)]

    changes = tables(
        genre=[(1, "Heist")], movie_daily_stat=[make_fact(1, 1, 4), make_fact(1, 2, 5)]
    )
    warehouse.table(GENRE).upsert(changes.genres())
    warehouse.table(MOVIE_DAILY_STAT).upsert(changes.facts())
    assert sorted_rows(spark.sql("SELECT genres FROM test_gold.movie_with_genres")) == [
        (["Heist"],)
    ]
    assert sorted_rows(spark.sql("SELECT * FROM test_gold.fact_movie_snapshot")) == [
        make_fact(1, 1, 4),
        make_fact(1, 2, 5),
    ]
