from __future__ import annotations

import pytest

from reeltide.operators.constraints import count_constraint_violations
from reeltide.operators.merging import upsert, with_merge_outcome
from reeltide.operators.ordering import RangePartitionedOrder
from reeltide.operators.picking import first_per_key
from reeltide.schemas import MOVIE, MOVIE_GENRE
from tests.builders import make_movie
from tests.compare import sorted_rows

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data: about half of the rows share one day, a third share one value and a seventh are null."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "if(pmod(hash(id, 1), 2) = 0, 0, id % 9) AS day",
        "CASE WHEN id % 3 = 0 THEN 12.5 WHEN id % 14 > 2 THEN hash(id) % 700 * 0.1 END AS value",
        "pmod(hash(id, 2), 50) AS amount",
    )


@pytest.mark.parametrize("slices", [1, 5, 64])
@pytest.mark.parametrize(
    ("options", "window"),
    [
        ({}, "ORDER BY value NULLS LAST"),
        (
            {"within": ["day"], "descending": True},
            "PARTITION BY day ORDER BY value DESC NULLS FIRST",
        ),
    ],
)
def test_range_partitioned_order_matches_native_window_functions(
    skewed, slices, options, window
):
    order = RangePartitionedOrder.fit(skewed, "value", "id", slices=slices, **options)
    for result_df, window_expr in [
        (order.rank(skewed, "x"), f"rank() OVER ({window})"),
        (
            order.running_total(skewed, "x", "amount"),
            f"sum(amount) OVER ({window}, id)",
        ),
        (order.running_max(skewed, "x", "id"), f"max(id) OVER ({window}, id)"),
        (order.ntile(skewed, "x", 7), f"ntile(7) OVER ({window}, id)"),
    ]:
        assert sorted_rows(result_df) == sorted_rows(
            skewed.selectExpr("*", window_expr)
        )


@pytest.mark.parametrize("size", [0, 1, 3, 4, 6])
def test_ntile_handles_small_inputs(spark, size):
    df = spark.range(size).selectExpr("id", "id DIV 3 AS value")
    ntile_df = RangePartitionedOrder.fit(df, "value", "id").ntile(df, "tile", 4)
    assert sorted_rows(ntile_df) == sorted_rows(
        df.selectExpr("*", "ntile(4) OVER (ORDER BY value, id)")
    )


def test_range_boundaries_from_unrelated_data_do_not_change_ranks(spark, skewed):
    unrelated_df = spark.range(100).selectExpr("id", "id - 5000 AS value")
    ranked_df = RangePartitionedOrder.fit(unrelated_df, "value", "id").rank(skewed, "x")
    assert sorted_rows(ranked_df) == sorted_rows(
        skewed.selectExpr("*", "rank() OVER (ORDER BY value NULLS LAST)")
    )


def test_range_partitions_stay_balanced_with_skewed_values_and_nulls(skewed):
    partitioned_df = RangePartitionedOrder.fit(skewed, "value", "id", slices=32).sliced(
        skewed
    )
    assert (
        partitioned_df.groupBy("_band", "_part")
        .count()
        .agg({"count": "max"})
        .first()[0]
        <= 2 * ROW_COUNT / 32
    )


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.sql(
        "VALUES (1, 1, 'old'), (1, 2, NULL), (2, 1, 'only') AS t(key, version, value)"
    )
    assert sorted_rows(first_per_key(df, ["key"], "version DESC")) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_upsert_overwrites_with_nulls_and_keeps_other_rows(spark):
    target_df = spark.sql("VALUES (1, 'kept'), (2, 'old'), (3, NULL) AS t(key, value)")
    source_df = spark.sql("VALUES (NULL, 2), (NULL, 3), ('new', 4) AS t(value, key)")
    assert sorted_rows(
        with_merge_outcome(upsert(target_df, source_df, ["key"]), target_df, ["key"])
    ) == [
        (1, "kept", "unchanged"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "new", "inserted"),
    ]


def test_upsert_deduplicates_target_on_composite_key(spark):
    target_df = spark.sql("VALUES (1, 5), (1, 5) AS t(a, b)")
    key_columns = ["a", "b"]
    merged_df = upsert(target_df, spark.sql("VALUES (1, 6) AS t(a, b)"), key_columns)
    assert sorted_rows(with_merge_outcome(merged_df, target_df, key_columns)) == [
        (1, 5, "unchanged"),
        (1, 6, "inserted"),
    ]


def test_constraint_violations_count_rows(tables):
    invalid_tables = tables(
        movie=[make_movie(1), make_movie(1), (2, *[None] * 6)],
        genre=[(5, "Heist")],
        movie_genre=[(1, 5), (1, 5), (1, 5), (9, 5), (9, 6), (None, 5)],
    )
    violations = [
        tuple(row)
        for table in (MOVIE, MOVIE_GENRE)
        for row in count_constraint_violations(table, invalid_tables.read)
        .filter("violations > 0")
        .collect()
    ]
    assert sorted(violations) == [
        ("movie", "not_null", "title", 1),
        ("movie", "unique", "movie_id", 2),
        ("movie_genre", "has_parent", "genre_id", 1),
        ("movie_genre", "has_parent", "movie_id", 2),
        ("movie_genre", "not_null", "movie_id", 1),
        ("movie_genre", "unique", "movie_id, genre_id", 3),
    ]
