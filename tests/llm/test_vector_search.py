from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltide.llm.vector_search import (
    LANES_PER_BAND,
    ApproximationFile,
    build_index,
    search,
    search_files,
    task_grid,
    quantize_embedding,
)
from tests.llm.support import row_multiset, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(rows, query_id, query, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scores)[:k]]


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("reach", [2, 100, 10**8])
def test_approximation_file_returns_exact_top_k(bits, reach):
    rng = np.random.default_rng(1)
    ids = rng.permutation(300)
    vectors = rng.integers(-reach, reach, (300, 6))
    file = ApproximationFile.build(ids, vectors, bits)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    for (query_id, query), bounds in zip(rows, file.bounds(vectors[:25])):
        neighbor_ids, scores, _ = file.nearest(query_id, np.array(query), *bounds, k=7)
        assert list(zip(neighbor_ids, scores)) == reference_top_k(
            rows, query_id, query, 7
        )


def test_pruning_limits_exact_vector_reads():
    vectors = np.random.default_rng(1).normal(0, 8, (6_000, 64)).astype(np.int64)
    file = ApproximationFile.build(np.arange(6_000), vectors, bits=6)
    read_counts = [
        file.nearest(i, vectors[i], *bounds, k=20)[2]
        for i, bounds in enumerate(file.bounds(vectors[:60]))
    ]
    assert np.median(read_counts) <= 120


def test_results_from_earlier_files_prune_reads_in_later_files():
    vectors = np.random.default_rng(1).normal(0, 8, (8_000, 32)).astype(np.int64)
    files = [
        ApproximationFile.build(ids, vectors[ids], bits=6)
        for ids in np.split(np.arange(8_000), 16)
    ]
    queries = np.arange(10), vectors[:10]
    ids, scores, read_count = search_files(files, *queries, k=20)
    rows = list(enumerate(vectors.tolist()))
    assert [list(zip(*top_k)) for top_k in zip(ids, scores)] == [
        reference_top_k(rows, *query, 20) for query in rows[:10]
    ]
    assert (
        read_count < sum(search_files([file], *queries, k=20)[2] for file in files) / 2
    )


def test_ties_across_files_are_broken_by_smaller_id():
    files = [
        ApproximationFile.build(np.array(ids), np.full((2, 1), 3), bits=1)
        for ids in ([8, 9], [7, 1])
    ]
    ids, scores, _ = search_files(files, np.array([0]), np.array([[2]]), k=2)
    assert (ids[0].tolist(), scores[0].tolist()) == ([1, 7], [6, 6])


def test_task_grid_replicates_only_small_indexes_for_parallelism():
    assert task_grid(lanes=160_000, query_lanes=64_000, tasks=4_000) == (
        160_000 // LANES_PER_BAND,
        1,
    )
    assert task_grid(lanes=1, query_lanes=64_000, tasks=4_000) == (1, 4_000)
    assert task_grid(lanes=8_000, query_lanes=1, tasks=4_000) == (4_000, 1)
    assert task_grid(lanes=1, query_lanes=1, tasks=4_000) == (1, 1)


def test_multi_file_bands_join_each_query_block_once_without_extra_shuffle(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-2, 3, (170, 3)).tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = search(
        build_index(vectors_df, bits=2, rows_per_file=9),
        vectors_df,
        k=4,
        queries_per_block=20,
    )
    expected = [
        (query[0], rank, *hit)
        for query in rows
        for rank, hit in enumerate(reference_top_k(rows, *query, 4), 1)
    ]
    assert row_multiset(result_df) == row_multiset(expected)
    assert (
        "hashpartitioning(task"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_multi_file_search_with_edge_cases_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 3, (200, 4)).tolist()))
    rows += [
        (200, [9, 9]),
        (220, []),
        (240, [1, 1, 1, 1, 50]),
        (20, [5, 0, 0, 0]),
        rows[40],
    ]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (260, None),
        (280, [9, None, 9, 9]),
        (300, [2**40, 0, 0, 0]),
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, rows + invalid_rows)
    result_df = search(
        build_index(vectors_df, bits=2, rows_per_file=70),
        vectors_df.filter("vec_id % 20 = 0"),
        9,
        5,
    )
    expected = [
        (query_id, rank, *hit)
        for query_id, query in rows
        if query_id % 20 == 0
        for rank, hit in enumerate(reference_top_k(rows, query_id, query, 9), start=1)
    ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_search_handles_fewer_than_k_or_no_candidates(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(0, [1]), (1, [-2])])
    assert row_multiset(
        search(build_index(vectors_df), vectors_df, k=20)
    ) == row_multiset([(0, 1, 1, -2), (1, 1, 0, -2)])
    single_vector_df = vectors_df.filter("vec_id = 0")
    assert search(build_index(single_vector_df), single_vector_df, k=20).isEmpty()
    assert search(build_index(vectors_df.limit(0)), vectors_df.limit(0), k=20).isEmpty()


def test_quantization_floors_components_and_nulls_non_finite_values(spark):
    embeddings_df = table(
        spark, "embedding array<float>", [([0.5, -0.001, math.nan, math.inf, None],)]
    )
    assert embeddings_df.select(quantize_embedding(F.col("embedding"), 64)).first()[
        0
    ] == [32, -1, None, None, None]
