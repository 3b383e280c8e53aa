"""Exact nearest-neighbor search over movies by Jaccard similarity of genre sets.

The search avoids an all-pairs comparison of the movies, or genre sets, that share a genre:

1. Movies with the same genres have the same neighbors, so there is one query per distinct genre set,
   and only the few most popular movies of each set are candidate neighbors.
2. Candidates are keyed by subsets of their genres, which grow by one genre per iteration, in id order.
   The most popular candidates per subset and set size are paired with the queries containing that
   subset, and only the rest stay pending. A candidate that is still not selected under its exact
   intersection with a query is outranked by more popular ones at least as similar to that query.
3. A query's subset is pruned once its similarity upper bound falls below that of the query's current
   k-th neighbor. The search ends when no pending candidate matches a remaining query subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.operators.joining import salted_join
from reeltide.operators.merging import anti_join
from reeltide.operators.picking import top_k
from reeltide.operators.reuse import broadcast_if_small, checkpoint
from reeltide.reports.star import get_latest_facts
from reeltide.sources.files import Stage, staging

_POPULARITY_ORDER = "popularity DESC NULLS LAST, similar_id"
_SIMILARITY_ORDER = f"similarity DESC, {_POPULARITY_ORDER}"


def similar_movies(links: DataFrame, facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most similar movies for each movie with genre links, breaking ties by higher popularity."""
    # Keep one extra neighbor per genre set, since each movie is excluded from its own results.
    limit = k + 1
    movie_sets_df = checkpoint(
        links.groupBy("movie_id").agg(
            F.expr("sort_array(collect_set(genre_id)) AS genres")
        )
    )
    movies_df = movie_sets_df.join(
        get_latest_facts(facts), "movie_id", "left"
    ).selectExpr(
        "movie_id AS similar_id",
        "genres AS similar_genres",
        "size(genres) AS similar_size",
        "popularity",
    )
    candidates_df = checkpoint(
        top_k(movies_df, limit, _POPULARITY_ORDER, ["similar_genres"], "place")
    )
    genre_sets_df = candidates_df.filter("place = 1").selectExpr(
        "similar_id AS set_id", "similar_genres AS genres"
    )

    with staging(links.sparkSession) as stage:
        neighbors_df = checkpoint(
            _find_nearest_neighbors(
                genre_sets_df, candidates_df.drop("place"), limit, stage
            )
            .groupBy("set_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(place, similar_id, similarity))) AS nearest"
                )
            )
            .join(genre_sets_df, "set_id")
        )
    neighbors_expr = (
        f"slice(filter(nearest, other -> other.similar_id <> movie_id), 1, {k})"
    )
    return (
        salted_join(movie_sets_df, neighbors_df, ["genres"])
        .selectExpr("movie_id", f"posexplode({neighbors_expr}) AS (position, other)")
        .selectExpr(
            "movie_id",
            "position + 1 AS list_position",
            "other.similar_id",
            "other.similarity",
        )
    )


def _find_nearest_neighbors(
    genre_sets_df: DataFrame, candidates_df: DataFrame, k: int, stage: Stage
) -> DataFrame:
    """Return the top `k` candidates for each genre set, with their rank in `place`.

    Intermediate results are written to staging tables between iterations. Checkpoints would carry over
    size estimates, which multiply with every join.
    """
    empty_subset = F.expr("cast(array() AS array<bigint>)")
    queries_df = _extend_genre_subsets(
        genre_sets_df.withColumn("shared", empty_subset), "genres"
    )
    pending_df = _extend_genre_subsets(
        candidates_df.withColumn("shared", empty_subset), "similar_genres"
    )
    neighbors_df = None
    while True:
        selected_df = broadcast_if_small(
            top_k(pending_df, k, _POPULARITY_ORDER, ["shared", "similar_size"], "place")
        )
        pairs_df = _generate_candidate_pairs(queries_df, selected_df)
        pairs_df = (
            pairs_df
            if neighbors_df is None
            else pairs_df.unionByName(neighbors_df.drop("place"))
        )
        neighbors_df = stage(top_k(pairs_df, k, _SIMILARITY_ORDER, ["set_id"], "place"))

        pending_df = anti_join(pending_df, selected_df, ["shared", "similar_id"])
        queries_df = stage(
            _expand_viable_subsets(
                queries_df, pending_df, neighbors_df.filter(f"place = {k}")
            )
        )
        if queries_df.isEmpty():
            return neighbors_df
        subsets_df = broadcast_if_small(queries_df.select("shared").distinct())
        pending_df = stage(
            _extend_genre_subsets(pending_df, "similar_genres").join(
                subsets_df, "shared", "left_semi"
            )
        )


def _extend_genre_subsets(df: DataFrame, genres_col: str) -> DataFrame:
    """Return one row for each way to extend `shared` with a higher genre id from `genres_col`."""
    remaining_genres = (
        f"filter({genres_col}, genre -> coalesce(genre > array_max(shared), true))"
    )
    return df.selectExpr("*", f"explode({remaining_genres}) AS genre").selectExpr(
        "* EXCEPT (shared, genre)", "array_append(shared, genre) AS shared"
    )


def _generate_candidate_pairs(
    queries_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Score query-candidate pairs, avoiding duplicates by requiring `shared` to prefix their common genres."""
    return (
        queries_df.join(candidates_df, "shared")
        .selectExpr("*", "array_intersect(genres, similar_genres) AS common")
        .filter("slice(common, 1, size(shared)) = shared")
        .selectExpr(
            "set_id",
            "similar_id",
            "popularity",
            "size(common) / (size(genres) + similar_size - size(common)) AS similarity",
        )
    )


def _expand_viable_subsets(
    queries_df: DataFrame, pending_df: DataFrame, thresholds_df: DataFrame
) -> DataFrame:
    """Extend query subsets, keeping those where a pending candidate could still tie or beat the k-th neighbor."""
    min_sizes_df = broadcast_if_small(
        pending_df.groupBy("shared").agg(F.expr("min(similar_size) AS smallest"))
    )
    joined_df = queries_df.join(min_sizes_df, "shared").join(
        thresholds_df.select("set_id", "similarity"), "set_id", "left"
    )
    max_overlap = (
        "(size(shared) + size(genres) - array_position(genres, array_max(shared)))"
    )
    upper_bound = (
        f"{max_overlap} / (size(genres) + greatest(smallest - {max_overlap}, 0))"
    )
    return (
        _extend_genre_subsets(joined_df, "genres")
        .filter(f"{upper_bound} >= coalesce(similarity, 0)")
        .select(queries_df.columns)
    )
