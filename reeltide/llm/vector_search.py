"""Exact top-k inner product search using vector-approximation (VA) files (Weber, Schek and Blott, 1998).

Each file stores a bounded number of integer vectors. Every dimension is quantized into equal-frequency
cells, and a vector is approximated by its cell indices, a few bits each. A search scans the
approximations to bound every score, then reads exact vectors in descending order of upper bound
until no remaining vector can enter the top k. With the negated score as the distance, this is
ascending order of lower bound.

Files are grouped into index shards of bounded size, and queries run against each shard in blocks. A
query's current kth score prunes most of each subsequent file, and a task emits at most k results per
query and shard. Neither side is broadcast, and an index large enough to occupy all tasks is shuffled
only once.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.llm.tables import materialize
from reeltide.llm.tasks import Batches, map_batches
from reeltide.operators.picking import top_k
from reeltide.session import get_shuffle_partitions

# Maximum number of index partitions (lanes) per shard (band), which limits the files a task holds.
LANES_PER_BAND = 16

# Number of (query, vector) pairs per batch when computing score bounds.
_PAIRS_PER_BATCH = 1 << 20
# By Cauchy-Schwarz, vectors with squared norms below this have inner products that fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


class VectorIndex(NamedTuple):
    """A materialized table of VA files (`file`), each with a partition id (`lane`) in [0, `lanes`)."""

    files: DataFrame
    lanes: int


class ApproximationFile(NamedTuple):
    """Equal-length vectors sorted by id. `low` and `high` hold each cell's min and max, per dimension."""

    ids: np.ndarray
    cell_bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    exact: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> ApproximationFile:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        cell_count = 1 << bits
        sorted_values = np.sort(vectors, axis=0).T
        low = sorted_values[:, np.arange(cell_count) * len(vectors) // cell_count]
        high = np.empty_like(low)
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, (boundaries, values) in enumerate(zip(low, sorted_values)):
            cells[:, dimension] = (
                np.searchsorted(boundaries, vectors[:, dimension], "right") - 1
            )
            high[dimension] = values[
                np.append(np.searchsorted(values, boundaries[1:]), len(values)) - 1
            ]
        bit_planes = np.stack(
            [np.packbits(cells >> bit & 1, axis=0) for bit in range(bits)]
        )
        return cls(ids, bit_planes, low, high, _downcast(vectors))

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the lower and upper bounds on every vector's score, based on its cells."""
        bit_planes = np.unpackbits(self.cell_bits, axis=1, count=len(self.ids))
        cells = sum(plane << bit for bit, plane in enumerate(bit_planes)).T
        low, high = (
            np.take_along_axis(edge, cells, axis=1).astype(np.float64)
            for edge in (self.low, self.high)
        )
        centre = (low + high) / 2
        radius = (high - low) / 2
        # Sums of half-integers are exact in float64 up to 2**52. Above that, widen the bounds for rounding error.
        magnitude = np.abs(centre) + radius
        if np.abs(queries).sum(axis=1).max() * magnitude.max(initial=0) >= 2.0**52:
            radius += magnitude * (len(centre) + 2) * np.finfo(np.float64).eps
        batch_size = max(_PAIRS_PER_BATCH // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size].astype(np.float64)
            approx_scores = query_batch @ centre
            max_error = np.abs(query_batch) @ radius
            yield from zip(approx_scores - max_error, approx_scores + max_error)

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
        min_score: float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and scores, excluding `query_id`, and the number of exact vectors read.

        Vectors whose upper bound is below `min_score` are pruned without being read.
        """
        self_matches = slice(
            *(np.searchsorted(self.ids, query_id, side) for side in ("left", "right"))
        )
        lower[self_matches], upper[self_matches] = -np.inf, np.nan
        kth_lower_bound = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
        candidates = np.flatnonzero(upper >= max(kth_lower_bound, min_score))
        # Rows are sorted by id, so a stable sort keeps equal bounds in tie-break order.
        candidates = candidates[np.argsort(-upper[candidates], kind="stable")]

        top_rows = candidates[:0]
        scores = np.empty(0, np.int64)
        num_read = 0
        while num_read < len(candidates):
            next_row = candidates[num_read]
            if len(top_rows) == k and (int(scores[-1]), -top_rows[-1]) > (
                float(upper[next_row]),
                -next_row,
            ):
                break
            rows = candidates[num_read : num_read + max(k, num_read)]
            top_rows = np.append(top_rows, rows)
            scores = np.append(scores, self.exact[rows].astype(np.int64) @ query)
            order = np.lexsort((top_rows, -scores))[:k]
            top_rows = top_rows[order]
            scores = scores[order]
            num_read = num_read + len(rows)
        return self.ids[top_rows], scores, num_read


def search_files(
    files: Iterable[ApproximationFile],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Return each query's top-k ids and scores across all files, and the total number of exact vectors read."""
    ids, scores = ([np.empty(0, np.int64)] * len(queries) for _ in range(2))
    total_read = 0
    for file in files:
        dimensions = file.exact.shape[1]
        resized_queries = np.pad(queries.astype(np.int64), ((0, 0), (0, dimensions)))[
            :, :dimensions
        ]
        for i, bounds in enumerate(file.bounds(resized_queries)):
            min_score = float(scores[i][-1]) if len(scores[i]) == k else -np.inf
            new_ids, new_scores, num_read = file.nearest(
                query_ids[i], resized_queries[i], *bounds, k, min_score
            )
            all_ids = np.append(ids[i], new_ids)
            all_scores = np.append(scores[i], new_scores)
            top_indices = np.lexsort((all_ids, -all_scores))[:k]
            ids[i], scores[i], total_read = (
                all_ids[top_indices],
                all_scores[top_indices],
                total_read + num_read,
            )
    return ids, scores, total_read


def task_grid(lanes: int, query_lanes: int, tasks: int) -> tuple[int, int]:
    """Return the number of index shards and query shards. Each pair of shards is one task.

    The index is replicated for every query shard, so use only as many as are needed to reach `tasks`.
    """
    index_shards = max(-(-lanes // LANES_PER_BAND), min(lanes, tasks // query_lanes))
    return index_shards, min(query_lanes, -(-tasks // index_shards))


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * scale))

    return F.transform(embedding, quantize)


def build_index(
    vectors_df: DataFrame, bits: int = 6, rows_per_file: int = 8_192
) -> VectorIndex:
    """Write the rows (`vec_id`, integer array `vector`) to VA files in the shared directory.

    `bits` per dimension trades approximation size against exact reads and does not affect results.
    A row is skipped if its id, its vector or any component is null, or if its squared norm is at least
    2**62, where scores could overflow. Other columns are ignored.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")

    def build_files(batches: Batches) -> Batches:
        for ids, matrix in _iter_matrices(batches):
            file_bytes = _to_bytes(*ApproximationFile.build(ids, matrix, bits))
            yield pa.record_batch(
                {"lane": [TaskContext.get().partitionId()], "file": [file_bytes]}
            )

    partitioned_df, num_partitions = _repartition_evenly(vectors_df, rows_per_file)
    return VectorIndex(
        materialize(map_batches(partitioned_df, build_files, "lane long, file binary")),
        num_partitions,
    )


def search(
    index: VectorIndex, queries_df: DataFrame, k: int, queries_per_block: int = 1_024
) -> DataFrame:
    """Return the top `k` matches by inner product for each query (`vec_id`, `vector`).

    The output columns are `query_id`, `rank`, `vec_id` and `score`. Rows with the query's own id are
    excluded. Ties go to the smaller id, and a query with fewer than `k` candidates returns them all.
    Vectors of unequal length are treated as zero-padded. Neither candidates nor queries are
    deduplicated. Queries are filtered by the same rules as indexed rows, and the result is empty if
    either side is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def build_blocks(batches: Batches) -> Batches:
        for i, (ids, matrix) in enumerate(_iter_matrices(batches)):
            partition = TaskContext.get().partitionId()
            block = _to_bytes(ids, _downcast(matrix))
            yield pa.record_batch(
                {
                    "lane": [partition],
                    "block_id": [i * num_partitions + partition],
                    "block": [block],
                }
            )

    def search_blocks(batches: Batches) -> Batches:
        joined_rows = (row for batch in batches for row in batch.to_struct_array())
        # The join emits a block's files consecutively. Any other order would send more rows to the final ranking.
        for block_id, block_rows in groupby(joined_rows, lambda row: row["block_id"]):
            first_row = next(block_rows)
            query_ids, matrix = _from_bytes(first_row["block"].as_py())
            files = (
                ApproximationFile(*_from_bytes(row["file"].as_py()))
                for row in chain([first_row], block_rows)
            )
            ids, scores, _ = search_files(files, query_ids, matrix, k)
            query_indices = np.repeat(np.arange(len(ids)), list(map(len, ids)))
            yield pa.record_batch(
                {
                    "block_id": pa.repeat(block_id, len(query_indices)),
                    "place": query_indices,
                    "query_id": query_ids[query_indices],
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )

    partitioned_df, num_partitions = _repartition_evenly(queries_df, queries_per_block)
    blocks_df = materialize(
        map_batches(
            partitioned_df, build_blocks, "lane long, block_id long, block binary"
        )
    )
    index_shards, query_shards = task_grid(
        index.lanes, num_partitions, get_shuffle_partitions(queries_df.sparkSession)
    )

    def replicate_to_tasks(df: DataFrame, num_copies: int, task_expr: str) -> DataFrame:
        task = F.explode(
            F.expr(
                f"transform(sequence(0, {num_copies - 1}), copy -> int({task_expr}))"
            )
        )
        # Tasks are compute-heavy for their input size, so set the partition count rather than leave it to AQE.
        return (
            df.withColumn("task", task)
            .drop("lane")
            .repartitionById(index_shards * query_shards, "task")
            .hint("merge")
        )

    joined_df = replicate_to_tasks(
        blocks_df, index_shards, f"copy * {query_shards} + lane % {query_shards}"
    ).join(
        replicate_to_tasks(
            index.files, query_shards, f"lane % {index_shards} * {query_shards} + copy"
        ),
        "task",
    )
    hits_df = map_batches(
        joined_df,
        search_blocks,
        "block_id long, place long, query_id long, vec_id long, score long",
    )
    ranked_df = top_k(hits_df, k, "score DESC, vec_id", ["block_id", "place"], "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _repartition_evenly(
    vectors_df: DataFrame, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, repartitioned round-robin, and the number of partitions."""
    partitions = max(-(-vectors_df.count() // rows_per_partition), 1)
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return (
        typed_df.filter(
            "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).repartition(partitions),
        partitions,
    )


def _iter_matrices(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's ids and vectors grouped by length, skipping vectors whose scores could overflow."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            matrix = rows["vector"].flatten().to_numpy().reshape(rows.num_rows, length)
            has_valid_norm = (
                np.square(matrix, dtype=np.float64).sum(axis=1) < _MAX_SQUARED_NORM
            )
            if has_valid_norm.any():
                yield rows["vec_id"].to_numpy()[has_valid_norm], matrix[has_valid_norm]


def _downcast(vectors: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer type that holds the values."""
    return vectors.astype(np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1))


def _to_bytes(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def _from_bytes(content: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(content)).values())
