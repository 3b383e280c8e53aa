"""Text-processing stages of the Jaccard join: shingle ordering, set profiling and pair verification."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from reeltide.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    slice_by_weight,
    slice_text_batches,
)
from reeltide.llm.shingles import (
    ceil_percent,
    shingle_hashes,
    sorted_unique,
    split_words,
)
from reeltide.llm.tasks import Batches, map_batches

# Similar sets share at least SUBSET_SIZE prefix shingles, plus one per SHINGLES_PER_EXTRA_MATCH shingles in the set.
SUBSET_SIZE = 2
SHINGLES_PER_EXTRA_MATCH = 100

# Length of a set's parity signature, in 64-bit words.
PARITY_WORDS = 8

# Shingles are counted in 2**_BUCKET_BITS hash buckets, split into stripes that are aggregated in parallel.
_BUCKET_BITS = 20
_STRIPES = 512


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `percent`%.

    Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit
    hash. A text with fewer than `width` words produces a single shingle containing all of them.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 51 and 100")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            sorted_unique(hashes)
            for hashes in shingle_hashes(split_words(pc.ascii_lower(texts)), self.width)
        ]

    def prefix_length(self, size: int) -> int:
        """Return the maximum number of shingles a similar set can be missing, plus the required prefix overlap."""
        return (
            size
            - ceil_percent(size, self.percent)
            + SUBSET_SIZE
            + size // SHINGLES_PER_EXTRA_MATCH
        )


def profile_sets(texts_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Profile the shingle set of each `text`, keyed by `row`. Makes two passes over the input.

    `size` is the shingle count, `fingerprint` is a hash of the set, and `prefix` lists its rarest
    shingles in a global order. Each shingle flips one bit of `parity`, so the Hamming distance between
    two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    bucket_ranks = texts_df.sparkSession.sparkContext.broadcast(
        _rank_buckets_by_frequency(texts_df, rule)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            bucket_ranks.value[_bucket_indices(shingles)], kind="stable"
        )
        return shingles[rarest_first[: rule.prefix_length(len(shingles))]].view(
            np.int64
        )

    def profile_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingle_sets = rule.sets(batch["text"])
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "prefix": _to_list_array(
                        [select_prefix(shingles) for shingles in shingle_sets]
                    ),
                    "parity": _to_list_array(
                        [_parity_signature(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    schema = f"row {dict(texts_df.dtypes)['row']}, size long, fingerprint binary, prefix array<long>, parity array<long>"
    return map_batches(texts_df, profile_batches, schema)


def compare_texts(pairs_df: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the pairs (`a`, `b`) whose `text_a` and `text_b` are similar, with their `jaccard` index."""

    def verify_pairs(batches: Batches) -> Batches:
        for input_batch in batches:
            pair_bytes = pc.add(
                pc.binary_length(input_batch["text_a"]),
                pc.binary_length(input_batch["text_b"]),
            ).to_numpy()
            for batch in slice_by_weight(input_batch, pair_bytes, SLICE_BYTES):
                texts = pa.concat_arrays(
                    [batch["text_a"], batch["text_b"]]
                ).dictionary_encode()
                sets = rule.sets(texts.dictionary)
                index_pairs = texts.indices.to_numpy().reshape(2, -1).T
                intersection = np.array(
                    [
                        len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                        for a, b in index_pairs
                    ]
                )
                union = (
                    np.array([len(sets[a]) + len(sets[b]) for a, b in index_pairs])
                    - intersection
                )
                scored = pa.record_batch(
                    {"a": batch["a"], "b": batch["b"], "jaccard": intersection / union}
                )
                yield scored.filter(100 * intersection >= rule.percent * union)

    return map_batches(pairs_df, verify_pairs, "a long, b long, jaccard double")


def _rank_buckets_by_frequency(texts_df: DataFrame, rule: SimilarityRule) -> np.ndarray:
    """Rank a fixed number of hash buckets by their shingle count across all documents.

    Shingle order does not affect the join result. This order keeps boilerplate out of the prefixes,
    and costs a few megabytes per task instead of a shuffle of every shingle.
    """

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(1 << _BUCKET_BITS, np.int32)
        for batch in slice_text_batches(batches):
            np.add.at(
                counts,
                _bucket_indices(np.concatenate(rule.sets(batch["text"]))),
                np.int32(1),
            )
        if counts.any():
            stripes = [stripe.tobytes() for stripe in counts.reshape(_STRIPES, -1)]
            yield pa.record_batch({"stripe": np.arange(_STRIPES), "counts": stripes})

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(
            lambda: np.zeros((1 << _BUCKET_BITS) // _STRIPES, np.int64)
        )
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["stripe"]] += np.frombuffer(row["counts"], np.int32)
        if totals:
            yield pa.record_batch(
                {
                    "stripe": list(totals),
                    "counts": [total.tobytes() for total in totals.values()],
                }
            )

    schema = "stripe long, counts binary"
    partial_counts_df = map_batches(texts_df.select("text"), count_shingles, schema)
    counts = np.zeros((_STRIPES, (1 << _BUCKET_BITS) // _STRIPES), np.int64)
    for stripe, total in map_batches(
        partial_counts_df.repartition("stripe"), merge_counts, schema
    ).collect():
        counts[stripe] = np.frombuffer(total, np.int64)
    ranks = np.searchsorted(np.sort(counts, axis=None), counts.ravel())
    # Reduce ranks to 16 bits so that NumPy can sort them in linear time.
    return (ranks >> (_BUCKET_BITS - 16)).astype(np.uint16)


def _bucket_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _parity_signature(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = pa.array(lengths_to_offsets([len(array) for array in arrays]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
