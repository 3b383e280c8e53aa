"""Word splitting and shingle hashing for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reeltide.llm.batches import lengths_to_offsets

# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. Empty and whitespace-only texts become null."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def shingle_hashes(words: pa.ListArray, width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's `width`-word shingles, in order and including duplicates.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    offsets = lengths_to_offsets(words.value_lengths().fill_null(0).to_numpy())
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[encoded.indices.to_numpy()]

    # Zero-pad each text so that shingles never span two texts and short texts fill a whole shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    shingles = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * width
        shingles.append(
            hashes[
                padded_start : padded_start + max(end - start - width + 1, end > start)
            ]
        )
    return shingles


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate hashes. Several times faster than `np.unique` on document-sized arrays."""
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]


def ceil_percent(size: int, percent: int) -> int:
    """Return `ceil(size * percent / 100)`, using integer arithmetic to avoid rounding errors."""
    return -(-size * percent // 100)
