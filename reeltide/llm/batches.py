"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of times the size of their text, so text is handled in slices.
SLICE_BYTES = 1 << 20


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows. A slice weighs no more than `limit` plus the weight of its first row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(weights) // limit)) + 1
    for first, end in pairwise([0, *cuts, batch.num_rows]):
        if end > first:
            yield batch.slice(first, end - first)


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `SLICE_BYTES` of text. No text is cut, and none may be null."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries in a row, uncopied, and the offsets that separate them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Strings or binaries that view `data`, cut at offsets that count its elements."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    )


def replace_with_spaces(texts: pa.Array, characters: str) -> pa.Array:
    """The texts with each of the given ASCII characters replaced by a space."""
    data, offsets = to_bytes(texts)
    table = bytes.maketrans(characters.encode("ascii"), b" " * len(characters))
    return from_bytes(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets, pa.string()
    )
