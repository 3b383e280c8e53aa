"""A cache of token ids by word, backed by flat arrays for vectorized batch lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltide.llm.batches import to_bytes

MAX_WORD_BYTES = 64

# Bytes reserved for an average word and its token ids. Longer entries fill the cache sooner.
_WORD_BYTES, _ID_BYTES = 14, 24
_SLOTS_PER_WORD = 2
_PROBES = 6
_WEIGHTS = np.random.default_rng(0).integers(0, 1 << 32, MAX_WORD_BYTES, np.uint32)


class WordCache:
    """A linear-probing hash table of at most `capacity` words, using about 54 bytes per word.

    Every hit is verified against the stored word, so a collision can cost a lookup but never return
    the wrong entry. Entry indices start at 1; entry 0 represents a cache miss and has no token ids.
    """

    def __init__(self, capacity: int) -> None:
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity + _PROBES, np.int32)
        self._words = _BinaryBuffer(capacity, _WORD_BYTES)
        self._ids = _BinaryBuffer(capacity, _ID_BYTES)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the entry index of each word, or 0 for a cache miss."""
        entries = np.zeros(len(words), np.int32)
        pending, slots = self._home_slots(words)
        words = words.cast(pa.binary())
        cached_words = self._words.view()
        for _ in range(_PROBES):
            candidates = self._slots[slots]
            is_hit = pc.equal(
                cached_words.take(candidates), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            entries[pending[is_hit]] = candidates[is_hit]
            is_collision = ~is_hit & (candidates > 0)
            pending = pending[is_collision]
            slots = slots[is_collision] + 1
        return entries

    def ids(self, entries: np.ndarray) -> pa.Array:
        """Return each entry's token ids as a single binary value."""
        return self._ids.view().take(entries)

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Insert new, distinct words. If they do not fit, skip them and evict entries for later inserts."""
        cacheable_indices, slots = self._home_slots(words)
        words = words.take(cacheable_indices)
        ids = ids.take(cacheable_indices)
        if not (self._words.has_room_for(words) and self._ids.has_room_for(ids)):
            self._forget_newer_half()
            return
        entries = self._words.count + np.arange(len(words))
        self._words.extend(words)
        self._ids.extend(ids)
        for _ in range(_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            entries = entries[is_collision]
            slots = slots[is_collision] + 1

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the entries, since frequent words tend to be inserted early."""
        self._words.count = self._ids.count = count = (self._words.count + 1) // 2
        self._slots[self._slots >= count] = 0

    def _home_slots(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the non-empty words short enough to cache, and their initial probe slots."""
        lengths = pc.binary_length(words).to_numpy()
        cacheable_indices = np.flatnonzero((lengths > 0) & (lengths <= MAX_WORD_BYTES))
        data, offsets = to_bytes(words.take(cacheable_indices))
        byte_positions = np.arange(len(data)) - np.repeat(
            offsets[:-1], lengths[cacheable_indices]
        )
        hashes = np.add.reduceat(
            data * _WEIGHTS[byte_positions], offsets[:-1], dtype=np.uint32
        )
        return (
            cacheable_indices,
            hashes.astype(np.int64) * (len(self._slots) - _PROBES) >> 32,
        )


class _BinaryBuffer:
    """A fixed-size contiguous buffer of up to `capacity` binary values, plus an empty sentinel at index 0."""

    def __init__(self, capacity: int, average_bytes: int) -> None:
        self.count = 1
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._data = np.empty(capacity * average_bytes, np.uint8)

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)

    def has_room_for(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - int(self._offsets[self.count])
        return (
            self.count + len(values) < len(self._offsets)
            and len(to_bytes(values)[0]) <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_bytes(values)
        end = int(self._offsets[self.count])
        self._data[end : end + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = end + offsets
        self.count += len(values)
