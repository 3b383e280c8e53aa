"""Find short test items inside long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that occur in a document. Unlike Jaccard similarity,
it does not decrease as the document grows, so the sketches cannot have a single fixed length.

Items are partitioned by size. Each partition stores the k smallest shingle hashes of each item (a
bottom-k MinHash), where k exceeds the number of missing shingles allowed for its largest item. A
document's sketch for a partition consists of its hashes up to the largest one the partition stores.
The fraction of an item's min-hashes in that sketch estimates containment. A pair is safely pruned if
its missing min-hashes exceed the allowed missing shingles; the rest are verified on exact word shingles.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltide.llm.batches import replace_with_spaces, slice_text_batches
from reeltide.llm.columns import id_and_text, row_key, sanitize_text
from reeltide.llm.shingles import (
    ceil_percent,
    shingle_hashes,
    sorted_unique,
    split_words,
)
from reeltide.llm.tables import hint_if_small, materialize
from reeltide.llm.tasks import Batches, map_batches

# Items are broadcast in blocks of this many characters, and each block takes one pass over the corpus.
BLOCK_CHARS = 16 << 20

# Min-hashes stored beyond an item's allowed misses. This many must match before a pair is worth verifying.
_GUARANTEED_MINIMA = 4
_FILTER_SLOTS_PER_MINIMUM = 16
_MIN_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least `percent` of the item's distinct `width`-word shingles."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Pair each document with every test item (`item_id`, `text`) it contains, with no false negatives.

    Returns `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and `containment`. Words are
    lowercased, and ASCII punctuation is treated as whitespace. Documents are never shuffled.

    Null texts and texts without words match nothing. A text with fewer than `width` words is a single
    shingle, so such an item only matches a document with exactly the same words. Null IDs are preserved,
    and results are deduplicated. If either input is empty, so is the result. Other columns are ignored.
    """
    matches = _find_contaminated_pairs(docs, items, rule, block_chars)
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches.select(
        "row.doc_id", "item_id", "item_shingles", "shared_shingles", containment
    ).distinct()


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds an item, preserving all columns."""
    contaminated = hint_if_small(
        _find_contaminated_pairs(docs, items, rule, block_chars)
        .select("row")
        .distinct(),
        F.lit(4),
    )
    keyed_docs = docs.select(F.struct("*").alias("input"), row_key().alias("row"))
    return keyed_docs.join(contaminated, "row", "left_anti").select("input.*")


@dataclass(frozen=True)
class _SizePartition:
    """MinHash sketches of similarly sized items, stored as sorted min-hashes with the item index of each."""

    minima: np.ndarray
    owners: np.ndarray
    smallest_document: int

    def owners_hit(self, doc_hashes: np.ndarray) -> list[np.ndarray]:
        """Return the item indices for each min-hash found in a document's sorted hashes."""
        sketch = doc_hashes[: np.searchsorted(doc_hashes, self.minima[-1], "right")]
        starts, ends = (
            np.searchsorted(self.minima, sketch, side) for side in ("left", "right")
        )
        return [
            self.owners[start:end]
            for start, end in zip(starts[ends > starts], ends[ends > starts])
        ]


class _ItemIndex:
    """Size-partitioned MinHash index over one block of items."""

    def __init__(self, items: Sequence[Row], rule: ContainmentRule) -> None:
        self.rule = rule
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self.words = _words(pa.array([item.text for item in items], pa.string()))
        shingle_sets = [
            sorted_unique(hashes) for hashes in shingle_hashes(self.words, rule.width)
        ]
        max_missing = [
            len(shingles) - ceil_percent(len(shingles), rule.percent)
            for shingles in shingle_sets
        ]

        size_buckets = defaultdict(list)
        for item, shingles in enumerate(shingle_sets):
            if len(shingles):
                size_buckets[len(shingles).bit_length()].append(item)
        self.needed_minima = np.zeros(len(shingle_sets), np.int64)
        self.partitions = []
        for members in size_buckets.values():
            k = max(max_missing[item] for item in members) + _GUARANTEED_MINIMA
            sketches = [shingle_sets[item][:k] for item in members]
            self.needed_minima[members] = [
                len(sketch) - max_missing[item]
                for item, sketch in zip(members, sketches)
            ]
            minima = np.concatenate(sketches)
            owners = np.repeat(members, [len(sketch) for sketch in sketches])
            order = np.argsort(minima)
            min_doc_shingles = ceil_percent(
                min(len(shingle_sets[item]) for item in members), rule.percent
            )
            self.partitions.append(
                _SizePartition(minima[order], owners[order], min_doc_shingles)
            )

        # Most document hashes are not in any item's sketch, and a prefilter on the low bits is enough to reject them.
        num_minima = sum(len(partition.minima) for partition in self.partitions)
        num_slots = max(
            1 << (_FILTER_SLOTS_PER_MINIMUM * num_minima).bit_length(),
            _MIN_FILTER_SLOTS,
        )
        self.may_be_minimum = np.zeros(num_slots, bool)
        for partition in self.partitions:
            self.may_be_minimum[self._slots(partition.minima)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.may_be_minimum) - 1)

    def candidates(self, hashes: np.ndarray) -> Sequence[int]:
        """Return the indices of items with enough min-hash matches among a document's shingle hashes."""
        filtered_hashes = hashes[self.may_be_minimum[self._slots(hashes)]]
        if not len(filtered_hashes):
            return []
        filtered_hashes = sorted_unique(filtered_hashes)
        eligible_partitions = [
            partition
            for partition in self.partitions
            if len(hashes) >= partition.smallest_document
        ]
        hits = [
            owners
            for partition in eligible_partitions
            for owners in partition.owners_hit(filtered_hashes)
        ]
        if not hits:
            return []
        item_indices, hit_counts = np.unique(np.concatenate(hits), return_counts=True)
        return item_indices[hit_counts >= self.needed_minima[item_indices]].tolist()

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, item shingle count, shared shingle count) for each item a text contains."""
        words = _words(texts)
        for row_index, hashes in enumerate(shingle_hashes(words, self.rule.width)):
            if candidates := self.candidates(hashes):
                doc_shingles = _exact_shingles(words[row_index], self.rule.width)
                for item_index in candidates:
                    item_shingles = _exact_shingles(
                        self.words[item_index], self.rule.width
                    )
                    num_shared = len(item_shingles & doc_shingles)
                    if num_shared >= ceil_percent(
                        len(item_shingles), self.rule.percent
                    ):
                        yield row_index, item_index, len(item_shingles), num_shared


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(replace_with_spaces(pc.utf8_lower(texts), string.punctuation))


def _exact_shingles(words: pa.ListScalar, width: int) -> set[tuple[str, ...]]:
    tokens = words.values.to_numpy(zero_copy_only=False).tolist()
    return set(zip(*(tokens[shift:] for shift in range(min(width, len(tokens))))))


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule, block_chars: int
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    return reduce(
        DataFrame.union,
        (
            _search_index(texts, _ItemIndex(block, rule))
            for block in _iter_item_blocks(items, block_chars)
        ),
    )


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield the distinct non-empty items in at least one block. Only a single-item block can exceed `block_chars`."""
    block, num_chars = [], 0
    for item in (
        items.select(id_and_text("item_id"))
        .filter("text != ''")
        .distinct()
        .toLocalIterator()
    ):
        if block and num_chars + len(item.text) > block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text)
    yield block


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            if matches := list(broadcast_index.value.search(batch["text"])):
                row_indices, item_indices, item_shingles, shared_shingles = np.array(
                    matches
                ).T
                yield pa.record_batch(
                    {
                        "row": batch["row"].take(row_indices),
                        "item_id": broadcast_index.value.item_ids.take(item_indices),
                        "item_shingles": item_shingles,
                        "shared_shingles": shared_shingles,
                    }
                )

    schema = f"row {dict(texts.dtypes)['row']}, item_id long, item_shingles long, shared_shingles long"
    try:
        return materialize(map_batches(texts, search_partition, schema))
    finally:
        broadcast_index.destroy()
