"""Pack documents into training sequences using hierarchical best-fit bin packing, without unnecessary splits.

pieces = chunk_documents(docs, vocabulary)      # split only documents longer than a sequence
packed = pack_pieces(pieces)                    # assign each piece a sequence and an offset
sequences = assemble_sequences(packed)          # one row of token ids per sequence
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.llm.batches import from_bytes, lengths_to_offsets, slice_text_batches
from reeltide.llm.columns import id_and_text
from reeltide.llm.tables import hint_if_small, materialize
from reeltide.llm.tasks import Batches, map_batches, map_groups
from reeltide.llm.tokenizing import Vocabulary, task_encoder
from reeltide.sources.files import staging

SEQUENCE_TOKENS = 4096


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full text, append the EOS token, and split into pieces of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and
    `ids` (little-endian unsigned 32-bit integers). Null or empty text yields one piece with only the EOS
    token. Every row is tokenized, even with a null or duplicate `doc_id`; other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Batches:
        encoder = task_encoder(vocabulary)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": from_bytes(ids, piece_offsets, pa.binary()),
                }
            )

    return map_batches(
        docs.select(id_and_text()),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    fill_threshold: float = 0.99,
    group_items: int = 16_384,
    fan_in: int = 8,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    Pieces are hash-partitioned into groups of about `group_items`, and each group is packed using
    best-fit decreasing. Bins whose fill ratio reaches `fill_threshold` are final. The rest become the
    items of the next level, where `fan_in` groups are merged and repacked, until one group remains.
    Each group promotes at most `group_items // fan_in` bins, emptiest first, so task size stays bounded
    as the input grows. Only lengths go through the merge tree, not token ids.

    Input columns pass through, but `sequence_id` and `offset` are overwritten. Duplicate rows are
    separate pieces, ties in length are broken by input order, and empty input produces empty output.
    Rows whose length is null or outside 1 to `capacity` cannot be packed and get null in both columns.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must lie between 2 and group_items")
    # Generated ids are nondeterministic until they are materialized.
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("input"), F.monotonically_increasing_id().alias("item")
        )
    )
    items = indexed.select("item", F.col("input.length").cast("long").alias("length"))
    num_groups = max(-(-indexed.count() // group_items), 1)
    items = items.filter(F.col("length").between(1, capacity)).withColumn(
        "group", F.pmod(F.xxhash64("item"), num_groups)
    )

    with staging(pieces.sparkSession) as stage:
        levels = [stage(_pack_groups(items, capacity))]
        while num_groups > 1:
            num_groups = -(-num_groups // fan_in)
            is_underfull = (F.col("fill") < fill_threshold * capacity) & (
                F.col("fill_rank") < group_items // fan_in
            )
            bins = levels[-1].filter((F.col("offset") == 0) & is_underfull)
            items = bins.selectExpr(
                "bin AS item", "fill AS length", f"group DIV {fan_in} AS group"
            )
            levels.append(stage(_pack_groups(items, capacity)))
        placements = materialize(_resolve_placements(levels))

    output = (
        F.col("input")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(hint_if_small(placements), "item", "left")
        .select(output.alias("output"))
        .select("output.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus the `doc_ids` and `offsets` of its pieces for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, index)
        )
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each group. A bin takes the id of its first item; `fill_rank` ranks a group's bins by ascending fill."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        first_item_indices, offsets = pack_best_fit(lengths.tolist(), capacity)
        _, bins = np.unique(first_item_indices, return_inverse=True)
        fills = np.bincount(bins, lengths).astype(np.int64)
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "bin": group["item"].take(first_item_indices),
                "offset": offsets,
                "fill": fills[bins],
                "fill_rank": np.argsort(np.argsort(fills, kind="stable"))[bins],
            }
        )

    return map_groups(
        items,
        "group",
        pack_group,
        "group long, item long, bin long, offset long, fill long, fill_rank long",
    )


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by propagating parent placements down the merge tree."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        parent_placements = placements.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        placements = level.join(parent_placements, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements
