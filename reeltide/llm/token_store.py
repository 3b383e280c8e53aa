"""Binary storage for token ids, with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on serialized id arrays. A store is a folder with this layout:

    dictionary      the zstandard dictionary
    shards/*.bin    MAGIC, the dictionary's SHA-256, then one frame per document in doc_id order
    index/          Parquet: doc_id, start, n_tokens, and the shard, offset and size of the frame
    manifest.json   id width, end-of-document id, and dictionary and tokenizer hashes; written last

A frame holds little-endian unsigned 16-bit ids, or 32-bit ids if the vocabulary requires them. Each task
attempt writes a uniquely named shard, and the index references only shards from attempts that Spark
committed, so executor loss and task retries cannot corrupt a store.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltide.llm.batches import (
    from_bytes,
    lengths_to_offsets,
    slice_by_weight,
    slice_text_batches,
)
from reeltide.llm.columns import id_and_text, deterministic_random
from reeltide.llm.tables import hint_if_small
from reeltide.llm.tasks import Batches, map_batches
from reeltide.llm.tokenizing import ID_TYPE, Encoder, Vocabulary, task_encoder
from reeltide.session import get_shuffle_partitions
from reeltide.sources.files import (
    exists,
    make_folder,
    qualify_path,
    read_bytes,
    staging,
    write_bytes,
)

MAGIC = b"RTIDS001"

DOCUMENTS_PER_SHARD = 200_000

# The dictionary mainly benefits short documents, so it is trained on whole documents up to this size.
SHORT_TEXT_BYTES = 8192
_READ_TOKENS = 1 << 20
_BORDER_CHARS = 32


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    id_type: str
    end_id: int
    dictionary_sha256: str
    tokenizer_sha256: str

    @property
    def shard_header(self) -> bytes:
        return MAGIC + bytes.fromhex(self.dictionary_sha256)


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    dictionary_bytes: int = 65_536,
    sample_documents: int = 1_000,
    level: int = 3,
) -> Manifest:
    """Tokenize each full text, append the end-of-document id, and write a new store in ascending `doc_id` order.

    `folder` must be empty or absent, and accessible to all executors through PyArrow. At most `shards`
    shards are written: by default one per shuffle partition or one per `DOCUMENTS_PER_SHARD` documents,
    whichever is more. The dictionary is trained on at most `sample_documents` short documents; it affects
    only the size of the store, not its content.

    A null or empty text is stored as just the end-of-document id. Every row is stored: rows with duplicate
    ids are ordered by text, and null ids sort last. Empty input produces an empty, readable store. Other
    columns are ignored.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    shard_folder = make_folder(spark, f"{folder}/shards")
    texts_df = docs_df.select(id_and_text())
    num_docs = texts_df.count()
    shards = shards or max(
        get_shuffle_partitions(spark), -(-num_docs // DOCUMENTS_PER_SHARD)
    )

    encoder = Encoder(vocabulary)
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    samples = _serialize_token_ids(
        encoder, _sample_short_texts(texts_df, num_docs, sample_documents), id_type
    )
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    manifest = Manifest(
        id_type,
        vocabulary.end_id,
        hashlib.sha256(dictionary).hexdigest(),
        vocabulary.sha256,
    )

    def write_shard(batches: Batches) -> Batches:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard_encoder = task_encoder(vocabulary)
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        file_system, path = _resolve_filesystem(f"{shard_folder}/{shard_name}")
        token_offset = 0
        with file_system.open_output_stream(path) as file:
            file.write(manifest.shard_header)
            for batch in chain([first_batch], slices):
                serialized_ids = _serialize_token_ids(
                    shard_encoder, batch["text"], id_type
                )
                frames = [compressor.compress(ids) for ids in serialized_ids]
                n_tokens = (
                    np.array([len(ids) for ids in serialized_ids])
                    // np.dtype(id_type).itemsize
                )
                frame_sizes = np.array([len(frame) for frame in frames])
                index_entries = {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + lengths_to_offsets(n_tokens)[:-1],
                    "n_tokens": n_tokens,
                    "shard": pa.repeat(shard_name, len(frames)),
                    "offset": file.tell() + lengths_to_offsets(frame_sizes)[:-1],
                    "size": frame_sizes,
                }
                file.write(b"".join(frames))
                token_offset += n_tokens.sum()
                yield pa.record_batch(index_entries)

    id_order = F.asc_nulls_last("doc_id")
    # Prefixes sort like the full texts, so rows with a duplicate or null id can be split across range partitions.
    text_prefix = F.left("text", F.lit(_BORDER_CHARS))
    sorted_df = texts_df.repartitionByRange(
        shards, id_order, text_prefix
    ).sortWithinPartitions(id_order, "text")
    schema = (
        "doc_id long, start long, n_tokens long, shard string, offset long, size long"
    )
    with staging(spark) as stage:
        _with_global_offsets(
            stage(map_batches(sorted_df, write_shard, schema))
        ).write.parquet(f"{folder}/index")
    write_bytes(spark, f"{folder}/dictionary", dictionary)
    write_bytes(
        spark,
        f"{folder}/manifest.json",
        json.dumps(asdict(manifest), indent=2).encode(),
    )
    return manifest


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents in a store, or only the frames for `doc_ids`.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and `ids` (little-endian unsigned
    32-bit integers). Fails on a mismatched dictionary, a mismatched shard header or a corrupt frame.
    """
    manifest = Manifest(**json.loads(read_bytes(spark, f"{folder}/manifest.json")))
    dictionary = read_bytes(spark, f"{folder}/dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(f"{folder} was written with another dictionary")
    shard_folder = qualify_path(spark, f"{folder}/shards")

    def read_frames(batches: Batches) -> Batches:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for group in _group_adjacent_frames(batches):
            file_system, path = _resolve_filesystem(
                f"{shard_folder}/{group['shard'][0].as_py()}"
            )
            frame_offsets = lengths_to_offsets(group["size"].to_numpy())
            with file_system.open_input_file(path) as file:
                if file.read(len(manifest.shard_header)) != manifest.shard_header:
                    raise ValueError(f"{path} was written with another dictionary")
                frames = file.read_at(frame_offsets[-1], group["offset"][0].as_py())
            id_arrays = [
                np.frombuffer(
                    decompressor.decompress(frames[start:end]), manifest.id_type
                )
                for start, end in pairwise(frame_offsets)
            ]
            n_tokens = np.array([len(ids) for ids in id_arrays])
            ids = from_bytes(
                np.concatenate(id_arrays, dtype=ID_TYPE),
                lengths_to_offsets(n_tokens),
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "doc_id": group["doc_id"],
                    "start": group["start"],
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )

    index_df = spark.read.parquet(f"{folder}/index")
    if doc_ids is None:
        # The index is tiny compared with the frames, so its input splits would give too little parallelism.
        index_df = index_df.repartitionByRange(
            get_shuffle_partitions(spark), "start"
        ).sortWithinPartitions("start")
    else:
        index_df = index_df.filter(F.col("doc_id").isin(list(doc_ids)))
    return map_batches(
        index_df, read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sample_short_texts(texts_df: DataFrame, total_rows: int, count: int) -> pa.Array:
    """Sample at most `count` short texts uniformly from a table of `total_rows` rows."""
    is_sampled = deterministic_random("doc_id") < count / max(total_rows, 1)
    sample_df = texts_df.filter(
        is_sampled & (F.octet_length("text") <= SHORT_TEXT_BYTES)
    ).orderBy(deterministic_random("doc_id"), "text")
    return pa.array([row.text for row in sample_df.take(count)], pa.string())


def _serialize_token_ids(
    encoder: Encoder, texts: pa.Array, id_type: str
) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    ids = ids.astype(id_type)
    return [ids[start:end].tobytes() for start, end in pairwise(offsets)]


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. Zstandard accepts arbitrary bytes as a raw-content dictionary.
        return b"".join(samples)[:size].rjust(8, b"\0")


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global ones by adding the token counts of preceding shards, by name."""
    totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    offsets_df = totals_df.select(
        "shard",
        (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias(
            "shift"
        ),
    )
    shifted_df = index_df.join(hint_if_small(offsets_df), "shard").withColumn(
        "start", F.col("start") + F.col("shift")
    )
    return shifted_df.select(index_df.columns)


def _group_adjacent_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split index entries into size-bounded groups of contiguous frames, each fetchable in a single read."""
    for batch in batches:
        shard = batch["shard"].dictionary_encode().indices.to_numpy()
        offset = batch["offset"].to_numpy()
        size = batch["size"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (shard[1:] != shard[:-1]) | (offset[1:] != (offset + size)[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, batch.num_rows]):
            group = batch.slice(start, end - start)
            yield from slice_by_weight(
                group, group["n_tokens"].to_numpy(), _READ_TOKENS
            )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)
