"""Tests for tokenization, sequence packing and the token store."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reeltide.llm import token_store
from reeltide.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_pieces,
)
from reeltide.llm.token_store import read_token_store, write_token_store
from reeltide.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import row_multiset, make_documents_df, random_text, table

EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (9, " \n"),
    (4, "Twice."),
    (4, "Twice."),
    (4, "Anew."),
    (None, "no id"),
    (-1, "漢字 🙂"),
]
FRAGMENTS = [
    *" \n\t\r.,'sAΣé1ि漢🙂\x85\xa0 　́\x1c",
    "  ",
    "\n\n",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def unpack_token_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    vocabulary = Vocabulary.load(file, end_id=1)
    encoder = Encoder(vocabulary)
    reference_encode = reference_encoder(vocabulary)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("cached_words", [1, 150])
def test_word_cache_overflow_does_not_change_token_ids(vocabulary, cached_words):
    encoder = Encoder(vocabulary, cached_words)
    reference_encode = reference_encoder(vocabulary)
    for text in (
        f"{random_text(i % 7, 30)} {random_text(i, 10)} {'z' * 80}" for i in range(60)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split("|", "removed")
    encoder = Encoder(Vocabulary(tokenizer.to_str(), end_id=1))
    assert encoder.encode(pa.array(["a b|a b"]))[0].tolist() == [70_000, 70_000, 1]
    assert encoder.largest_id == 70_000


def test_special_tokens_can_be_encoded_as_plain_text():
    encoder = Encoder(
        Vocabulary.load("byte_bpe_50k.json", end_id=0, special_as_text=True)
    )
    assert 50_256 not in encoder.encode(pa.array(["a <|endoftext|>"]))[0]


def test_best_fit_selects_tightest_bin():
    assert pack_best_fit([6, 7, 3, 4, 1], capacity=10) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 6, 0],
    )


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark, vocabulary):
    reference_encode = reference_encoder(vocabulary)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a" + " a" * 62),
        (11, "a" + " a" * 63),
        (12, random_text(1, 20_000)),
    ]
    packed_df = pack_pieces(
        chunk_documents(make_documents_df(spark, rows), vocabulary, capacity=64),
        capacity=64,
    )
    pieces = packed_df.collect()
    expected = [
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in ((doc_id, reference_encode(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert row_multiset(
        (row.doc_id, row.piece, row.start, *unpack_token_ids(row.ids)) for row in pieces
    ) == row_multiset(expected)

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    } == validated_sequence_lengths(pieces, 64)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in pieces
    )


def test_tree_merge_combines_underfilled_bins_across_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(1_000)]
    # Each of the 63 groups fills just over a third of one sequence.
    pieces_df = table(spark, "length long", zip(lengths))
    packed_rows = pack_pieces(
        pieces_df, capacity=2_048, group_items=16, fan_in=4
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert (
        len(validated_sequence_lengths(packed_rows, 2_048))
        <= 1.25 * sum(lengths) / 2_048
    )


def test_rows_with_invalid_lengths_are_kept_with_null_offsets(spark):
    packed_df = pack_pieces(
        table(spark, "length long", [(None,), (0,), (11,), (10,)]), capacity=10
    )
    assert row_multiset(packed_df.select("length", "offset", "bin")) == row_multiset(
        [(None, None, "x"), (0, None, "x"), (11, None, "x"), (10, 0, "x")]
    )


def test_packing_handles_empty_input(spark, vocabulary):
    assert pack_pieces(
        chunk_documents(make_documents_df(spark, []), vocabulary)
    ).isEmpty()


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    rows = [
        (doc_id, f"{random_text(doc_id % 9, 40)} {random_text(doc_id, 3)}")
        for doc_id in range(400, 10, -1)
    ]
    rows += [*EDGE_CASE_ROWS, (10, random_text(1, 50_000))]
    store_dir = tmp_path_factory.mktemp("store")
    write_token_store(
        make_documents_df(spark, rows), str(store_dir), vocabulary, shards=3
    )
    return store_dir, sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    )


def test_store_round_trips_all_documents_in_order(spark, vocabulary, store):
    store_dir, rows = store
    encoded_docs = list(map(reference_encoder(vocabulary), (text for _, text in rows)))
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        encoded_docs,
    )
    stored_rows = sorted(
        read_token_store(spark, str(store_dir)).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in stored_rows
    ] == list(expected)


def test_reads_documents_by_id_and_ignores_orphaned_shards(spark, vocabulary, store):
    store_dir, rows = store
    # Simulate a partial shard left by a failed task attempt.
    (store_dir / "shards" / "00000001-lost.bin").write_bytes(b"half a shard")
    reference_encode = reference_encoder(vocabulary)
    texts = dict(rows)
    stored_rows = read_token_store(
        spark, str(store_dir), doc_ids=[17, 19, 399]
    ).collect()
    assert {row.doc_id: unpack_token_ids(row.ids) for row in stored_rows} == {
        doc_id: reference_encode(texts[doc_id]) for doc_id in (17, 19, 399)
    }


def test_shard_count_scales_and_hot_key_is_split_across_shards(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_SHARD", 25)
    rows = [(max(i, 150), random_text(i, 8)) for i in range(300)]
    write_token_store(make_documents_df(spark, rows), str(tmp_path), vocabulary)
    shard_sizes = [
        size
        for _, size in spark.read.parquet(str(tmp_path / "index"))
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 12 and max(shard_sizes) < 50

    reference_encode = reference_encoder(vocabulary)
    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    actual = [
        unpack_token_ids(row.ids)
        for row in sorted(stored_rows, key=lambda row: row.start)
    ]
    assert actual == [reference_encode(text) for _, text in sorted(rows)]


def test_dictionary_compression_reduces_short_document_size(spark, store):
    short_docs_df = spark.read.parquet(str(store[0] / "index")).filter("doc_id > 10")
    assert short_docs_df.selectExpr("sum(size) / sum(2 * n_tokens)").first()[0] < 0.4


def test_empty_store_is_readable_and_rejects_overwrite_and_dictionary_mismatch(
    spark, vocabulary, tmp_path
):
    write_token_store(make_documents_df(spark, []), str(tmp_path), vocabulary)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, []), str(tmp_path), vocabulary)

    # Simulate a mismatched dictionary. Delete the checksum file so Hadoop does not catch it first.
    (tmp_path / ".dictionary.crc").unlink()
    (tmp_path / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="another dictionary"):
        read_token_store(spark, str(tmp_path))
