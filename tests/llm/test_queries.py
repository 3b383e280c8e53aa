from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from reeltide.llm import queries
from reeltide.llm.tokenizing import Vocabulary
from tests.llm.support import row_multiset, run_sql
from tests.llm.test_chat import sha256
from tests.llm.test_licenses import reference_scan
from tests.llm.test_pii import REFERENCE_RULES, reference_spans
from tests.llm.test_tokens import reference_encoder, validated_sequence_lengths


@pytest.fixture(scope="module")
def texts(sample_folder):
    docs = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name",
    ["benchmark_leaks", "jaccard_components", "nearest_vectors", "deduplicated_lines"],
)
def test_query_matches_sql_definition(spark, sample_folder, name):
    expected = run_sql(queries.sql_definition(name), sample_folder)
    assert (
        expected
        and row_multiset(getattr(queries, name)(spark, sample_folder)) == expected
    )


def test_pii_counts_and_digests_match_reference(spark, sample_folder, texts):
    rows = queries.personal_data_spans(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            serialized_spans.count(f"{kind}:") for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            serialized_spans
        )


def test_license_labels_match_reference(spark, sample_folder, texts):
    rows = queries.license_labels(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        n_words, matches = reference_scan(texts[row.doc_id])
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert tuple(row)[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert any("apache-2.0" in row.labels for row in rows)


def test_packed_pieces_use_near_optimal_sequence_count(spark, sample_folder, texts):
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    tokens_by_doc = dict(
        zip(texts, map(reference_encoder(queries.packing_vocabulary()), texts.values()))
    )
    assert row_multiset(
        (row.doc_id, row.start, row.ids_crc32) for row in pieces
    ) == row_multiset(
        (doc_id, start, crc32(ids[start : start + 4096]))
        for doc_id, ids in tokens_by_doc.items()
        for start in range(0, len(ids), 4096)
    )
    sequence_lengths = validated_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2


def test_stored_token_ids_match_reference(spark, sample_folder, texts):
    encoded_docs = list(
        map(
            reference_encoder(Vocabulary.load("byte_bpe_50k.json", end_id=0)),
            texts.values(),
        )
    )
    expected = zip(
        texts,
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        map(crc32, encoded_docs),
    )
    assert row_multiset(queries.stored_token_ids(spark, sample_folder)) == row_multiset(
        expected
    )


def test_language_id_covers_all_documents_and_pages(spark, sample_folder, texts):
    languages_df = queries.identified_languages(spark, sample_folder)
    n_docs, n_pages, acceptance_rate = languages_df.selectExpr(
        "count(doc_id)", "count(page_id)", "avg(int(accepted))"
    ).first()
    assert (n_docs, n_pages) == (
        len(texts),
        pq.read_table(f"{sample_folder}/pages.parquet").num_rows,
    )
    assert acceptance_rate > 0.98
