from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from reeltide.llm.queries import packing_vocabulary
from reeltide.llm.tables import materialize
from tests.llm.support import row_multiset, replace_words, random_text, table
from tests.llm.test_tokens import unpack_token_ids, reference_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "abc cab bed"


def words(seed, count=120):
    return random_text(seed, count, "abcdef")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, "item_id long, text string", [(1, words("item", 30))]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    table(spark, SCHEMA, []).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_drops_only_expected_documents(spark, folder):
    clean_texts = {doc_id: words(doc_id) for doc_id in range(10)} | {
        10: words("long", 9_000)
    }
    dropped_by_stage = {
        "language_id": [
            (20, None),
            (21, ""),
            (22, "1 2 3"),
            (23, random_text(1, 50, "жзийклф")),
        ],
        "line_dedup": [(30, f"{FOOTER}\n ")],
        "jaccard_join": [
            (40, replace_words(clean_texts[1], 60)),
            (None, clean_texts[2]),
            (3, f"{clean_texts[3]}\n{FOOTER}"),
        ],
        "decontamination": [(50, f"{words(50)} {words('item', 30)}")],
    }
    rows = [
        (doc_id, f"{text}\n{FOOTER}", "en" if doc_id else None, None, None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (*case, None, "elsewhere", 0)
        for cases in dropped_by_stage.values()
        for case in cases
    ]

    docs_df = table(spark, SCHEMA, rows)
    remaining_ids = row_multiset(row[:1] for row in rows)
    for name, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        remaining_ids -= row_multiset(case[:1] for case in dropped_by_stage[name])
        assert (
            tuple(docs_df.columns) == DOCUMENT_COLUMNS
            and row_multiset(docs_df.select("doc_id")) == remaining_ids
        )
    assert row_multiset(docs_df.select("doc_id", "text", "n_chars")) == row_multiset(
        (*row, len(row[1])) for row in clean_texts.items()
    )

    packed_ids = {doc_id: [] for doc_id in clean_texts}
    for piece in STAGES[-1][1](spark, docs_df, folder).orderBy("piece").collect():
        packed_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert packed_ids == dict(
        zip(
            clean_texts,
            map(reference_encoder(packing_vocabulary()), clean_texts.values()),
        )
    )


def test_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
