from __future__ import annotations

import random

import pytest
from pyspark.sql import Row

from reeltide.llm import decontamination
from reeltide.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    replace_words,
    random_text,
    shingles,
    table,
)

BENCHMARK_ITEMS = [
    (i, random_text(f"item {i}", num_words))
    for i, num_words in enumerate([5, 9, 14, 29, 54, 130, 400])
]
BENCHMARK_ITEMS += [
    (7, "two words"),
    (8, None),
    (9, "?!"),
    (None, random_text("nameless", 20)),
    BENCHMARK_ITEMS[3],
]


def make_documents():
    rng = random.Random(1)
    rows = []
    for doc_id in range(300):
        text = rng.choice(BENCHMARK_ITEMS[:7])[1]
        num_words = len(text.split())
        leaked_text = replace_words(
            text, *rng.sample(range(num_words), rng.randint(0, 1 + num_words // 16))
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, rng.randint(0, 60))} {leaked_text} {random_text(-doc_id, 30)}",
            )
        )
    item_words = BENCHMARK_ITEMS[5][1].split()
    return rows + [
        (300, f"{random_text(1, 60_000)} {BENCHMARK_ITEMS[0][1]}"),
        (
            301,
            f"{' '.join(item_words[65:])} {random_text(2, 5_000)} {' '.join(item_words[:65])}",
        ),
        (302, BENCHMARK_ITEMS[3][1].upper().replace(" ", ",\n")),
        (303, "Two words."),
        (304, "these two words are not the item"),
        (305, None),
        (306, ""),
        (None, BENCHMARK_ITEMS[10][1]),
        *[(307, BENCHMARK_ITEMS[2][1])] * 2,
        (307, "clean, under the id of a leak"),
    ]


def reference_leaks(rows):
    shingled_items = [
        (item_id, shingles(text, 5, "[a-z0-9]+")) for item_id, text in BENCHMARK_ITEMS
    ]
    return {
        (doc_id, text, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, text, doc_shingles in (
            (*row, shingles(row[1], 5, "[a-z0-9]+")) for row in rows
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    }


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, "item_id long, text string", BENCHMARK_ITEMS)


@pytest.mark.parametrize("block_chars", [10**6, 2_000])
def test_find_contamination_matches_brute_force(spark, items, block_chars):
    rows = make_documents()
    expected = {
        (doc_id, *match_fields) for doc_id, _, *match_fields in reference_leaks(rows)
    }
    result = find_contamination(
        make_documents_df(spark, rows), items, block_chars=block_chars
    )
    assert row_multiset(result.drop("containment")) == row_multiset(expected)
    assert {300, 301, 302, 303} <= {doc_id for doc_id, *_ in expected} and 100 < len(
        expected
    ) < 280


def test_only_contaminated_rows_are_dropped(spark, items):
    rows = make_documents()
    contaminated = {leak[:2] for leak in reference_leaks(rows)}
    result = drop_contaminated(make_documents_df(spark, rows), items).select(
        "doc_id", "text", "row"
    )
    assert row_multiset(result) == row_multiset(
        (*row, "x") for row in rows if row not in contaminated
    )


def test_sketches_prune_low_overlap_candidates_before_verification():
    text = BENCHMARK_ITEMS[6][1]
    index = decontamination._ItemIndex([Row(item_id=1, text=text)], ContainmentRule())
    (hashes,) = decontamination.shingle_hashes(index.words, 5)
    assert len(index.partitions[0].minima) < len(hashes) / 4
    assert (index.candidates(hashes), index.candidates(hashes[:3].repeat(200))) == (
        [0],
        [],
    )


def test_handles_empty_documents_and_empty_benchmark(spark, items):
    assert find_contamination(make_documents_df(spark, []), items).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a text")]), items.limit(0)
        ).count()
        == 1
    )
