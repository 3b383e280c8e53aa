from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import Row

from reeltide.llm import jaccard, size_aware
from reeltide.llm.components import connected_components
from reeltide.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from reeltide.llm.shingle_sets import SimilarityRule, compare_texts
from reeltide.llm.size_aware import choose_size_boundary
from reeltide.sources.files import staging
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    replace_words,
    random_text,
    shingles,
    table,
)


def make_texts():
    """Build near-duplicate clusters of varied text length, with similarities around the threshold, plus edge cases."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "É b c",
        "é b c",
        "a a a a",
        "a a a",
    ]
    texts += [random_text(0, 11), random_text(0, 12)]
    for cluster_id, num_words in enumerate([6, 12, 14, 25, 40, 70, 99, 130, 260, 700]):
        variants = [random_text(f"family {cluster_id}", num_words)]
        for i in range(24):
            parent = rng.choice(variants)
            mutated = replace_words(
                parent,
                *rng.sample(range(num_words), rng.randint(0, 1 + num_words // 45)),
                mark=i,
            )
            variants.append(
                rng.choice([mutated, f"{mutated} more{i}", mutated.partition(" ")[2]])
            )
        texts += variants
    texts += [
        random_text("long", 30_000),
        replace_words(random_text("long", 30_000), 5, 29_000),
    ]
    rng.shuffle(texts)
    return texts


def reference_edges(shingle_sets, threshold_percent):
    def is_similar(a, b):
        overlap = len(a & b)
        return a and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if is_similar(a, b)
    ]


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(size_aware, "TILE_ENTRIES", 7)


@pytest.mark.parametrize(
    ("rule", "boundary"), [(SimilarityRule(3, 90), None), (SimilarityRule(5, 80), 66)]
)
def test_components_match_brute_force(spark, small_tiles, rule, boundary):
    texts = make_texts()
    shingle_sets = [shingles(text, rule.width) for text in texts]
    labels = reference_components(
        len(texts), reference_edges(shingle_sets, rule.percent)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]
    assert row_multiset(
        find_similarity_components(
            make_documents_df(spark, enumerate(texts)), rule, boundary
        )
    ) == row_multiset(expected)


@pytest.mark.parametrize("boundary", [0, 97])
def test_finds_all_similar_pairs_on_both_sides_of_size_boundary(
    spark, small_tiles, boundary
):
    texts = make_texts()
    members, edges = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), SimilarityRule(3, 90), boundary
    )
    set_ids = {row.doc_id: row.set_id for row in members.collect()}
    expected = {
        frozenset((set_ids[a], set_ids[b]))
        for a, b in reference_edges([shingles(text, 3) for text in texts], 90)
    }
    actual = [sorted((row.set_a, row.set_b)) for row in edges.collect()]
    assert sorted(actual) == sorted(sorted(pair) for pair in expected if len(pair) == 2)


@pytest.mark.parametrize("has_original", [True, False])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, has_original
):
    pair_counts = []

    def count_and_compare(pairs, rule):
        pair_counts.append(pairs.count())
        return compare_texts(pairs, rule)

    monkeypatch.setattr(jaccard, "compare_texts", count_and_compare)
    # All variants match the original, but match each other only if they share one of their two edit positions.
    original = random_text("group", 190)
    rng = random.Random(1)
    texts = [
        replace_words(original, *rng.sample(range(5, 185, 20), 2), mark=i)
        for i in range(900)
    ]
    result = find_similarity_components(
        make_documents_df(spark, enumerate(texts + [original] * has_original)),
        SimilarityRule(3, 90),
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert sum(pair_counts) < 4 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (random_text(seed, 200) for seed in range(3))
    expected = [
        (1, first),
        (2, second),
        (2, third),
        (None, "no id"),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (1, first),
        (4, replace_words(first, 50)),
        (None, second),
        (5, third.upper()),
    ]
    result = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert row_multiset(result.select("doc_id", "text", "row")) == row_multiset(
        (*row, "x") for row in expected
    )


def test_handles_empty_input(spark):
    assert find_similarity_components(make_documents_df(spark, [])).isEmpty()


def test_size_boundary_is_chosen_by_estimated_cost():
    def make_size_classes(*scan_costs):
        costs = zip((10, 100, 1_000), (1, 50, 5_000), scan_costs)
        return [
            Row(smallest=size, largest=size, subsets=subsets, scans=scans)
            for size, subsets, scans in costs
        ]

    assert choose_size_boundary(make_size_classes(3, 12, 100), 90) == 100
    assert choose_size_boundary(make_size_classes(3, 900, 100), 90) == 1_000
    assert choose_size_boundary(make_size_classes(3, 900, 9_000), 90) > 1_000


def test_merges_components_across_tasks(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    edges = [
        *zip(nodes[:19], nodes[1:20]),
        *((nodes[20], leaf) for leaf in nodes[21:55]),
    ]
    edges_df = table(spark, "a long, b long", edges).select("a", "b")
    with staging(spark) as stage:
        actual = dict(
            connected_components(edges_df, stage, edges_per_task=30).collect()
        )
    assert actual == {
        node: root
        for node, root in enumerate(reference_components(60, edges))
        if node != root
    }
