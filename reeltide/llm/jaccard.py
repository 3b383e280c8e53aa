"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated up front, so exact duplicates never generate pairs.
`size_aware` generates candidate pairs of sets with no false negatives, and each is verified on its texts.

For all functions in this module: a null text, or one without words, has an empty set and matches
nothing. All rows are included, even with a null or duplicate `doc_id`. Empty input returns an empty result.
`boundary` overrides the size threshold at which sets count as large, and never affects the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.llm.columns import row_key, sanitize_text
from reeltide.llm.components import connected_components
from reeltide.llm.shingle_sets import SimilarityRule, compare_texts, profile_sets
from reeltide.llm.size_aware import SizeAwareIndex
from reeltide.llm.tables import hint_if_small, join_lookup, materialize
from reeltide.operators.joining import salted_join
from reeltide.operators.picking import first_per_key
from reeltide.sources.files import Stage, staging


class SimilarPairs(NamedTuple):
    """`members` has `doc_id`, `n_shingles` and `set_id`; `links` has `set_a`, `set_b` and `jaccard`."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    boundary: int | None = None,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, along with the document-to-set mapping.

    A group of n near-duplicates can have n * (n - 1) / 2 pairs. If only the groups are needed, use
    `find_similarity_components`, which avoids enumerating the pairs. Other columns of `docs` are ignored.
    """
    with staging(docs.sparkSession) as stage:
        corpus = _Corpus.read(docs, rule, boundary, stage)
        candidates = corpus.index.candidate_pairs(corpus.index.open_lists(stage))
        links = corpus.verified(candidates).toDF("set_a", "set_b", "jaccard")
        members = corpus.members.selectExpr(
            "row.doc_id", "size AS n_shingles", "set_id"
        )
        return SimilarPairs(materialize(members), materialize(links))


def find_similarity_components(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    boundary: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every row.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own; it is
    null only if all of them are. Other columns of `docs` are ignored.
    """
    components = _assign_components(docs, rule, boundary)
    return components.selectExpr(
        "row.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    boundary: int | None = None,
) -> DataFrame:
    """Keep exactly one row per component, choosing one with the smallest `doc_id` and preserving all columns."""
    duplicates = _assign_components(docs, rule, boundary).filter("NOT is_leader")
    duplicate_keys = materialize(
        duplicates.selectExpr("row", "row = leader AS repeats_leader").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("input"), row_key().alias("row"))
    deduplicated = keyed_docs.join(
        hint_if_small(duplicate_keys, F.lit(5)), "row", "left_anti"
    )
    # The anti join also drops a leader that shares its ID and text with a duplicate, so add one copy back.
    if not (dropped_leader_keys := duplicate_keys.filter("repeats_leader")).isEmpty():
        leader_copies = keyed_docs.join(
            hint_if_small(dropped_leader_keys, F.lit(5)), "row", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(leader_copies, ["row"], "to_json(input)")
        )
    return deduplicated.select("input.*")


@dataclass(frozen=True)
class _Corpus:
    """Texts keyed by `row`, per-row metadata (unique `number`, `size` and `set_id`), and the shingle set index."""

    texts: DataFrame
    members: DataFrame
    index: SizeAwareIndex
    rule: SimilarityRule
    stage: Stage

    @classmethod
    def read(
        cls, docs: DataFrame, rule: SimilarityRule, boundary: int | None, stage: Stage
    ) -> _Corpus:
        texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
        # Generated IDs are only stable once they are materialized.
        profiles = stage(
            profile_sets(texts, rule).withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        by_set = profiles.filter("size > 0").groupBy("fingerprint")
        duplicate_sets = stage(
            by_set.agg(
                F.min("number").alias("set_id"), F.count("*").alias("count")
            ).filter("count > 1")
        )
        members = join_lookup(
            profiles.select("row", "number", "size", "fingerprint"),
            duplicate_sets,
            ["fingerprint"],
            "left",
        )
        members = stage(
            members.selectExpr(
                "row", "number", "size", "coalesce(set_id, number) AS set_id"
            )
        )

        duplicate_ids = hint_if_small(
            members.filter("number != set_id").select("number")
        )
        distinct_sets = profiles.join(
            duplicate_ids, "number", "left_anti"
        ).withColumnRenamed("number", "set_id")
        return cls(
            texts,
            members,
            SizeAwareIndex.build(distinct_sets, rule.percent, stage, boundary),
            rule,
            stage,
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold. Only texts used by a pair are joined."""
        pairs = self.stage(pairs)
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", F.lit(None).cast("double"))
        pair_counts = (
            pairs.select(F.explode(F.array("a", "b")).alias("set_id"))
            .groupBy("set_id")
            .count()
        )
        candidate_sets = self.stage(
            self.index.sets.select("set_id", "row").join(pair_counts, "set_id")
        )
        candidate_texts = self.texts.join(
            hint_if_small(candidate_sets, F.lit(5)), "row"
        ).select("set_id", "text")
        texts = self.stage(first_per_key(candidate_texts, ["set_id"], "set_id"))
        for side in ("a", "b"):
            counts = candidate_sets.withColumnRenamed("set_id", side)
            pairs = salted_join(
                pairs, texts.toDF(side, f"text_{side}"), [side], counts=counts
            )
        return self.stage(compare_texts(pairs, self.rule))

    def components(self) -> DataFrame:
        """Map each linked `node` to its `root`. Likely pairs are verified first; the full scan skips connected pairs."""
        index, stage = self.index, self.stage

        def verify_edges(pairs: DataFrame) -> DataFrame:
            return self.verified(pairs).select("a", "b")

        roots = connected_components(verify_edges(index.hub_pairs(stage)), stage)
        previous_cost = math.inf
        for seed in count():
            hot_lists = index.crowded_lists(stage, roots)
            # Keep sampling pairs while each round more than halves the comparisons needed for hot posting lists.
            if not 0 < (cost := hot_lists.comparisons()) < previous_cost / 2:
                break
            previous_cost = cost
            roots = connected_components(
                roots.union(verify_edges(index.panel_pairs(hot_lists, stage, seed))),
                stage,
            )
        remaining_pairs = index.candidate_pairs(index.open_lists(stage, roots))
        return connected_components(roots.union(verify_edges(remaining_pairs)), stage)


def _assign_components(
    docs: DataFrame, rule: SimilarityRule, boundary: int | None
) -> DataFrame:
    """Return each `row` with its `size`, component representative (`leader`), `component_size` and `is_leader`."""
    with staging(docs.sparkSession) as stage:
        corpus = _Corpus.read(docs, rule, boundary, stage)
        roots = corpus.components().toDF("set_id", "root")

        sort_key = F.struct(F.isnull("row.doc_id").alias("lacks_id"), "row", "number")
        members = join_lookup(corpus.members, roots, ["set_id"], "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        components = members.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
        return materialize(
            join_lookup(
                members,
                stage(components.filter("count > 1")),
                ["root"],
                "left",
                F.lit(8),
            ).selectExpr(
                "row",
                "size",
                "coalesce(first.row, row) AS leader",
                "coalesce(count, 1) AS component_size",
                "coalesce(first.number, number) = number AS is_leader",
            )
        )
