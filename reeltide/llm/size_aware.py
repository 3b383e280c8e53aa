"""Candidate generation for the Jaccard join, using a size-aware heavy-light join (Deng, Tao and Li, 2018).

Similar sets share several prefix shingles, so this is an overlap join on prefixes.

- A small set is indexed by every pair of its prefix shingles. Sets that share a key are candidates.
- A large set would produce too many subsets. Instead, it scans the inverted list of each prefix
  shingle, and any set that appears in enough of those lists is a candidate.

The boundary between small and large sets minimizes the estimated cost. It does not affect the join result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reeltide.llm.shingle_sets import (
    PARITY_WORDS,
    SHINGLES_PER_EXTRA_MATCH,
    SUBSET_SIZE,
)
from reeltide.llm.tables import hint_if_small
from reeltide.operators.joining import salted_join
from reeltide.operators.picking import first_per_key, top_k
from reeltide.sources.files import Stage

# Approximate cost of shuffling one entry, measured in comparisons within a list.
COMPARISONS_PER_ENTRY = 20
# Long lists are scanned in square tiles of about this many entries per side, which can run in separate tasks.
TILE_ENTRIES = 1_000

# Minimum list lengths at which hub pairing and the parity filter are worth their overhead.
_HUB_LIST_LENGTH = 4
_PARITY_LIST_LENGTH = 16
# A list is considered large if more than this many of its sets would each have to scan it.
_LARGE_LIST_LENGTH = 64
# Every set in a large list is first compared with a sample of this many sets.
_PANEL = 16

_DIFFERING_BITS = " + ".join(
    f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS)
)


@dataclass(frozen=True)
class CandidateLists:
    """All index `entries`, and the materialized `lists` in which sets from different components could match.

    Each list has a `key`, an entry `count`, a count of probe entries (`leaders`), and the same two
    counts for its largest component (`main`).
    """

    entries: DataFrame
    lists: DataFrame

    def comparisons(self) -> float:
        """Estimate the number of entry pairs that a full scan would compare."""
        return (
            self.lists.selectExpr(
                "sum(double(count) * least(leaders, count - main.count))"
            ).first()[0]
            or 0.0
        )

    def members(self) -> DataFrame:
        """Return the entries of the candidate lists, joined with their list's statistics."""
        return salted_join(self.entries, self.lists, ["key"], counts=self.lists)


@dataclass(frozen=True)
class SizeAwareIndex:
    """An index of the sets that share enough prefix shingles with other sets to be possible matches.

    `sets` has `set_id`, `row`, `size`, `parity` and `shared`: the `position`, `shingle` and inverted
    list `length` of each prefix shingle that also occurs in another set's prefix. A set is large if
    its size is at least `boundary`.
    """

    sets: DataFrame
    percent: int
    boundary: int

    @classmethod
    def build(
        cls,
        profiles_df: DataFrame,
        percent: int,
        stage: Stage,
        boundary: int | None = None,
    ) -> SizeAwareIndex:
        """Build the index from the profiles of distinct sets, each identified by a `set_id`."""
        postings_df = profiles_df.select(
            "set_id", F.posexplode("prefix").alias("position", "shingle")
        )
        shingle_counts_df = stage(
            postings_df.groupBy("shingle").count().filter("count > 1")
        )
        shared_shingles = F.sort_array(
            F.collect_list(
                F.struct("position", "shingle", F.col("count").alias("length"))
            )
        )
        sets_df = stage(
            salted_join(
                postings_df, shingle_counts_df, ["shingle"], counts=shingle_counts_df
            )
            .groupBy("set_id")
            .agg(shared_shingles.alias("shared"))
            .filter(F.size("shared") >= SUBSET_SIZE)
            .join(profiles_df.select("set_id", "row", "size", "parity"), "set_id")
        )
        return cls(
            sets_df,
            percent,
            (
                choose_size_boundary(_estimate_costs(sets_df, percent), percent)
                if boundary is None
                else boundary
            ),
        )

    def hub_pairs(self, stage: Stage) -> DataFrame:
        """Return at most one pair per set: the set and its most frequent hub, which is its likeliest match.

        A list's hub is the set with the highest total frequency of shared prefix shingles. These pairs connect
        most of a near-duplicate cluster in linear time, leaving few comparisons for `candidate_pairs`.
        """
        total_frequency = F.aggregate(
            "shared.length", F.lit(0).cast("long"), lambda acc, length: acc + length
        )
        entries_df = self._entries(
            self.sets.withColumn("popularity", total_frequency), "popularity"
        )
        entries_df = entries_df.filter(F.col("length") >= _HUB_LIST_LENGTH).select(
            "key", F.struct("popularity", "set_id", "size", "reach", "scans").alias("x")
        )
        hubs_df = stage(
            entries_df.groupBy("key")
            .agg(F.max("x").alias("y"), F.count("*").alias("count"))
            .filter("count > 1")
        )
        entry_pairs_df = salted_join(
            entries_df, hubs_df, ["key"], counts=hubs_df
        ).filter("x.set_id != y.set_id")
        return first_per_key(
            self._pairs(entry_pairs_df.filter(self._may_overlap())),
            ["a"],
            "count DESC, b",
        ).select("a", "b")

    def open_lists(
        self, stage: Stage, components_df: DataFrame | None = None, min_length: int = 2
    ) -> CandidateLists:
        """Return the lists that still need scanning, given the known `node`-to-`root` mapping in `components_df`."""
        sets_df = self.sets.withColumn("root", F.col("set_id"))
        if components_df is not None:
            roots_df = hint_if_small(components_df.toDF("set_id", "known_root"))
            sets_df = sets_df.join(roots_df, "set_id", "left").withColumn(
                "root", F.coalesce("known_root", "root")
            )
        # The smaller set of a similar pair must share a larger fraction of its shingles, so only its first entries probe.
        is_probe = F.col("reach") * (100 + self.percent) >= 2 * self.percent * F.col(
            "size"
        )
        parity = F.when(F.col("length") >= _PARITY_LIST_LENGTH, F.col("parity"))
        entries_df = self._entries(sets_df, "root", "parity").withColumns(
            {"leads": is_probe, "parity": parity}
        )
        entries_df = entries_df.filter(F.col("length") >= min_length)

        root_counts_df = entries_df.groupBy("key", "root").agg(
            F.count("*").alias("count"), F.count_if("leads").alias("leaders")
        )
        lists_df = stage(
            root_counts_df.groupBy("key")
            .agg(
                F.sum("count").alias("count"),
                F.sum("leaders").alias("leaders"),
                F.max(F.struct("count", "root", "leaders")).alias("main"),
            )
            .filter("main.count < count AND leaders > 0")
        )
        return CandidateLists(entries_df, lists_df)

    def crowded_lists(self, stage: Stage, components_df: DataFrame) -> CandidateLists:
        """Return the candidate lists that many sets would each have to scan, without shuffling short lists."""
        long_lists = self.open_lists(
            stage, components_df, min_length=_LARGE_LIST_LENGTH
        )
        return CandidateLists(
            long_lists.entries,
            long_lists.lists.filter(
                f"least(leaders, count - main.count) > {_LARGE_LIST_LENGTH}"
            ),
        )

    def panel_pairs(
        self, candidate_lists: CandidateLists, stage: Stage, seed: int
    ) -> DataFrame:
        """Return at most one pair per set: the set and its nearest neighbour among samples of its lists.

        Like `hub_pairs`, this takes linear time. It connects dense clusters in which no hub is similar
        to every member.
        """
        members_df = stage(
            candidate_lists.members().select(
                "key", "size", "set_id", "root", "reach", "scans", "parity"
            )
        )
        samples_df = top_k(
            members_df, _PANEL, f"xxhash64(set_id, {seed})", ["key"]
        ).selectExpr("key", "struct(*) AS y")
        entry_pairs_df = salted_join(
            members_df.selectExpr("key", "struct(*) AS x"),
            samples_df,
            ["key"],
            counts=candidate_lists.lists,
        )
        nearest_id = F.expr(
            f"min(struct({_DIFFERING_BITS} AS distance, y.set_id)).set_id AS b"
        )
        return (
            entry_pairs_df.filter(self._may_link())
            .groupBy(F.col("x.set_id").alias("a"))
            .agg(nearest_id)
        )

    def candidate_pairs(self, candidate_lists: CandidateLists) -> DataFrame:
        """Return every pair (`a`, `b`) of potentially similar sets from different components."""
        return self._pairs(self._scan(candidate_lists.members())).select("a", "b")

    def _entries(self, sets_df: DataFrame, *carried: str) -> DataFrame:
        """Explode each set into one row per index `key`, passing through the `carried` columns.

        `reach` is an upper bound on the overlap if this entry is among a pair's first matches. Small
        sets close to the boundary are also added to the inverted lists so that large sets can find them.
        """
        subset_entries_sql = """
            flatten(transform(core, (second, at) -> transform(slice(core, 1, at), first -> named_struct(
                'key', xxhash64(first.shingle, second.shingle),
                'length', least(first.length, second.length),
                'reach', size - second.position + 1,
                'scans', true))))
        """
        shingle_entries_sql = f"""
            transform(shared, each -> named_struct(
                'key', each.shingle,
                'length', each.length,
                'reach', least(size, size - each.position + {_required_matches("size")} - 1),
                'scans', size >= {self.boundary}))
        """
        entries_sql = f"""
            concat(
                if(size < {self.boundary}, {subset_entries_sql}, array()),
                if(100 * size >= {self.percent * self.boundary}, {shingle_entries_sql}, array()))
        """
        return sets_df.withColumn("core", _shared_prefix(self.percent)).selectExpr(
            "set_id", "size", *carried, f"inline({entries_sql})"
        )

    def _scan(self, entries_df: DataFrame) -> DataFrame:
        """Join each probe entry `x` to the larger entries `y` in its list, and keep the possible matches.

        Probes in the list's largest component are compared only with entries outside that component.
        Other probes are compared with all entries.
        """
        in_main = F.col("root") == F.col("main.root")
        for_main = F.col("for_main")
        probe_count = F.when(for_main, F.col("main.leaders")).otherwise(
            F.col("leaders") - F.col("main.leaders")
        )
        target_count = F.when(for_main, F.col("count") - F.col("main.count")).otherwise(
            F.col("count")
        )
        entry = F.struct("size", "set_id", "root", "reach", "scans", "parity")

        def assign_tile(count: Column) -> Column:
            return F.pmod(
                F.xxhash64("set_id"), F.greatest(F.ceil(count / TILE_ENTRIES), F.lit(1))
            )

        def explode_tiles(count: Column) -> Column:
            return F.explode(
                F.sequence(F.lit(0).cast("long"), F.ceil(count / TILE_ENTRIES) - 1)
            )

        left_df = (
            entries_df.filter("leads")
            .withColumn("for_main", in_main)
            .select(
                "key",
                for_main,
                assign_tile(probe_count).alias("i"),
                explode_tiles(target_count).alias("j"),
                entry.alias("x"),
            )
        )
        right_df = (
            entries_df.withColumn(
                "for_main",
                F.explode(
                    F.when(in_main, F.lit([False])).otherwise(F.lit([False, True]))
                ),
            )
            .filter(probe_count > 0)
            .select(
                "key",
                for_main,
                explode_tiles(probe_count).alias("i"),
                assign_tile(target_count).alias("j"),
                entry.alias("y"),
            )
        )
        entry_pairs_df = left_df.join(right_df, ["key", "for_main", "i", "j"])
        return entry_pairs_df.filter(
            "x.size < y.size OR x.size = y.size AND x.set_id < y.set_id"
        ).filter(self._may_link())

    def _may_link(self) -> str:
        """Build a SQL predicate: `x` and `y` are in different components and pass the positional and parity filters."""
        parity_filter = f"coalesce({_DIFFERING_BITS}, 0) * {100 + self.percent} <= {100 - self.percent} * (x.size + y.size)"
        return f"x.root != y.root AND {self._may_overlap()} AND {parity_filter}"

    def _may_overlap(self) -> str:
        """Build a SQL predicate: entries `x` and `y` can still reach the overlap required for their set sizes."""
        positional_filter = f"least(x.reach, y.reach) * {100 + self.percent} >= {self.percent} * (x.size + y.size)"
        return f"(x.scans OR y.scans) AND {positional_filter}"

    def _pairs(self, entry_pairs_df: DataFrame) -> DataFrame:
        """Return the set pairs that share enough keys: one subset if both are small, otherwise several shingles."""
        min_matches = f"if(greatest(x.size, y.size) < {self.boundary}, 1, {_required_matches('least(x.size, y.size)')})"
        pairs_df = entry_pairs_df.selectExpr(
            "x.set_id AS a", "y.set_id AS b", f"{min_matches} AS needed"
        )
        return pairs_df.groupBy("a", "b", "needed").count().filter("count >= needed")


def choose_size_boundary(size_buckets: Sequence[Row], percent: int) -> int:
    """Return the lowest-cost set size at which to switch from enumerating subsets to scanning inverted lists.

    Each bucket has its `smallest` and `largest` set size, and the total cost of each strategy: `subsets` and `scans`.
    """

    def estimate_cost(boundary: int) -> float:
        subset_cost = sum(
            bucket.subsets for bucket in size_buckets if bucket.smallest < boundary
        )
        return subset_cost + sum(
            bucket.scans
            for bucket in size_buckets
            if 100 * bucket.largest >= percent * boundary
        )

    max_boundary = 2 * max((bucket.largest for bucket in size_buckets), default=0)
    return min(
        sorted({max_boundary, *(bucket.smallest for bucket in size_buckets)}),
        key=estimate_cost,
    )


def _estimate_costs(sets_df: DataFrame, percent: int) -> list[Row]:
    """Estimate the cost of both strategies for each size bucket, measured in shuffled entries.

    There are four buckets per doubling of size, so at most about a hundred rows are collected.
    """
    num_shared = F.size(_shared_prefix(percent)).cast("long")
    scan_cost = F.aggregate(
        "shared.length",
        F.lit(0.0),
        lambda acc, length: acc + 1 + length / COMPARISONS_PER_ENTRY,
    )
    size_buckets_df = sets_df.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.sum(num_shared * (num_shared - 1) / 2).alias("subsets"),
        F.sum(scan_cost).alias("scans"),
    )
    return size_buckets_df.collect()


def _shared_prefix(percent: int) -> Column:
    """Return the shared shingles in the shortest prefix guaranteed to contain a similar pair's first two matches."""
    prefix_length_sql = f"size * {100 - percent} DIV 100 + {SUBSET_SIZE}"
    return F.expr(f"filter(shared, each -> each.position < {prefix_length_sql})")


def _required_matches(size: str) -> str:
    return f"({SUBSET_SIZE} + {size} DIV {SHINGLES_PER_EXTRA_MATCH})"
