"""Detect PII using fixed rules, then bootstrap further matches from their context patterns.

The rules match addresses and numbers whose format can be validated. These matches are the seeds.
Context patterns are extracted from the tokens around each seed and candidate identifier, forming a
bipartite graph of patterns and identifiers. Confidence is then propagated iteratively: a pattern is
scored by the identifiers it co-occurs with, and trusted patterns assign confidence to unknown
identifiers, which in turn support further patterns. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltide.llm.columns import row_key, sanitize_text
from reeltide.llm.tables import join_lookup, materialize
from reeltide.sources.files import Stage, staging

LEARNED_KIND = "identifier"

# Context window sizes, in tokens before and after an identifier. A token is a word or a single symbol.
PATTERN_SHAPES = ((2, 0), (3, 0), (1, 1), (0, 2))
_CONTEXT_CHARS = 64
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


@dataclass(frozen=True)
class _Rule:
    """A detection rule: a regex `pattern` and an `is_valid` check applied to its matches."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


# Possessive quantifiers prevent stack overflows in the regex engine, and lookbehinds stop it from
# retrying at every character of a long word. Neither changes what is matched.
_RULES = (
    _Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _Rule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    _Rule("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number),
    _Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    # Candidate identifiers: a long token containing a digit, or groups of digits.
    _Rule(
        LEARNED_KIND,
        r"(?<![\p{L}\w./@+-])(?=[A-Za-z_./@+-]*+[0-9])(?=[\w./@+-]{6}|[0-9][0-9 -]{5})"
        r"\w++(?:[./@+-]\w++|(?<=[0-9]) [0-9]{2,}+(?!\w))*+",
        lambda value: (F.length(value) >= 6) & value.rlike("[0-9]"),
    ),
)
_PREFILTER_PATTERN = "[0-9@]"

KINDS = tuple(rule.kind for rule in _RULES)
RULE_KINDS = tuple(kind for kind in KINDS if kind != LEARNED_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence from the seeds.

    A pattern's confidence is the summed confidence of its distinct identifiers, divided by their count plus
    the smoothing term `doubt`. It needs at least `min_confidence` and `min_support` known identifiers to be trusted.
    A discovered identifier gets `decay` times the confidence of its best pattern, to limit semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    doubt: float = 1.0
    decay: float = 0.95


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id` and `spans` (structs of `kind`, `start`, `end` and `confidence`) for each row.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans are sorted in `KINDS`
    order, then by start. Within a kind, matches are leftmost and non-overlapping, and those that fail
    validation are dropped. Spans of kind "identifier" never overlap other spans. They cover discovered
    identifiers and known ones listed in the `value` column of `seeds`.

    Null or empty text has no spans. Each row is matched on its own text, even with a null or duplicate
    `doc_id`. Duplicate rows or values do not increase confidence. Other columns are ignored.
    """
    with staging(docs.sparkSession) as stage:
        mentions = stage(_extract_mentions(docs))
        is_rule_match = F.col("kind") != LEARNED_KIND
        seed_instances = mentions.filter(is_rule_match).select("instance")
        if seeds is not None:
            seed_instances = seed_instances.union(
                seeds.filter("value IS NOT NULL").select(_instance_hash(F.col("value")))
            )
        edges = stage(
            mentions.select(
                "instance", F.explode("patterns").alias("pattern")
            ).distinct()
        )
        instance_scores = _propagate_confidence(
            edges, seed_instances.distinct(), bootstrap, stage
        )

        scored_mentions = join_lookup(
            mentions.drop("patterns"), instance_scores, ["instance"]
        )
        kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias(
            "kind_order"
        )
        span = F.struct("kind", "start", "end", "confidence").alias("span")
        sorted_spans = F.array_sort(F.collect_list(F.struct(kind_order, span)))
        spans = materialize(
            scored_mentions.groupBy("row").agg(sorted_spans["span"].alias("spans"))
        )
    joined = docs.select(row_key().alias("row")).join(spans, "row", "left")
    return joined.select("row.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig, stage: Stage
) -> DataFrame:
    """Alternately score patterns and identifiers, and return the `confidence` of each known `instance`."""
    instance_scores = seed_scores = stage(seeds.withColumn("confidence", F.lit(1.0)))
    for _ in range(bootstrap.iterations):
        patterns = (
            join_lookup(edges, instance_scores, ["instance"], "left")
            .groupBy("pattern")
            .agg(
                (F.sum("confidence") / (F.count("*") + bootstrap.doubt)).alias("score"),
                F.count("confidence").alias("support"),
            )
            # Round so that floating-point summation order cannot affect the threshold check.
            .withColumn("score", F.round("score", 9))
        )
        is_trusted = (F.col("score") >= bootstrap.min_confidence) & (
            F.col("support") >= bootstrap.min_support
        )
        trusted = stage(patterns.filter(is_trusted).select("pattern", "score"))
        if trusted.isEmpty():
            break
        propagated = join_lookup(edges, trusted, ["pattern"]).select(
            "instance", F.col("score") * bootstrap.decay
        )
        instance_scores = stage(
            seed_scores.union(propagated)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
    return instance_scores


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid match with `row` (the document key), `kind`, `start`, `end`, `instance` and `patterns`."""
    value = F.col("value")
    kind_window = Window.partitionBy("row", "kind").orderBy("number")
    is_valid = F.coalesce(
        *(F.when(F.col("kind") == rule.kind, rule.is_valid(value)) for rule in _RULES)
    )
    valid_matches = (
        _find_rule_matches(docs)
        .distinct()
        .repartition("row")
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.length(value)).over(kind_window)
        )
        .withColumn("start", F.col("end") - F.length(value))
        .filter(is_valid)
    )

    is_rule_match = F.col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("row")
    prev_rule_end = F.max(F.when(is_rule_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_rule_start = F.min(F.when(is_rule_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_rule_end > F.col("start")) | (next_rule_start < F.col("end")),
        F.lit(False),
    )
    return (
        valid_matches.withColumn("overlaps_rule", overlaps)
        .filter(is_rule_match | ~F.col("overlaps_rule"))
        .withColumns(
            {side: _context_tokens(F.col(side)) for side in ("before", "after")}
        )
        .select(
            "row",
            "kind",
            "start",
            "end",
            _instance_hash(value),
            _context_pattern_hashes().alias("patterns"),
        )
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return every match of each rule with its index, the length of the preceding gap and the surrounding text."""
    text = F.col("text")
    match_structs = [
        F.struct(
            F.lit(rule.kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias("value"),
            F.split(text, rule.pattern).alias("gap"),
        )
        for rule in _RULES
    ]
    matches_with_gaps = F.arrays_zip(
        "value", "gap", F.slice("gap", 2, F.size("value")).alias("next_gap")
    )
    return (
        docs.select(row_key().alias("row"), sanitize_text().alias("text"))
        .filter(text.rlike(_PREFILTER_PATTERN))
        .select("row", F.inline(F.array(*match_structs)))
        .select("row", "kind", F.posexplode(matches_with_gaps).alias("number", "match"))
        .filter("match.value IS NOT NULL")
        .select(
            "row",
            "kind",
            "number",
            "match.value",
            F.length("match.gap").alias("gap_chars"),
            F.right("match.gap", F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left("match.next_gap", F.lit(_CONTEXT_CHARS)).alias("after"),
        )
    )


def _instance_hash(value: Column) -> Column:
    return F.xxhash64(F.lower(value)).alias("instance")


def _context_tokens(context: Column) -> Column:
    """Tokenize the context after lowercasing it and normalizing every number to "0"."""
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(context), "[0-9]+", "0"),
        F.lit(_CONTEXT_TOKEN_PATTERN),
        0,
    )


def _context_pattern_hashes() -> Column:
    """Hash each context window in `PATTERN_SHAPES` for which `before` and `after` have enough tokens."""
    hashes = [
        F.when(
            (F.size("before") >= left) & (F.size("after") >= right),
            F.xxhash64(
                F.lit(shape_index),
                F.slice(F.reverse("before"), 1, left),
                F.slice("after", 1, right),
            ),
        )
        for shape_index, (left, right) in enumerate(PATTERN_SHAPES)
    ]
    return F.array_compact(F.array(*hashes))
