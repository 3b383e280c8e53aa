"""Corpus-wide line deduplication, which removes boilerplate such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.llm.columns import (
    ascii_lower,
    let,
    row_key,
    strip_whitespace,
    sanitize_text,
)
from reeltide.llm.tables import hint_if_small, join_lookup, materialize
from reeltide.sources.files import staging

# Two halves of a 128-bit hash. A 64-bit hash would have collisions at a trillion lines.
_LINE_HASH_COLUMNS = ("high", "low")


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every occurrence of each line that appears in at least `min_documents` documents.

    Lines are split on "\\n" and compared after trimming ASCII whitespace and lowercasing A to Z.
    Lines shorter than `min_chars` after trimming are always kept. Counting and matching use only
    hashes and positions; text is shuffled at most once, to join it with the positions to drop.

    Returns every input row with `text` reassembled from its remaining lines, `n_lines` (the original
    count) and `n_dropped`. Input columns with these names are overwritten; all others pass through.

    Null or empty text is one empty line. Documents are counted by distinct `doc_id`, with null as
    one id, so duplicate rows count once and get the same result. Empty input produces empty output.
    """
    with staging(docs.sparkSession) as stage:
        lines = stage(_hash_lines(docs, min_chars))
        documents_per_line = (
            lines.select(*_LINE_HASH_COLUMNS, "row.doc_id")
            .distinct()
            .groupBy(*_LINE_HASH_COLUMNS)
            .count()
        )
        repeated = stage(
            documents_per_line.filter(F.col("count") >= min_documents).select(
                *_LINE_HASH_COLUMNS
            )
        )
        dropped_positions = materialize(
            join_lookup(lines, repeated, _LINE_HASH_COLUMNS)
            .groupBy("row")
            .agg(F.collect_set("position").alias("dropped"))
        )
    return _reassemble_documents(
        docs, hint_if_small(dropped_positions, F.size("dropped") + 3)
    )


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.select(row_key().alias("row"), "text")
        .select("row", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", strip_whitespace(F.col("line")))
        .filter(F.length("line") >= min_chars)
        .withColumn("key", ascii_lower(F.col("line")))
        .select(
            "row",
            "position",
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
        )
    )


def _reassemble_documents(docs: DataFrame, dropped_positions: DataFrame) -> DataFrame:
    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    joined = (
        docs.select(F.struct("*").alias("input"), row_key().alias("row"))
        .join(dropped_positions, "row", "left")
        .select(
            "input", "input.text", F.coalesce("dropped", F.array()).alias("dropped")
        )
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda i: F.get(lines, i)), "\n"
        )

    output = (
        F.col("input")
        .withField("text", let(_split_lines(), join_remaining_lines))
        .withField("n_lines", F.size(_split_lines()).cast("long"))
        .withField("n_dropped", F.size("dropped").cast("long"))
    )
    return joined.select(output.alias("output")).select("output.*")
