"""Column expressions for a document's `doc_id` and `text`."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def id_and_text(id_column: str = "doc_id") -> list[Column]:
    """Return an operator's input columns, with names preserved: the ID as a long and the sanitized text."""
    return [
        F.col(id_column).cast("long").alias(id_column),
        sanitize_text().alias("text"),
    ]


def row_key() -> Column:
    """Build the key for joining a narrow result back to its document, even if `doc_id` is null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses `lower`, which is equivalent and many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a one-row generator so the optimizer cannot inline it.

    A downstream filter would otherwise copy the expression into every lambda that reads the column,
    re-evaluating it for each element.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)` as an expression that evaluates `value` once, however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def deterministic_random(*columns: str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)
