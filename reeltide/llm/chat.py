"""Rebuild conversations from event logs and render them for training, using built-in Spark functions.

An event log has one row per event:

    conv_id       conversation ID
    turn          position of the message in the conversation
    message_id    identifies and orders the messages within a turn
    seq           event sequence number
    kind          "message", "edit" and "regenerate" set the text, "delta" appends to it, and
                  "delete" removes the message until its text is set again
    role, text    the speaker (optional) and the new or appended text

The log is partitioned by conversation, and long conversations are split into parts of consecutive
turns, so no task or row has to hold one in full. Event replay and rendering share this single shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltide.llm.columns import sanitize_text

TURNS_PER_PART = 256

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Inside roles and texts, these markers and the `reserved` tokens are escaped by inserting a backslash
    after their first character. If backslashes are already present there, one more is added, so escaping
    is lossless. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<unk>",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        first_characters = {token[:1] for token in self._controls} | {"\\"}
        for token in self._controls:
            if len(token) < 2 or token[0] == "\\" or first_characters & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, has a backslash, or could overlap another marker"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _openings(self, quantifier: str) -> str:
        """Build a regex for a control token's first character. `quantifier` applies to the backslashes after it."""
        return "|".join(
            rf"{re.escape(c[0])}(?=\\{quantifier}{re.escape(c[1:])})"
            for c in self._controls
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._openings('*+')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings('++')})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text back into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["end"] - span["start"])
            ),
        )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert finished conversations (`conv_id`, `turn`, `role`, `text`) to an event log, one event per row.

    Rows in the same turn, including duplicates, become separate messages ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        F.asc_nulls_last("role"), F.asc_nulls_last("text")
    )
    return turns.select("conv_id", "turn", "role", "text").withColumns(
        {
            "message_id": F.row_number().over(turn_window),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay an event log into its final messages: `conv_id`, `part`, `turn`, `message_id`, `role` and `text`.

    Events are deduplicated and ordered by `seq`, nulls first. At equal `seq`, deltas sort last, and
    remaining ties are broken by kind and text. Events with a null or unknown kind are ignored. The latest
    non-null role is used. Null roles and texts become empty strings. A null `conv_id`, `turn` or
    `message_id` is a regular key value; null turns form a null `part` at the end of the conversation.
    Other columns are ignored, and empty input returns an empty result.
    """
    event = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        "kind",
        sanitize_text().alias("text"),
        F.col("role").cast("string").alias("role"),
    )
    histories = (
        events.filter(F.col("kind").isin(*_RESET_EVENT_TYPES, "delta"))
        .select("conv_id", "turn", "message_id", event.alias("event"))
        .withColumn("part", F.expr(f"turn DIV {turns_per_part}"))
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("events"))
    )
    # Keep only the last reset event and the deltas after it. Concatenating them in one step
    # avoids copying the text for every delta.
    reset_positions = F.transform(
        "events", lambda e, i: F.when(~e["appends"], i + 1).otherwise(1)
    )
    effective_events = F.slice("events", F.array_max(reset_positions), F.size("events"))
    return (
        histories.withColumn("surviving", effective_events)
        .filter(F.col("surviving")[0]["kind"] != "delete")
        .select(
            *_PART_KEY,
            "turn",
            "message_id",
            F.coalesce(
                F.try_element_at(F.array_compact("events.role"), F.lit(-1)), F.lit("")
            ).alias("role"),
            F.array_join("surviving.text", "").alias("text"),
        )
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render replayed messages into one row per part: `conv_id`, `part`, `formatted` and `loss_spans`.

    Concatenating the parts in order, nulls last, gives the full conversation. `loss_spans` holds the
    `start` and exclusive `end`, in code points of `formatted`, of each text whose role is in `trained_roles`.
    """
    window = Window.partitionBy(*_PART_KEY).orderBy(
        F.asc_nulls_last("turn"), F.asc_nulls_last("message_id")
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    text_end = F.col("turn_end") - len(template.turn_end)
    span = F.struct(
        (text_end - F.length("escaped")).alias("start"), text_end.alias("end")
    )
    turn = F.struct(
        "turn_end",
        "rendered",
        F.when(F.col("role").isin(list(trained_roles)), span).alias("span"),
    )
    return (
        messages.withColumn("escaped", template.escape(F.col("text")))
        .withColumn("rendered", F.concat(header, "escaped", F.lit(template.turn_end)))
        .withColumn(
            "turn_end",
            F.sum(F.length("rendered")).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_PART_KEY)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            *_PART_KEY,
            F.array_join("turns.rendered", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def hash_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered parts and hash each conversation, to audit the output against its source.

    `turns_sha256` covers the role, newline, text and newline of every turn; `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. Partial SHA-256 hashes cannot be merged,
    so unlike the earlier steps, this audit needs each conversation's full text in one row.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        F.array_join(lines, "").alias("transcript"),
        F.array_join(template.read_masked(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
    )
    return (
        rendered.withColumn("turns", template.read_turns(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .withColumn("trained", F.array_join("parts.trained", ""))
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
