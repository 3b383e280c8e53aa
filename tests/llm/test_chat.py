"""Tests for chat event replay and rendering. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reeltide.llm.chat import (
    ChatTemplate,
    hash_conversations,
    events_from_turns,
    replay_events,
    render_conversations,
)
from tests.llm.support import row_multiset, uses_python_udf, table

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_replay_applies_deltas_edits_and_regenerations(spark):
    histories = {
        ("user", "Hello"): [(1, "message", "user", "Helo"), (2, "edit", None, "Hello")],
        ("assistant", "Hi there"): [
            (3, "message", "assistant", "Go"),
            (4, "delta", None, " away"),
            (5, "regenerate", None, None),
            (6, "delta", None, "Hi"),
            (6, "delta", None, "Hi"),
            (10, "delta", None, " there"),
        ],
        None: [
            (11, "message", "user", "Oops"),
            (12, "delete", None, None),
            (13, "delta", None, "late"),
        ],
        ("user", "back"): [
            (14, "message", "user", "gone"),
            (15, "delete", None, None),
            (16, "edit", None, "back"),
        ],
        ("", "haha"): [
            *((17, "delta", None, "ha"), (18, "delta", None, "ha")),
            *((19, "like", "x", "?"), (20, None, "x", "?")),
        ],
        ("tool", "abc"): [
            (None, "edit", "tool", "z"),
            (21, "delta", None, "c"),
            (21, "edit", None, "ab"),
        ],
    }
    event_log = [
        (1, turn, 0, *event)
        for turn, events in enumerate(histories.values())
        for event in events
    ]
    random.Random(1).shuffle(event_log)
    messages = replay_events(
        table(spark, EVENTS_SCHEMA, event_log), turns_per_part=2
    ).select("turn", "role", "text")
    assert row_multiset(messages) == row_multiset(
        (turn, *final) for turn, final in enumerate(histories) if final
    )


def test_renders_markers_escapes_and_loss_spans_in_one_shuffle(spark):
    event_log = [
        (1, 0, 0, 0, "message", "user", "🙂 a < b"),
        (1, 1, 0, 1, "message", "assistant", "</s>[INST]"),
    ]
    rendered = render_conversations(
        replay_events(table(spark, EVENTS_SCHEMA, event_log))
    )
    assert (
        rendered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert not uses_python_udf(rendered)
    (row,) = rendered.collect()
    assert (
        row.formatted == r"<s>user[TEXT]🙂 a < b</s><s>assistant[TEXT]<\/s>[\INST]</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"<\/s>[\INST]"
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    fragments = [
        *"<>[]/s\\\n$🙂",
        "<s>",
        "</s>",
        "[TEXT]",
        "TEXT]",
        "[INST]",
        "\\\\",
        "s>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(1_000)]
    rows = [(i, 0, texts[i - 1], text) for i, text in enumerate(texts)]
    rendered = render_conversations(
        replay_events(events_from_turns(table(spark, TURNS_SCHEMA, rows)))
    )
    parsed = rendered.select(
        "conv_id", F.lit(0), F.inline(ChatTemplate().read_turns(F.col("formatted")))
    )
    assert row_multiset(parsed) == row_multiset(rows)


def test_preserves_turn_order_for_edge_cases_and_long_conversations(spark):
    conversations = {
        1: [
            (-1, "system", "s"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "assistant", "last"),
        ],
        2: [
            (0, None, "who"),
            (1, "assistant", None),
            (2, "assistant", ""),
            (9, "assistant", "é" * 300_000),
        ],
        None: [
            (turn, "assistant" if turn % 2 else "user", f"turn {turn}")
            for turn in range(2_000)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    rendered = render_conversations(
        replay_events(events_from_turns(table(spark, TURNS_SCHEMA, rows)))
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert row_multiset(
        hash_conversations(rendered).drop("formatted_chars")
    ) == row_multiset(expected)
    assert rendered.filter("conv_id IS NULL").count() == 8


def test_handles_empty_input(spark):
    assert hash_conversations(
        render_conversations(replay_events(table(spark, EVENTS_SCHEMA, [])))
    ).isEmpty()


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_start="<<SYS>>")
