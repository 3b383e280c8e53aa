"""PII detection tests. All addresses, numbers and accounts are synthetic."""

from __future__ import annotations

import random
import re

from reeltide.llm import pii
from reeltide.llm.pii import LEARNED_KIND, BootstrapConfig, detect_pii
from tests.llm.support import row_multiset, make_documents_df, uses_python_udf, table


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def rule_spans(pii_df):
    return [
        (doc_id, tuple(span[:3] for span in spans if span.kind != LEARNED_KIND))
        for doc_id, spans in pii_df.collect()
    ]


def collect_learned_values(spark, texts, **options):
    rows = detect_pii(make_documents_df(spark, enumerate(texts)), **options).collect()
    return {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == LEARNED_KIND
    }


def test_rule_spans_match_reference_regexes(spark):
    fragments = [*"@.-+ _(é🙂\n7", "a@b.c", "1.2.3.4", "256", "0000000000001"]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-9999"]
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 12))))
        for doc_id in range(1_500)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "x@example.org"),
        (3, "10.0.0.1"),
        (3, "10.0.0.1"),
        (-3, "9" * 30 + ".1.1.1"),
    ]
    pii_df = detect_pii(
        make_documents_df(spark, rows), bootstrap=BootstrapConfig(iterations=1)
    )
    assert row_multiset(rule_spans(pii_df)) == row_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_long_character_runs_do_not_overflow_or_hide_later_matches(spark):
    runs = ["7" * 200_000, "a" * 200_000, "7 " * 100_000, "a-" * 100_000]
    rows = [(doc_id, f"{run} é x@example.org") for doc_id, run in enumerate(runs)] + [
        (9, "x@" + "a." * 50_000)
    ]
    pii_df = detect_pii(
        make_documents_df(spark, rows), bootstrap=BootstrapConfig(iterations=0)
    )
    expected = [(doc_id, (("email", 200_003, 200_016),)) for doc_id in range(4)] + [
        (9, (("email", 0, 100_001),))
    ]
    assert sorted(rule_spans(pii_df)) == expected


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    texts = [f"Reach me: user{i}@example.org" for i in range(40)]
    texts += [
        f"{prefix} handle_{i}x"
        for prefix in ("Reach me:", "my account is")
        for i in range(10)
    ]
    texts += ["my account is ZZ-99812", "Reach me: soon"]
    texts += [f"see order no. A{i}00000" for i in range(20)] + [
        "see order no. user1@example.org"
    ]
    handles = {f"handle_{i}x" for i in range(10)}
    assert (
        collect_learned_values(spark, texts, bootstrap=BootstrapConfig(iterations=1))
        == handles
    )
    assert collect_learned_values(spark, texts) == handles | {"ZZ-99812"}


def test_bootstrapping_learns_patterns_from_custom_seeds(spark):
    texts = [f"patient number P-10{i}0" for i in range(8)] + ["built in 1990-1995"]
    seeds_df = table(
        spark, "value string", [(f"P-10{i}0",) for i in range(7)] + [(None,)]
    )
    learned_values = collect_learned_values(
        spark, texts, seeds=seeds_df, bootstrap=BootstrapConfig(iterations=1)
    )
    assert learned_values == {f"P-10{i}0" for i in range(8)}


def test_handles_empty_input_and_extracts_mentions_without_python_udfs(spark):
    assert detect_pii(make_documents_df(spark, [])).isEmpty()
    assert not uses_python_udf(
        pii._extract_mentions(make_documents_df(spark, [(1, "a")]))
    )
