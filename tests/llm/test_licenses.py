from __future__ import annotations

import random
import re

import pytest

from reeltide.llm.license_templates import FAMILY_PHRASES, TEMPLATES, Template
from reeltide.llm.licenses import scan_licenses
from tests.llm.support import (
    ascii_lower,
    row_multiset,
    make_documents_df,
    optimized_plan,
    random_text,
    uses_python_udf,
)


def reference_scan(text):
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(text))
    phrases = {
        template.label: template.wording.lower().split() for template in FAMILY_PHRASES
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), tuple(matches)


def test_indexed_scan_matches_reference_scan(spark):
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "all rights",
        "RESERVED.",
        "General Public",
        "license",
        "licenseé",
        "by4",
        "\n",
    ]
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(1, 15))))
        for doc_id in range(400)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "cc by"),
        (7, "cc by"),
        (7, "cc by"),
        (-3, "cc\xa0by"),
    ]
    rows += [(-4, f"{random_text(1, 50_000)} {'All rights reserved. ' * 2_000}")]
    scanned_df = scan_licenses(make_documents_df(spark, rows), FAMILY_PHRASES)
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((notice.start, notice.label) for notice in row.notices),
        )
        for row in scanned_df.collect()
    ]
    assert row_multiset(actual) == row_multiset(
        (doc_id, *reference_scan(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(scanned_df)
    assert (
        optimized_plan(scanned_df.filter("size(notices) > 0")).count(
            "regexp_extract_all("
        )
        == 1
    )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    texts = [
        "Permission is hereby granted, quite free of charge, to any human obtaining a copy of this software",
        "Permission is hereby granted, for a fee, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, so that one may swim here whenever it is warm",
        "Licensed under the Apache License 2.0",
        "GNU Lesser General Public License, version 3",
    ]
    template_rows = [
        (100 + i, f"{random_text(i, 9)}\n{template.wording}")
        for i, template in enumerate(TEMPLATES)
    ]
    scanned_rows = scan_licenses(
        make_documents_df(spark, [*enumerate(texts), *template_rows])
    ).collect()
    scores = {
        row.doc_id: {notice.label: notice.score for notice in row.notices}
        for row in scanned_rows
    }
    assert [set(scores[doc_id]) for doc_id in range(5)] == [
        {"mit"},
        set(),
        set(),
        {"apache-2.0"},
        {"gpl", "lgpl-3.0"},
    ]
    assert 0.7 < scores[0]["mit"] < 1
    assert all(
        scores[100 + i][template.label] == 1 for i, template in enumerate(TEMPLATES)
    )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, []), FAMILY_PHRASES).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents_df(spark, []),
            [Template("own", "free for all", ("not in it",))],
        )
