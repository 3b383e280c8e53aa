"""Tests for language identification. The languages, hosts and pages built here are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reeltide.llm.language_id import identify_languages, extract_page_features
from reeltide.llm.language_model import LanguageModel
from tests.llm.support import row_multiset, random_text, table

EVIDENCE_SCHEMA = "doc_id long, text string, declared string, host string"
LETTERS = {"de": "abcdeü", "en": "klmnop"}
# This word is equally frequent in both languages.
AMBIGUOUS = "xyz"


def make_language_text(lang, seed, words=60):
    return f"{random_text(seed, words, LETTERS[lang])} {AMBIGUOUS}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, make_language_text(lang, seed)) for lang in LETTERS for seed in range(60)
    ]
    rows += [(None, "unlabelled"), ("", "unlabelled"), ("de", None), ("fr", "123")]
    return LanguageModel.fit(
        table(spark, "lang string, text string", rows), documents_per_language=50
    )


def test_metadata_disambiguates_short_texts_without_overriding_long_texts(spark, model):
    hosts = {
        "de": ["blog.example.org", "a.beispiel.test"],
        "en": ["news.example.org", "a.sample.test"],
    }
    background_rows = [
        (None, make_language_text(lang, seed), lang, host)
        for lang in LETTERS
        for host in hosts[lang]
        for seed in range(100, 130)
    ]
    cases = [
        (AMBIGUOUS, None, "blog.example.org", "de"),
        (AMBIGUOUS, None, "NEWS.example.org", "en"),
        (AMBIGUOUS, None, "new.beispiel.test", "de"),
        (AMBIGUOUS, None, "new.sample.test", "en"),
        (AMBIGUOUS, None, "unseen.example.de", "de"),
        (AMBIGUOUS, None, "unseen.example.co.uk", "en"),
        (AMBIGUOUS, "de-AT", None, "de"),
        (AMBIGUOUS, "EN", "", "en"),
        (make_language_text("en", 1), "de", "blog.example.org", "en"),
        (make_language_text("de", 1, words=100_000).upper(), "tlh", None, "de"),
        (random_text(1, 50, "жзийклф"), "de", "blog.example.org", "und"),
        (None, "de", "blog.example.org", "und"),
        ("", None, None, "und"),
        ("12 + 34", None, None, "und"),
    ]
    rows = [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)]
    predictions = identify_languages(
        table(spark, EVIDENCE_SCHEMA, background_rows + rows + rows[:1]), model
    )
    expected = [
        (doc_id, case[3], case[3] != "und")
        for doc_id, case in [*enumerate(cases), (0, cases[0])]
    ]
    expected += [(None, lang, True) for _, _, lang, _ in background_rows]
    assert model.languages == ("de", "en")
    assert row_multiset(
        predictions.select("doc_id", "language", "accepted")
    ) == row_multiset(expected)


def test_accuracy_on_held_out_documents(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    model = LanguageModel.fit(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1").withColumns(
        {"host": F.col("source"), "declared": F.lit("")}
    )
    predictions = identify_languages(held_out, model, ids=["lang"])
    assert (
        predictions.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.98
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    pages = [
        (
            1,
            "https://me@Example.org:80/a?b",
            '<HTML class=a lang="fr-CA"><script>if (a<b) c</script><p>un&nbsp;mot',
        ),
        (
            2,
            "example.de/x",
            "<meta content='de' http-equiv='Content-Language'><!-- no --><nav>no</nav>Wort<style>no",
        ),
        (3, None, None),
    ]
    features = extract_page_features(
        table(spark, "page_id long, url string, html string", pages)
    ).collect()
    assert sorted(
        (row.page_id, (row.text or "").split(), row.declared, row.host)
        for row in features
    ) == [
        (1, ["un", "mot"], "fr-CA", "Example.org"),
        (2, ["Wort"], "de", "example.de"),
        (3, [], None, None),
    ]


def test_handles_empty_input_and_untrained_model(spark, model):
    assert identify_languages(table(spark, EVIDENCE_SCHEMA, []), model).isEmpty()
    untrained = LanguageModel.fit(table(spark, "lang string, text string", []))
    assert row_multiset(
        identify_languages(
            table(spark, EVIDENCE_SCHEMA, [(1, "text", "en", "a")]), untrained
        )
    ) == row_multiset([(1, "und", 1.0, False)])
