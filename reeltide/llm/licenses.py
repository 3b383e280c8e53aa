"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest
inverse document frequency (IDF) become anchors, with postings that record their template and
position. The second pass looks up the anchors in each document. Each posting votes for a start
position of its template, and only positions on which all of a template's anchors agree are
scored. Both passes use built-in Spark functions, and neither shuffles document text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.llm.columns import ascii_lower, prevent_inlining, id_and_text
from reeltide.llm.license_templates import TEMPLATES, Template

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ANCHORS_PER_TEMPLATE = 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slop: int = 3,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `notices` (structs of `start`, `label` and `score`) for each row.

    A match must contain all key phrases of a template and at least `min_score` of its IDF-weighted
    wording, with each word within `slop` words of its expected position. `start` is a zero-based word
    index, and notices are sorted by start, then label. Anchors come from a required key phrase, so
    the index has no false negatives, regardless of how many notices a document contains.

    Null or empty text has no words and no notices. Each row is matched on its own text, even with a
    null or duplicate `doc_id`. Other columns are ignored. Empty input produces empty output.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD_PATTERN), 0)
    tokenized_docs = docs.select(id_and_text()).select("doc_id", words.alias("words"))
    idf = _inverse_document_frequencies(
        tokenized_docs,
        {word for template in templates for word in _words(template.wording)},
    )
    postings = _build_postings(templates, idf)
    template_structs = F.array(
        *(_template_struct(template, idf, slop) for template in templates)
    )

    def score_candidate(candidate: Column) -> Column:
        template = template_structs[candidate["template"]]
        start = candidate["start"]
        return F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            template["label"].alias("label"),
            F.when(
                _has_key_phrases(template, start), _score_match(template, start)
            ).alias("score"),
        )

    # After sorting, votes for the same template and start position are adjacent.
    candidates = F.filter(
        "votes", lambda vote, i: F.get("votes", i + vote["anchors"] - 1) == vote
    )
    notices = F.filter(
        F.transform(candidates, score_candidate),
        lambda notice: notice["score"] >= min_score,
    )
    return (
        tokenized_docs.withColumn("words", prevent_inlining(F.col("words")))
        .withColumn("votes", prevent_inlining(F.sort_array(_anchor_votes(postings))))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.sort_array(notices).alias("notices"),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _key_phrases(template: Template) -> list[list[str]]:
    return [_words(phrase) for phrase in template.key_phrases or (template.wording,)]


def _word_array(words: Iterable[object]) -> Column:
    """Build a constant string array from a single literal to keep the query plan small."""
    return F.split(F.lit(" ".join(map(str, words))), " ")


def _inverse_document_frequencies(
    tokenized_docs: DataFrame, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the corpus-wide IDF of each template word. Collects at most one row per word to the driver."""
    doc_words = tokenized_docs.select(
        F.explode(F.array_intersect("words", _word_array(sorted(vocabulary)))).alias(
            "word"
        )
    )
    doc_frequencies = dict(doc_words.groupBy("word").count().collect())
    num_docs = tokenized_docs.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _select_anchors(template: Template, idf: Mapping[str, float]) -> list[int]:
    """Return the template positions of the highest-IDF words in its rarest key phrase."""
    words = _words(template.wording)
    candidates = []
    for phrase in _key_phrases(template):
        starts = [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(
                f"a key phrase of {template.label} is empty or not part of its wording"
            )
        positions = sorted(
            range(starts[0], starts[0] + len(phrase)), key=lambda i: -idf[words[i]]
        )
        candidates.append(positions[:ANCHORS_PER_TEMPLATE])
    return max(candidates, key=lambda positions: sum(idf[words[i]] for i in positions))


def _build_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int, int]]]:
    """Map each anchor word to its postings: (template index, word position, template's anchor count)."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        anchors = _select_anchors(template, idf)
        for position in anchors:
            postings[_words(template.wording)[position]].append(
                (template_index, position, len(anchors))
            )
    return postings


def _anchor_votes(postings: Mapping[str, list[tuple[int, int, int]]]) -> Column:
    """Return a vote for a template and start position for each posting of each anchor in `words`."""
    # Words contain no quotes or backslashes, so they are safe to interpolate into SQL without escaping.
    anchors = ", ".join(f"'{word}'" for word in postings)
    index = ", ".join(
        f"'{word}', array({', '.join(f'array{entry}' for entry in entries)})"
        for word, entries in postings.items()
    )
    return F.expr(f"""
        flatten(transform(
            filter(sequence(0, size(words)), at -> get(words, at) IN ({anchors})),
            at -> transform(
                map({index})[words[at]],
                posting -> named_struct('template', posting[0], 'start', at - posting[1], 'anchors', posting[2]))))
        """)


def _template_struct(template: Template, idf: Mapping[str, float], slop: int) -> Column:
    words = _words(template.wording)
    total_idf = sum(idf[word] for word in words)
    return F.struct(
        F.lit(template.label).alias("label"),
        _word_array(words).alias("wording"),
        _word_array(idf[word] / total_idf for word in words)
        .cast("array<double>")
        .alias("weights"),
        F.lit([f" {' '.join(phrase)} " for phrase in _key_phrases(template)]).alias(
            "key_phrases"
        ),
        F.lit(slop if template.key_phrases else 0).alias("drift"),
    )


def _slice_words(first: Column, last: Column) -> Column:
    """Return `words` from `first` through `last`, null where out of bounds. `slice` would copy the whole document."""
    return F.transform(F.sequence(first, last), lambda i: F.get("words", i))


def _has_key_phrases(template: Column, start: Column) -> Column:
    passage = _slice_words(
        start - template["drift"],
        start + F.size(template["wording"]) - 1 + template["drift"],
    )
    padded = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
    return F.forall(template["key_phrases"], lambda phrase: padded.contains(phrase))


def _score_match(template: Column, start: Column) -> Column:
    def score_word(word: Column, position: Column) -> Column:
        nearby_words = _slice_words(
            start + position - template["drift"], start + position + template["drift"]
        )
        return F.when(
            F.array_contains(nearby_words, word), template["weights"][position]
        ).otherwise(0.0)

    weights = F.transform(template["wording"], score_word)
    return F.round(
        F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight), 6
    )
