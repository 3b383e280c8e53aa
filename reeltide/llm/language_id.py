"""Bayesian language identification from a document's text and metadata.

    posterior  ~  P(text | language) * P(declared language | language) * P(language | host)

Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (suffix),
and suffix towards the whole corpus. The priors and the accuracy of declared languages are estimated
from all rows, each of which casts a soft vote based on its text alone. To avoid double counting, a
row's own vote is excluded, and each level's votes are excluded from its parent level. The text
likelihood dominates for long texts, while short texts rely more on the metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltide.llm.columns import let, row_key, sanitize_text
from reeltide.llm.language_model import UNKNOWN, LanguageModel
from reeltide.llm.tables import hint_if_small, join_lookup, materialize
from reeltide.sources.files import staging

# Country-code TLDs with a single dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Prior hyperparameters, and the strength of each prior as a pseudo-count of rows.
SUFFIX_ODDS = 10.0
DECLARATION_ACCURACY = 0.9
PRIOR_ROWS = 10.0

_HOST_LEVELS = ("suffix", "domain", "host")
_DOMAIN_PATTERN = (
    r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+|^[^.]*)$"
)
_MARKUP_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z-]+)""",
)


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract `page_id`, visible `text`, `declared` language and `host` from web pages (`page_id`, `url`, `html`)."""
    declarations = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*declarations).alias("declared"),
        F.regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)", 1
        ).alias("host"),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    ids: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Classify rows by `text`, `declared` and `host`, returning `ids`, `language`, `confidence` and `accepted`.

    `declared` is a language tag such as "de-AT", and `host` is a hostname or any other source identifier.
    `language` is the most probable one, with ties broken by name, or "und" if the text fits no language in
    the model. A row is accepted if its language is known and has a posterior of at least `min_confidence`.

    A text that is null, empty or has no letters is "und" with confidence 0. A null or empty declaration
    or host contributes no evidence. Every row is classified and votes, including duplicates and rows with
    null IDs. Other columns are ignored, and empty input returns an empty result.
    """
    classes = model.classes
    declared_code = F.regexp_extract(
        F.lower(sanitize_text("declared")), r"^\s*([a-z]*)", 1
    )
    # A hostname has at most 253 characters, which also bounds the size of tables that may be broadcast.
    host = F.right(F.btrim(F.lower(sanitize_text("host")), F.lit(". ")), F.lit(253))
    features = docs.select(
        F.struct(*ids).alias("ids"),
        F.when(declared_code.isin("", *classes), declared_code)
        .otherwise(UNKNOWN)
        .alias("declared"),
        host.alias("host"),
        sanitize_text().alias("text"),
    )

    with staging(docs.sparkSession) as stage:
        scored = stage(
            model.score(features).withColumns(_host_level_and_vote_columns())
        )
        votes = stage(_sum_votes_by_key(scored, ("declared", *_HOST_LEVELS), classes))
        for key in ("declared", *_HOST_LEVELS):
            totals = stage(
                _sum_votes_by_key(votes.filter(F.col(key) != ""), [key], classes).toDF(
                    key, f"{key}_votes"
                )
            )
            scored = join_lookup(
                scored, totals, [key], "left", F.length(key) / 8 + len(classes) + 4
            )

        prior = _host_prior(classes, _sum_all_votes(votes, classes))
        declared_likelihood = _declaration_likelihood(
            classes, _sum_all_votes(votes.filter("declared != ''"), classes)
        )
        metadata_log_probs = F.zip_with(
            prior, declared_likelihood, lambda x, y: F.log(x * y)
        )
        posterior = _softmax(
            F.zip_with("log_likelihoods", metadata_log_probs, lambda x, y: x + y)
        )
        posteriors = materialize(
            scored.select(
                "ids", F.when(F.col("n_trigrams") > 0, posterior).alias("posterior")
            )
        )

    max_posterior = F.array_max("posterior")
    best_position = F.array_position("posterior", max_posterior).cast("int")
    language = F.coalesce(
        F.get(F.lit(list(classes)), best_position - 1), F.lit(UNKNOWN)
    )
    confidence = F.round(F.coalesce(max_posterior, F.lit(0.0)), 6)
    accepted = (language != UNKNOWN) & (confidence >= min_confidence)
    return posteriors.select(
        "ids.*",
        language.alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    host: Column,
    declared: Column | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep the rows of `docs` that `identify_languages` accepts given `host` and `declared`, preserving all columns."""
    declared = F.lit(None).cast("string") if declared is None else declared
    # Rows with identical features get the same prediction, so the join key need not distinguish them.
    join_key = (
        row_key()
        .withField("context_hash", F.xxhash64(host, F.isnull(host), declared))
        .alias("row")
    )
    features = docs.select(
        join_key, "text", declared.alias("declared"), host.alias("host")
    )
    rejected = (
        identify_languages(features, model, ["row"], min_confidence)
        .filter("NOT accepted")
        .select("row")
    )
    keyed_docs = docs.select(F.struct("*").alias("input"), join_key)
    return keyed_docs.join(
        hint_if_small(rejected.distinct(), F.lit(5)), "row", "left_anti"
    ).select("input.*")


def _host_level_and_vote_columns() -> dict[str, Column]:
    has_letters = (F.col("n_trigrams") > 0).cast("double")
    return {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
        "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1),
        "vote": F.transform(
            _softmax(F.col("log_likelihoods")), lambda prob: prob * has_letters
        ),
    }


def _sum_votes_by_key(
    df: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.array(*(F.sum(F.col("vote")[i]) for i in range(len(classes)))).alias("vote")
    )


def _sum_all_votes(votes: DataFrame, classes: Sequence[str]) -> Column:
    return F.lit(
        [total or 0.0 for total in _sum_votes_by_key(votes, [], classes).first().vote]
    )


def _host_prior(classes: Sequence[str], all_votes: Column) -> Column:
    """Estimate P(language | host), smoothing from the corpus through suffix and domain. Missing levels are skipped."""
    votes_by_level = [
        all_votes,
        *(F.col(f"{level}_votes") for level in _HOST_LEVELS),
        F.col("vote"),
    ]
    suffix_matches = (
        F.col("suffix").isin(*SUFFIXES_BY_LANGUAGE.get(language, ()))
        for language in classes
    )
    odds = F.array(
        *(F.when(condition, SUFFIX_ODDS).otherwise(1) for condition in suffix_matches)
    )
    prior = F.lit([1 / len(classes)] * len(classes))
    for depth, level_votes in enumerate(votes_by_level[:-1]):
        child_votes = F.coalesce(*votes_by_level[depth + 1 :])
        other_votes = _subtract_votes(F.coalesce(level_votes, child_votes), child_votes)
        prior = _normalize(
            F.zip_with(
                other_votes, prior, lambda votes, prob: votes + PRIOR_ROWS * prob
            )
        )
        if depth == 0:
            prior = _normalize(
                F.zip_with(prior, odds, lambda prob, factor: prob * factor)
            )
    return prior


def _declaration_likelihood(
    classes: Sequence[str], all_declared_votes: Column
) -> Column:
    """Estimate P(declared language | language) for each row, or a uniform likelihood if it declares none."""
    error_prob = (1 - DECLARATION_ACCURACY) / max(len(classes) - 1, 1)
    is_declared = (F.col("declared") == language for language in classes)
    priors = F.array(
        *(
            F.when(condition, DECLARATION_ACCURACY).otherwise(error_prob)
            for condition in is_declared
        )
    )
    smoothed_votes = F.zip_with(
        _subtract_votes(F.col("declared_votes"), F.col("vote")),
        priors,
        lambda votes, prob: votes + PRIOR_ROWS * prob,
    )
    likelihoods = F.zip_with(
        smoothed_votes,
        _subtract_votes(all_declared_votes, F.col("vote")),
        lambda votes, total: votes / (total + PRIOR_ROWS),
    )
    return F.coalesce(likelihoods, F.lit([1.0] * len(classes)))


def _subtract_votes(votes: Column, excluded_votes: Column) -> Column:
    return F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda w: w / total),
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate_shifted(values: Column) -> Column:
        max_values = F.array_repeat(F.array_max(values), F.size(values))
        return F.zip_with(values, max_values, lambda x, max_value: F.exp(x - max_value))

    return _normalize(let(logits, exponentiate_shifted))
