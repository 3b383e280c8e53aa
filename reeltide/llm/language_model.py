"""A naive Bayes language model over hashed byte trigrams, providing the text signal for language identification."""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.llm.batches import replace_with_spaces, slice_text_batches, to_bytes
from reeltide.llm.columns import deterministic_random, sanitize_text
from reeltide.llm.tasks import Batches, map_batches
from reeltide.operators.picking import top_k

# The standard code for "undetermined". This class has a uniform distribution over trigrams.
UNKNOWN = "und"

MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Weight of the uniform distribution mixed into each language, so unseen trigrams have nonzero probability.
_SMOOTHING_WEIGHT = 0.05
# Each letter appears in three trigrams, so trigrams are not independent and scores are scaled down.
_OVERLAP = 3
_NON_LETTERS = "".join(sorted(set(map(chr, range(128))) - set(string.ascii_letters)))


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios relative to `UNKNOWN` for each language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray = field(repr=False, compare=False)

    @property
    def classes(self) -> tuple[str, ...]:
        return (*self.languages, UNKNOWN)

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, documents_per_language: int = 2_000
    ) -> LanguageModel:
        """Train on the full `text` of a uniform sample of at most `documents_per_language` rows per `lang`.

        Unlabelled rows and languages whose texts contain no letters are ignored.
        """
        df = labelled_df.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        df = df.filter(~F.col("lang").isin("", UNKNOWN))
        doc_counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        fractions = [
            F.when(F.col("lang") == lang, documents_per_language / count)
            for lang, count in doc_counts
        ]
        candidates = df.withColumn("lot", deterministic_random("text")).filter(
            F.col("lot") < F.coalesce(*fractions, F.lit(0.0))
        )
        sample = top_k(
            candidates.distinct(), documents_per_language, "lot", ["lang"]
        ).select("lang", "text")
        task_counts = map_batches(sample, _count_trigrams, "lang string, counts binary")

        # `top_k` has moved each language into a single partition, so this collects one row per language.
        counts = {
            lang: np.frombuffer(packed, np.int64)
            for lang, packed in task_counts.collect()
        }
        languages = tuple(
            sorted(
                lang for lang, bucket_counts in counts.items() if bucket_counts.any()
            )
        )
        ratios = np.array(
            [_BUCKETS * counts[lang] / counts[lang].sum() for lang in languages]
        ).reshape(-1, _BUCKETS)
        return cls(
            languages,
            np.log((1 - _SMOOTHING_WEIGHT) * ratios + _SMOOTHING_WEIGHT).astype(
                np.float32
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text`, which must be non-null, with `n_trigrams` and the `log_likelihoods` of the `classes`."""
        passthrough_df = df.drop("text")
        log_ratios = self.log_ratios

        def score_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                buckets, offsets = _trigram_buckets(batch["text"])
                has_letters = offsets[1:] > offsets[:-1]
                scores = np.zeros((batch.num_rows, len(log_ratios) + 1))
                for lang_index, ratios in enumerate(log_ratios):
                    totals = np.add.reduceat(
                        ratios.take(buckets),
                        offsets[:-1][has_letters],
                        dtype=np.float64,
                    )
                    scores[has_letters, lang_index] = totals / _OVERLAP
                score_lists = pa.FixedSizeListArray.from_arrays(
                    scores.ravel(), scores.shape[1]
                ).cast(pa.list_(pa.float64()))
                scored = batch.drop_columns("text").append_column(
                    "n_trigrams", pa.array(np.diff(offsets))
                )
                yield scored.append_column("log_likelihoods", score_lists)

        return map_batches(
            df,
            score_batches,
            f"{passthrough_df.schema.toDDL()}, n_trigrams long, log_likelihoods array<double>",
        )


def _count_trigrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in slice_text_batches(batches):
        buckets, offsets = _trigram_buckets(batch["text"])
        for lang, (start, end) in zip(batch["lang"].to_pylist(), pairwise(offsets)):
            np.add.at(counts[lang], buckets[start:end], 1)
    if counts:
        yield pa.record_batch(
            {
                "lang": list(counts),
                "counts": [
                    bucket_counts.tobytes() for bucket_counts in counts.values()
                ],
            }
        )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into the buckets."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_bytes(replace_with_spaces(padded, _NON_LETTERS))
    data_u32 = data.astype(np.uint32)
    trigrams = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    starts = np.flatnonzero(data[1:-1] != ord(" "))
    # Fibonacci hashing.
    buckets = (trigrams[starts] * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    return buckets.astype(np.intp), np.searchsorted(starts, offsets)
