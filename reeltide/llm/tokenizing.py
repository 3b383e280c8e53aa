"""Encode full texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import hashlib
import os
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reeltide.llm.batches import from_bytes, to_bytes
from reeltide.llm.word_cache import WordCache

# DataFrames store a sequence of token ids as one binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Uses about 70 MB per worker.
CACHED_WORDS = 1_300_000
# Keep batches small: tokenizer output is large, and fastest to read while it is still in the CPU cache.
_WORDS_PER_CALL = 16

# Covers every kind of boundary that `_word_starts` detects.
_PROBE_TEXT = "It's one of the best,  isn't it.\nYes... (Über 1,200.5 é)\n\n  end.\n x \nΟΔΟΣ. И 漢字 ok,\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document id, serialized to the executors with the job."""

    definition: str = field(repr=False)
    end_id: int
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> Vocabulary:
        """Load `filename` from `folder`, which defaults to the TOKENIZER_DIR environment variable.

        If `special_as_text` is set, special tokens that appear literally in a text are encoded as plain text.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, special_as_text)

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.definition.encode()).hexdigest()


class Encoder:
    """A tokenizer wrapper that caches token ids per word while producing the same ids as full-text encoding.

    Most tokenizers never merge across word boundaries, and most words in a corpus are repeats. If per-word
    and full-text encoding differ on a probe text, the encoder falls back to encoding full texts.
    """

    def __init__(
        self, vocabulary: Vocabulary, cache_capacity: int = CACHED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # No special tokens are added, so the post-processor would only adjust offsets.
        self._tokenizer.post_processor = None
        self._tokenizer.encode_special_tokens = vocabulary.special_as_text
        self._end_id = vocabulary.end_id
        self._known = WordCache(cache_capacity)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {token} b\n{token}\nc" for token in added_tokens)]
        )
        self._by_word = np.array_equal(
            self._encode(probes, by_word=True)[0],
            self._encode(probes, by_word=False)[0],
        )

    @property
    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end-of-document id after each text, and the text offsets."""
        ids, offsets = self._encode(texts, self._by_word)
        return np.insert(ids, offsets[1:], self._end_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        is_boundary = np.append(
            _word_starts(data) if by_word else np.zeros(len(data), bool), True
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        id_bytes, byte_offsets = to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            byte_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, tokenizing only cache misses. Words must be distinct."""
        cache_entries = self._known.find(words)
        is_miss = pa.array(cache_entries == 0)
        new_words = words.filter(is_miss)
        new_ids = self._tokenized(new_words)
        ids = pc.replace_with_mask(self._known.ids(cache_entries), is_miss, new_ids)
        self._known.add(new_words, new_ids)
        return ids

    def _tokenized(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        ids = array("I")
        offsets = [0]
        for batch in (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return from_bytes(np.array(ids, np.uint32), np.array(offsets), pa.binary())


@lru_cache(maxsize=1)
def task_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the encoder cached across a worker's tasks. Single-threaded by default, since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes before which a text can be split without changing its tokens.

    These are a space or newline after a visible character, a visible character after such a newline,
    and a full stop or comma after a letter. Non-ASCII whitespace has the lead byte C2, E1, E2 or E3,
    so characters with any other lead byte are known to be visible.
    """
    is_visible_ascii = (data > 0x20) & (data < 0x80)
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    is_three_byte_lead = (data == 0xE0) | (data >= 0xE4) & (data <= 0xEF)
    follows_visible = np.zeros(len(data), bool)
    for length, is_char_start in enumerate(
        (is_visible_ascii, is_two_byte_lead, is_three_byte_lead), start=1
    ):
        follows_visible[length:] |= is_char_start[:-length]

    is_line_break = follows_visible & (data == ord("\n"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = is_line_break | follows_visible & (data == ord(" "))
    is_boundary[1:] |= (
        is_line_break[:-1]
        & (is_visible_ascii | is_two_byte_lead | is_three_byte_lead)[1:]
    )
    is_boundary[1:] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    return is_boundary
