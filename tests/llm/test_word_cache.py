from __future__ import annotations

import pyarrow as pa

from reeltide.llm import word_cache
from reeltide.llm.word_cache import MAX_WORD_BYTES, WordCache


def add_to_cache(cache, words):
    cache.add(
        pa.array(words, pa.string()),
        pa.array([ids_of(word) for word in words], pa.binary()),
    )


def lookup_cached_ids(cache, words):
    return cache.ids(cache.find(pa.array(words, pa.string()))).to_pylist()


def ids_of(word):
    return word[::-1].encode()


def test_lookup_returns_ids_only_for_cached_words():
    cache = WordCache(100)
    words = ["a", " a", "a\0", "漢字", "x" * MAX_WORD_BYTES]
    uncacheable_words = ["", "y" * (MAX_WORD_BYTES + 1)]
    add_to_cache(cache, [])
    add_to_cache(cache, words + uncacheable_words)
    assert lookup_cached_ids(cache, [*words, *uncacheable_words, "b"]) == [
        *map(ids_of, words),
        b"",
        b"",
        b"",
    ]
    assert lookup_cached_ids(cache, []) == []


def test_hash_collisions_never_return_wrong_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "_WEIGHTS", word_cache._WEIGHTS * 0)
    cache = WordCache(100)
    words = [f"word{i}" for i in range(20)]
    add_to_cache(cache, words)
    hits = {
        word: ids for word, ids in zip(words, lookup_cached_ids(cache, words)) if ids
    }
    assert len(hits) > 1 and all(ids == ids_of(word) for word, ids in hits.items())


def test_full_cache_evicts_newer_half_and_accepts_new_words():
    cache = WordCache(4)
    for words in (["a", "b"], ["c", "d"], ["e"], ["f", "g"]):
        add_to_cache(cache, words)
    assert lookup_cached_ids(cache, list("abcdefg")) == [
        b"a",
        b"b",
        b"",
        b"",
        b"",
        b"f",
        b"g",
    ]
