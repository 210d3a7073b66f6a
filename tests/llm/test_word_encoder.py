"""What a worker keeps in memory, and decoding a few texts at a time."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa

from routepulse.llm import word_encoder
from routepulse.llm.word_encoder import WordEncoder, decode_ids, default_tokenizer, load_tokenizer


def test_a_worker_keeps_the_words_of_one_lexicon_only(monkeypatch):
    monkeypatch.setattr(word_encoder, "open_lexicon", lambda name: None)
    first = word_encoder.word_encoder(default_tokenizer(), "first")
    assert word_encoder.word_encoder(default_tokenizer(), "first") is first
    word_encoder.word_encoder(default_tokenizer(), "second")
    kept = word_encoder.word_encoder.cache_info().currsize
    word_encoder.word_encoder.cache_clear()
    assert kept == 1


def test_decoding_in_parts_equals_the_tokenizer(monkeypatch):
    monkeypatch.setattr(word_encoder, "TEXTS_AT_A_TIME", 2)
    texts = ["Hello, world", "", None, "naïve café 42", "a  b\tc"]
    ids = WordEncoder(default_tokenizer()).encode(pa.array(texts))
    expected = [load_tokenizer(default_tokenizer()).decode(x, skip_special_tokens=False) for x in ids.to_pylist()]
    assert decode_ids(ids, default_tokenizer()).to_pylist() == expected
    assert decode_ids(ids[1:], default_tokenizer()).to_pylist() == expected[1:]
    assert decode_ids(ids[:0], default_tokenizer()).to_pylist() == []


def own_megabytes() -> float:
    return int(re.search(r"Pss_Anon:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_a_worker_keeps_no_spare_memory_after_a_large_batch():
    ids = WordEncoder(default_tokenizer()).encode(pa.array(["one two three " * 1_000] * 3_000))
    before = own_megabytes()
    pa.default_memory_pool().release_unused()
    assert len(ids) == 3_000 and before - own_megabytes() < 10
