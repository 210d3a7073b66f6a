"""Token ids of whole texts, for tokenizers that drop white space.

White space never reaches such a tokenizer's merges, so a text's ids are those of its words in
a row. Each distinct word is encoded once for each Python worker; texts are then put together
from the ids of their words with array operations.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from routepulse.llm.common import release_spare_memory
from routepulse.llm.lexicon import Lexicon, open_lexicon

TOKENIZER_FILE = "word_bpe_49k.json"
# Words that a worker remembers before it starts afresh, and texts that it answers at a time.
REMEMBERED_WORDS, TEXTS_AT_A_TIME = 400_000, 1_000
# A control character that is a token of its own marks the ends of words encoded in one run.
MARK, RUN_WORDS = "\x01", 200
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# ASCII punctuation right after a letter or digit.
PUNCTUATED = rf"([{LETTERS}0-9])([!-/:-@\[-`{{-~])"


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache
def folds_words(path: str) -> bool:
    """Whether the tokenizer ignores case and always cuts between a letter and punctuation."""
    tokenizer = load_tokenizer(path)

    def same(a: str, b: str) -> bool:
        return tokenizer.encode(a, add_special_tokens=False).ids == tokenizer.encode(b, add_special_tokens=False).ids

    marks = [chr(i) for i in range(33, 127) if not chr(i).isalnum()]
    return all(same(f"Ab{m}Cd9{m}{m} {LETTERS}{m}", f"ab {m}cd9 {m}{m} {LETTERS} {m}") for m in marks)


def split_words(texts: pa.Array, path: str) -> pa.Array:
    """The words of every text, whose ids in a row are the text's ids.

    If the tokenizer allows it, A-Z is lower-cased and punctuation parted from the word before,
    which leaves far fewer distinct words. Texts that may hold a special token stay as they are.
    """
    texts = pc.fill_null(texts, "")
    special = [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]
    if folds_words(path) and not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in special):
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), PUNCTUATED, r"\1 \2")
    return pc.ascii_split_whitespace(texts)


@lru_cache
def letter_tokenizer(path: str) -> Tokenizer | None:
    """The same merges without the search for word boundaries, for words of ``LETTERS`` alone.

    None if the tokenizer treats such words in another way.
    """
    plain = Tokenizer.from_file(path)
    plain.normalizer = normalizers.Sequence([])
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), byte_level])
    probe = f"{LETTERS} {MARK} {LETTERS[::-1]} {' '.join(LETTERS)}"
    found = [t.encode(probe, add_special_tokens=False).ids for t in (plain, load_tokenizer(path))]
    return plain if found[0] == found[1] else None


class WordEncoder:
    """Encodes texts word by word; words of the lexicon are looked up, others are merged."""

    def __init__(self, path: str, lexicon: Lexicon | None = None):
        self.path, self.lexicon = path, lexicon
        self.mark = load_tokenizer(path).encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}  # of a word in ``ends``
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def _remember(self, words: list[str], sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        places = np.arange(len(self.ends), len(self.ends) + len(words))
        self.place.update(zip(words, places.tolist()))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return places

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in a row, by the tokenizer's own merges."""
        tokenizer = load_tokenizer(self.path)
        if len(self.mark) != 1 or any(MARK in word for word in words):
            found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return np.array([len(x.ids) for x in found], np.int64), np.array([i for x in found for i in x.ids], np.int64)
        runs = [f" {MARK} ".join([*words[i : i + RUN_WORDS], ""]) for i in range(0, len(words), RUN_WORDS)]
        if words and (plain := letter_tokenizer(self.path)) and not "".join(words).strip(LETTERS):
            tokenizer = plain
        ids = np.array([i for x in tokenizer.encode_batch_fast(runs, add_special_tokens=False) for i in x.ids], np.int64)
        ends = np.flatnonzero(ids == self.mark[0])
        return np.diff(ends, prepend=-1) - 1, np.delete(ids, ends)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words, after encoding those not seen before."""
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        texts = words.to_pylist()
        places = np.fromiter((self.place.get(text, 0) for text in texts), np.int64, len(texts))
        new = np.flatnonzero(places == 0)
        if self.lexicon is not None and len(new):
            rank = self.lexicon.find(words.take(pa.array(new)))
            places[new[rank >= 0]] = self._remember([texts[i] for i in new[rank >= 0]], *self.lexicon.ids_of(rank[rank >= 0]))
            new = new[rank < 0]
        letters = pc.match_substring_regex(words.take(pa.array(new)), f"^[{LETTERS}]+$").to_numpy(zero_copy_only=False)
        for part in (new[letters], new[~letters]):
            if len(part):
                unseen = [texts[i] for i in part]
                places[part] = self._remember(unseen, *self.merge(unseen))
        return places

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of every text; a missing text has none."""
        parts = [self._encode(texts.slice(i, TEXTS_AT_A_TIME)) for i in range(0, len(texts), TEXTS_AT_A_TIME)]
        ids = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        del parts
        release_spare_memory()
        return ids

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, self.path)
        coded = words.flatten().dictionary_encode()
        place = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        first, size = self.ends[place - 1], self.ends[place] - self.ends[place - 1]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[offsets - offsets[0]].astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)  # words of an earlier lexicon would only take memory
def word_encoder(tokenizer_path: str, lexicon_name: str | None = None) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_path, open_lexicon(lexicon_name) if lexicon_name else None)


def encoded(text: Column, tokenizer_path: str, lexicon_name: str | None = None) -> Column:
    """Token ids of a text column, without special tokens being added."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return word_encoder(tokenizer_path, lexicon_name).encode(texts)

    return encode(text)


@lru_cache
def token_texts(tokenizer_path: str) -> pa.Array:
    tokenizer = load_tokenizer(tokenizer_path)
    return pa.array([tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values()) + 1)], pa.string())


def decode_ids(ids: pa.Array, tokenizer_path: str) -> pa.Array:
    """The text of every list of ids, special tokens included, a few texts at a time.

    A tokenizer without a decoder of its own puts a space between tokens.
    """
    tokenizer = load_tokenizer(tokenizer_path)

    def decode(part: pa.Array) -> pa.Array:
        if tokenizer.decoder is None:
            tokens = token_texts(tokenizer_path).take(part.flatten())
            offsets = part.offsets.to_numpy()
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), tokens), " ")
        return pa.array([tokenizer.decode(x.as_py() or [], skip_special_tokens=False) for x in part], pa.string())

    parts = [decode(ids.slice(i, TEXTS_AT_A_TIME)) for i in range(0, len(ids), TEXTS_AT_A_TIME)]
    texts = pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    del parts
    release_spare_memory()
    return texts


def decoded(ids: Column, tokenizer_path: str) -> Column:
    """The text that the tokenizer gives back for a column of ids, as :func:`decode_ids`."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return decode_ids(batch, tokenizer_path)

    return decode(ids)
