"""Encoding and decoding of documents with a lexicon of the corpus's frequent words.

All words of the corpus are counted, the most frequent are compiled with their ids into an
automaton, and any other word goes through the tokenizer's own merges, so results equal the
tokenizer's on every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text, stored
from routepulse.llm.lexicon import compile_lexicon, share_lexicon
from routepulse.llm.word_encoder import TEXTS_AT_A_TIME, WordEncoder, decoded, default_tokenizer, encoded, split_words

LEXICON_WORDS = 100_000


def word_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(word, n) over all texts of a one-column table, with words as the encoder looks them up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 10 * TEXTS_AT_A_TIME):
                found = split_words(batch.column(0).slice(i, 10 * TEXTS_AT_A_TIME), tokenizer).flatten().value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs``, at most ``size``; returns the lexicon's name.

    The size only decides how many words are looked up rather than merged, never a result.
    Words are taken by classes of similar frequency, so that no more than ``size`` are collected.
    """
    tokenizer = tokenizer or default_tokenizer()
    counts = stored(word_counts(docs.select(text_col), tokenizer).where("n > 1"), "word-counts")
    counts = counts.select("word", F.floor(F.log2("n") * 8).alias("class"))
    lowest, taken = None, 0
    for row in sorted(counts.groupBy("class").count().collect(), reverse=True):
        taken += row["count"]
        if taken > size:
            break
        lowest = row["class"]
    words = [] if lowest is None else [r.word for r in counts.where(F.col("class") >= lowest).collect()]
    merged = WordEncoder(tokenizer).merge(words)
    return share_lexicon(docs.sparkSession, compile_lexicon(words, *merged))


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, lexicon: str | None = None
) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, without special tokens being added.

    Equals the tokenizers library on each text. A missing or empty text has an empty array, a
    repeated row gives a repeated result. ``tokenizer`` is a file that every machine has.
    """
    tokenizer = tokenizer or default_tokenizer()
    lexicon = lexicon or build_lexicon(docs, text_col, tokenizer)
    return id_and_text(docs, id_col, text_col).select("doc_id", encoded(F.col("text"), tokenizer, lexicon).alias("ids"))


def decode_documents(encoded_docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the text that the tokenizer gives back for each document's ids."""
    return encoded_docs.select("doc_id", "ids", decoded(F.col("ids"), tokenizer or default_tokenizer()).alias("text"))
