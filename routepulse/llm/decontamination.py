"""Benchmark decontamination by winnowing.

The fingerprint of a window of ten words is the smallest hash of its six runs of five words.
Equal windows have equal fingerprints, so joining the few distinct fingerprints of the
benchmark to those of the documents finds every shared run of ten words or more; each hit is
then extended to its whole window, which must match word for word (by a 128-bit hash).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text, stored, window_hash, word_windows

WINDOW_WORDS = 10
GRAM_WORDS = 5


def _fingerprint(length: int, gram: int) -> Column:
    grams = [window_hash(i, gram) for i in range(length - gram + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _windows(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(doc_id, n_words, first_word, fingerprint, hash_a, hash_b) of each run of ``length`` words."""
    whole = F.col("n_words") >= length
    return word_windows(texts, length).select(
        "doc_id",
        "n_words",
        "first_word",
        F.when(whole, _fingerprint(length, min(gram, length))).alias("fingerprint"),
        window_hash(0, length).alias("hash_a"),
        window_hash(0, length, F.lit(1)).alias("hash_b"),
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Passages that documents share with benchmark items.

    An item is cut into all its runs of ``window`` words; an item with fewer words is one run.
    Returns one row per document: doc_id, n_words, spans (array of first_word and length, the
    places where a run occurs, ascending) and item_ids (distinct items that occur, ascending).
    Texts that are missing or without a word share nothing. Items without an id still mark
    words but are not listed. Repeated items count once. An empty benchmark gives empty arrays.
    """
    texts, items = id_and_text(docs, id_col, text_col), id_and_text(benchmark, item_col, item_text_col)
    sized = word_windows(items, 1).where("first_word = 0 and n_words > 0").select("n_words").distinct()
    lengths = {r.n_words for r in sized.where(F.col("n_words") < window).collect()} | {window}

    found = []
    for length in sorted(lengths):
        own = _windows(items, length, gram).where("fingerprint is not null")
        own = own if length == window else own.where(F.col("n_words") == length)
        own = own.groupBy("fingerprint", "hash_a", "hash_b").agg(F.collect_set("doc_id").alias("item_ids"))
        own = stored(own, "benchmark-windows")
        prints = stored(own.select("fingerprint").distinct().withColumn("hit", F.lit(True)), "benchmark-prints")
        hits = _windows(texts, length, gram).join(prints, "fingerprint", "left")
        # The first window of every document stays, so that each document has a row.
        hits = hits.where("hit or first_word = 0").drop("fingerprint", "hit")
        hits = hits.join(own.drop("fingerprint"), ["hash_a", "hash_b"], "left")
        span = F.struct("first_word", F.lit(length).alias("length"))
        found.append(hits.select("doc_id", "n_words", F.when(F.col("item_ids").isNotNull(), span).alias("span"), "item_ids"))

    return reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    )


def words_hit(spans: Column) -> Column:
    """Number of distinct words covered by an array of (first_word, length) spans."""
    covered = F.transform(spans, lambda s: F.sequence(s.first_word, s.first_word + s.length - 1))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no run of ten words (and no whole shorter item) with the benchmark."""
    hit = benchmark_overlap(docs, benchmark).where(F.size("spans") > 0).select("doc_id")
    return docs.join(stored(hit, "contaminated"), "doc_id", "left_anti")
