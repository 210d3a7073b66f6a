"""Helpers shared by the document operators: input columns, stored intermediates and words.

Every operator reads two columns of its input, an id and a text, and returns tables keyed by
``doc_id``; other columns of the input are never looked at, so their names cannot clash.
A missing text counts as an empty one. Ids are expected to be unique: rows sharing an id are
treated as one document.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.session import fresh_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that separate words once A-Z is lower case: all but digits and a-z.
WORD_BREAKS = r"[\x00-/:-`{-\x7f]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) of a table of documents, with a missing text read as an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a plan that reads it.

    Cuts the lineage, survives the loss of executors, and lets Spark choose join strategies
    by the measured size of the table.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_spare_memory() -> None:
    """Return what Arrow holds but no longer uses to the machine.

    Python workers outlive the job that started them, and each would keep the memory of its largest
    batch while later jobs run.
    """
    pa.default_memory_pool().release_unused()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """The words of a text: runs of a-z, digits and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(text), WORD_BREAKS), "")


def word_windows(docs: DataFrame, span: int, block: int = 64) -> DataFrame:
    """One row per run of ``span`` consecutive words of each document.

    Returns doc_id, n_words, first_word (from 0), ``at`` and ``hashes``; read the window's
    words with :func:`word`. A document with fewer words still gives one row, with the missing
    words null, so no document disappears. Texts are cut into overlapping blocks of words
    before the windows are made: each row then carries a short array however long the text is,
    and the windows are computed by generated code instead of interpreted lambdas.
    """
    hashed = docs.select("doc_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - span, F.lit(0)), F.lit(block))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("all", s + 1, block + span - 1).alias("hashes")))
    blocks = hashed.select("doc_id", F.size("all").alias("n_words"), F.explode(cut).alias("block"))
    blocks = blocks.select("doc_id", "n_words", "block.start", "block.hashes")
    last = F.greatest(F.size("hashes") - span, F.lit(0))
    rows = blocks.select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return rows.withColumn("first_word", F.col("start") + F.col("at")).drop("start")


def word(n: int) -> Column:
    """Hash of the n-th word (from 0) of a row of :func:`word_windows`."""
    return F.get("hashes", F.col("at") + n)


def window_hash(first: int, length: int, *seed: Column) -> Column:
    """Hash of ``length`` consecutive words of a window, starting at its word ``first``."""
    return F.xxhash64(*seed, *[word(first + i) for i in range(length)])
