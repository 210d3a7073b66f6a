"""One function per document job, ``job(spark, base_dir)``, over whole tables in ``base_dir``.

Each job applies one operator with its production parameters and returns one small row per
document: counts, flags and digests that can be compared between runs without keeping texts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.llm.bpe import decode_documents, encode_documents
from routepulse.llm.common import read_table
from routepulse.llm.conversations import chat_texts
from routepulse.llm.decontamination import benchmark_overlap, words_hit
from routepulse.llm.exact_dedup import exact_duplicates
from routepulse.llm.language_id import fit_languages
from routepulse.llm.license_scan import NOTICES, license_spans
from routepulse.llm.near_dedup import near_duplicates
from routepulse.llm.nearest import nearest_neighbours
from routepulse.llm.secrets import FORM_KINDS, secret_spans
from routepulse.llm.token_files import read_token_files, write_token_files
from routepulse.llm.toxicity import fit_toxicity
from routepulse.session import fresh_work_dir


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(values), ",")


def _remainder(n: int) -> Column:
    """crc32 of the document id modulo ``n``, which deals documents to fitting and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def conversation_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """conv_id, n_turns and chat text of every conversation that no longer one continues."""
    return chat_texts(read_table(spark, base_dir, "conversations"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    score = fit_toxicity(docs, labels.where(_remainder(5) != 0)).score(F.col("text"))
    scored = docs.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and describe what the files hold."""
    path = fresh_work_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.values.to_numpy().astype(np.uint32)) for x in ids], pa.int64())

    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    found = fit_languages(docs.where(_remainder(4) != 2)).predict(F.col("text"))
    predicted = docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), found.alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    decoded = decode_documents(encode_documents(read_table(spark, base_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of secrets of each form in every document, and where all secrets stand."""
    found = secret_spans(read_table(spark, base_dir, "documents"))
    by_form = F.filter("secrets", lambda s: s.kind.isin(*FORM_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    spans = listed(F.col("secrets")).alias("spans")
    return found.select("doc_id", *map(count, FORM_KINDS), F.sha2(listed(by_form), 256).alias("base_sha256"), spans)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept and the text's digest for every document."""
    return exact_duplicates(read_table(spark, base_dir, "documents"), hash_every_text=True)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    items = F.transform("item_ids", lambda i: i.cast("string"))
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_joined(items), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document: places of the short notices, and all labels."""
    found = license_spans(read_table(spark, base_dir, "documents"))
    phrases = [phrase for phrase, _ in NOTICES]
    places = F.filter("spans", lambda s: s.exact & s.phrase.isin(phrases))
    found = found.withColumn("places", places)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").cast("long").alias("first_word"),
        F.array_max("places.first_word").cast("long").alias("last_word"),
        _joined(F.array_distinct("places.label")).alias("base_labels"),
        _joined(F.array_distinct("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
