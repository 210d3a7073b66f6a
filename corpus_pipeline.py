"""From crawled documents to token ids: toxic texts, copies and benchmark passages are removed.

Each stage takes (spark, documents, folder of the other tables) and returns a table; ``run``
writes it as Parquet to the shared work folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routepulse.llm.bpe import encode_documents
from routepulse.llm.common import read_table, stored
from routepulse.llm.decontamination import without_benchmark_passages
from routepulse.llm.exact_dedup import without_exact_duplicates
from routepulse.llm.near_dedup import without_near_duplicates
from routepulse.llm.toxicity import without_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_toxic_documents(docs, read_table(spark, base_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, ids) of the documents in ``base_dir`` that pass all stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
