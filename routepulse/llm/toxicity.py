"""Toxicity of texts: a linear classifier of character n-grams scaled by naive Bayes.

Each n-gram is weighted by the logarithm of how much more often it occurs in toxic texts than in
others. All n-grams of the labelled texts are inputs of a logistic regression, so that rare toxic
words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from routepulse.llm.char_grams import gram_buckets
from routepulse.llm.common import release_spare_memory, stored
from routepulse.session import fresh_work_dir

# The fitting driver holds a few dozen vectors of 2 ** BITS numbers.
GRAM_SIZES, BITS = (4, 5), 18
# Labelled documents used for fitting, which bound its cost on any corpus.
LABELLED_DOCUMENTS = 10_000
# Each fitting task returns a gradient over all n-grams, so there are few tasks.
FITTING_TASKS = 12
# A text's vector takes several times its own memory, so few are held at once.
VECTOR_ROWS = 64


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray  # of the n-grams that count
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a missing text scores like an empty one."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            table = np.zeros(1 << BITS)
            table[self.buckets] = self.weights
            sums = [_present(t.as_py(), table).sum() for t in texts]
            release_spare_memory()
            return pa.array(1 / (1 + np.exp(-(np.array(sums, float) + self.intercept))))

        return score(text)


def _present(text: str | None, table: np.ndarray) -> np.ndarray:
    """Non-zero table values of a text's distinct n-grams."""
    found = gram_buckets(text or "", GRAM_SIZES, BITS)
    return table[np.unique(found[table[found] != 0])]


def _occurrences(labelled: DataFrame) -> DataFrame:
    """(bucket, toxic, clean): texts of either label with an n-gram of the bucket.

    The bucket after the last one holds the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                totals[toxic, np.unique(gram_buckets(text.as_py() or "", GRAM_SIZES, BITS))] += 1
                totals[toxic, -1] += 1
            release_spare_memory()
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": seen, "toxic": totals[1, seen], "clean": totals[0, seen]})

    partial = labelled.mapInArrow(count, "bucket long, toxic long, clean long")
    return partial.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def weighted_vectors(batches: Iterator[pa.RecordBatch], buckets: np.ndarray, ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Label and sparse vector of each text, in the form in which Spark stores vectors, a few at a time."""
    places = np.zeros(1 << BITS, np.int32)
    places[buckets] = np.arange(1, len(buckets) + 1)
    for batch in batches:
        for start in range(0, batch.num_rows, VECTOR_ROWS):
            part = batch.slice(start, VECTOR_ROWS)
            at = [_present(t.as_py(), places) - 1 for t in part.column("text")]
            ends, found = pa.array(np.cumsum([0, *map(len, at)]), pa.int32()), np.concatenate(at)
            columns = [
                pa.array(np.zeros(len(at), np.int8)), pa.array(np.full(len(at), len(buckets), np.int32)),
                pa.ListArray.from_arrays(ends, found), pa.ListArray.from_arrays(ends, ratios[found]),
            ]
            vectors = pa.StructArray.from_arrays(columns, ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.float64()), vectors], ["label", "features"])
        release_spare_memory()


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, toxic 0 or 1).

    At most ``most`` labelled documents are used, chosen by a hash of their id. Labels without
    an id or a value are left out; a document labelled twice is toxic if either label says so.
    Without documents of both labels the model scores every text 0 (1 if all are toxic).
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
    known = known.agg((F.max("toxic") > 0).cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(most)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(stored(known, "labels")), "doc_id"), "labelled-texts")

    counts = stored(_occurrences(labelled), "ngram-counts")
    sizes = counts.where(F.col("bucket") == 1 << BITS).agg(F.sum("toxic"), F.sum("clean")).first()
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 40.0 if sizes[0] else -40.0)
    share = sizes[0] / (sizes[0] + sizes[1])
    # Smoothed by the share of toxic texts, so that an n-gram never seen has a ratio of 0.
    toxic = (F.col("toxic") + share) / (sizes[0] + 1)
    clean = (F.col("clean") + 1 - share) / (sizes[1] + 1)
    rated = counts.where(F.col("bucket") < 1 << BITS).select("bucket", F.log(toxic / clean).alias("ratio"))
    rated = rated.where("ratio != 0").toArrow().sort_by("bucket")
    buckets, ratios = rated["bucket"].to_numpy(), rated["ratio"].to_numpy()

    path = fresh_work_dir(docs.sparkSession, "toxicity-inputs")
    stored_form = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    vectors = labelled.mapInArrow(lambda b: weighted_vectors(b, buckets, ratios), f"label double, features {stored_form}")
    vectors.write.parquet(path)
    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    rows = docs.sparkSession.read.schema(schema).parquet(path).coalesce(FITTING_TASKS)
    fitted = LogisticRegression(regParam=1e-6, maxIter=25, standardization=False).fit(rows)
    return ToxicityModel(buckets, fitted.coefficients.toArray() * ratios, fitted.intercept)


def without_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose whole text scores below ``threshold``, with all of their columns."""
    return docs.where(fit_toxicity(docs, labels).score(F.col("text")) < threshold)
