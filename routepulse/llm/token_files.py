"""Token ids of documents in ORC files, in ascending order of document id.

ORC run-length encodes the ids, indexes every 10,000 rows and keeps Bloom filters of document
ids, so stripes are read in parallel and a lookup skips stripes and row groups by metadata.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text
from routepulse.llm.word_encoder import TEXTS_AT_A_TIME, default_tokenizer, word_encoder

END_ID = 1
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end_id: int = END_ID
) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to a new folder ``path``.

    Columns: doc_id, part (number of the file, in order of ids), first (ids before the document
    in its part), n_tokens and ids. A missing or empty text is its end id alone; repeated rows
    are all written, rows without an id first.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                rows = batch.slice(i, TEXTS_AT_A_TIME)
                found = encoder.encode(rows.column("text"))
                offsets = found.offsets.to_numpy().astype(np.int64)
                ids = np.insert(found.values.to_numpy(), offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                columns = {
                    "doc_id": rows.column("doc_id"),
                    "part": pa.array(np.full(len(rows), part, np.int32)),
                    "first": pa.array(before + offsets[:-1]),
                    "n_tokens": pa.array(np.diff(offsets)),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))),
                }
                before += int(offsets[-1])
                yield pa.RecordBatch.from_pydict(columns)

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = f"doc_id {dict(ordered.dtypes)['doc_id']}, part int, first long, n_tokens long, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the files; ``start`` counts the ids of all documents before.

    Filters on doc_id reach the files, where statistics and Bloom filters rule out stripes.
    """
    files = spark.read.orc(path)
    totals = files.groupBy("part").agg(F.max(F.col("first") + F.col("n_tokens")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    joined = files.join(F.broadcast(starts), "part")
    return joined.select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
