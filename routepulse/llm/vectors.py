"""Vectors of documents: usable rows, and a set of queries against all rows in blocks.

Rows are (vec_id, label, vector). Rows without an id or whose vector is missing, empty or holds
a missing or non-finite component take no part. Rows that share an id count as one, the
smallest. Other columns are never looked at, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of either side in a block: a task holds two blocks and a few numbers for each row.
BLOCK_ROWS = 4096
MOST_TASKS = 10_000


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, label: str | None = None) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, vectors as doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(
        F.col(id_col).alias("vec_id"),
        F.col(label).alias("label") if label else F.lit(None).cast("int").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.label", "row.vector")


def against_all_rows(
    queries: DataFrame, rows: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``answer(queries, rows)`` of every block of queries with every block of rows.

    Both tables have ``vec_id`` and ``vector``; only vectors of the same length meet. Ids are
    hashed to blocks, so that no label, cluster or length decides how large a block gets, and
    a lost task is repeated on the same rows.
    """
    n_queries = max(1, ceil(queries.count() / block_rows))
    n_rows = max(1, ceil(rows.count() / block_rows))
    tasks = min(n_queries * n_rows, MOST_TASKS)

    def placed(table: DataFrame, own: int, others: int, cell: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        spread = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
        spread = spread.select(*table.columns, F.size("vector").alias("width"), cell(block, F.col("other")).alias("cell"))
        return spread.repartitionById(tasks, F.col("cell") % tasks).groupBy("cell", "width")

    left = placed(queries, n_queries, n_rows, lambda own, other: own * n_rows + other)
    right = placed(rows, n_rows, n_queries, lambda own, other: other * n_rows + own)

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        return answer(some.sort_by("vec_id"), others.sort_by("vec_id"))

    return left.cogroup(right).applyInArrow(run, schema)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a block, one in each row."""
    flat = pa.concat_arrays(vectors.chunks).flatten() if vectors.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy().reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))

