"""Hard negatives by vertical scans of decomposed vectors (branch and bound on dimensions).

Each block of rows is stored by dimension. An anchor reads its dimensions from the one with its
largest magnitude on; what the unread ones can still add lies between bounds taken from their
smallest and largest values in the block. Rows whose bounds rule them out leave the bitmap of
candidates, and the few that remain are measured to the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.common import stored
from routepulse.llm.vectors import against_all_rows, matrix, usable_vectors

# Dimensions read between two rounds of pruning.
READ_AT_A_TIME = 8

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Dimensions:
    """Integer vectors of a block, stored by dimension, with the range of each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Candidate rows that ``keep`` never rules out, and their inner products with ``anchor``.

        ``keep(least, most)`` gets the bounds of the rows' scores and tells which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        unread_least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
        unread_most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
        rows, scores = candidates, np.zeros(len(candidates), self.columns.dtype)
        for start in range(0, len(order), READ_AT_A_TIME):
            read = order[start : start + READ_AT_A_TIME]
            for d in read:
                scores = scores + anchor[d] * self.columns[d, rows]
            at = start + len(read)
            stay = keep(scores + unread_least[at], scores + unread_most[at])
            rows, scores = rows[stay], scores[stay]
        return rows, scores


def _best(k: int) -> Keep:
    """Keep the rows that can still be among the ``k`` largest, ties included."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= k:
            return np.ones(len(least), bool)
        return most >= np.partition(least, len(least) - k)[len(least) - k]

    return keep


def _in_windows(low: np.ndarray, high: np.ndarray, k: int) -> Keep:
    """Keep the rows that can still be among the ``k`` largest of some window [low, high]."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for bottom, top in zip(low, high):
            sure = least[(least >= bottom) & (most <= top)]
            floor = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else bottom
            stay |= (most >= max(floor, bottom)) & (least <= top)
        return stay

    return keep


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, ties to the smaller row."""
    return np.lexsort((rows, -scores))[:k]


def _integers(vectors: pa.ChunkedArray, exact: bool) -> np.ndarray:
    return matrix(vectors).astype(np.float64 if exact else np.int64)


def hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as a row of its own label.

    ``is_anchor`` is a condition on ``vec_id``. Components become floor(scale * x), so that scores
    (inner products) are exact integers. An anchor's positives are its ``positives`` closest
    other rows of the same label; for each, its ``negatives`` closest rows of other labels are returned whose
    score lies within ``window``, in percent of the positive's score. Ties go to the smaller id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score;
    a positive without such a row has none. Rows without a label or with a vector that is
    missing or not finite take no part.
    """
    rows = usable_vectors(table, id_col, vector_col, label_col).where("label is not null")
    rows = stored(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(scale * x).cast("double"))), "codes")
    anchors, id_type = rows.where(is_anchor), dict(rows.dtypes)["vec_id"]
    largest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    exact = (largest or 0) < 2**45  # no score or bound over 65,536 dimensions then leaves the exact doubles

    def closest(some: pa.Table, block: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if some.num_rows and block.num_rows:
            stored_by_dimension, labels, ids = Dimensions(_integers(block["vector"], exact)), np.array(block["label"]), np.array(block["vec_id"])
            for anchor, label, code in zip(some["vec_id"].to_pylist(), some["label"].to_pylist(), _integers(some["vector"], exact)):
                same = np.flatnonzero((labels == label) & (ids != anchor))
                found, scores = stored_by_dimension.scan(code, same, _best(positives))
                first = _first(found, scores, positives)
                out["anchor_id"] += [anchor] * len(first)
                out["positive_id"] += ids[found[first]].tolist()
                out["positive_score"] += scores[first].astype(np.int64).tolist()
        of_id = block.schema.field("vec_id").type
        return pa.table(out, pa.schema([("anchor_id", of_id), ("positive_id", of_id), ("positive_score", pa.int64())]))

    near = against_all_rows(anchors, rows, closest, f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(anchors.join(near, "vec_id"), "anchors")

    def within(some: pa.Table, block: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if some.num_rows and block.num_rows:
            stored_by_dimension, labels, ids = Dimensions(_integers(block["vector"], exact)), np.array(block["label"]), np.array(block["vec_id"])
            columns = (some["vec_id"].to_pylist(), some["label"].to_pylist(), _integers(some["vector"], exact), some["positives"].to_pylist())
            for anchor, label, code, own in zip(*columns):
                goals = [p["positive_score"] for p in own]
                low = np.array([-(-window[0] * s // 100) for s in goals])  # rounded up, and down for the top
                high = np.array([window[1] * s // 100 for s in goals])
                found, scores = stored_by_dimension.scan(code, np.flatnonzero(labels != label), _in_windows(low, high, negatives))
                for positive, bottom, top in zip(own, low, high):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    first = inside[_first(found[inside], scores[inside], negatives)]
                    out["anchor_id"] += [anchor] * len(first)
                    out["positive_id"] += [positive["positive_id"]] * len(first)
                    out["positive_score"] += [positive["positive_score"]] * len(first)
                    out["negative_id"] += ids[found[first]].tolist()
                    out["negative_score"] += scores[first].astype(np.int64).tolist()
        of_id = block.schema.field("vec_id").type
        types = [of_id, of_id, pa.int64(), of_id, pa.int64()]
        return pa.table(out, pa.schema(list(zip(out, types))))

    schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score long, negative_id {id_type}, negative_score long"
    found = against_all_rows(with_positives, rows, within, schema)
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _ranked(found: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group over all blocks, with their rank."""
    best_first = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
