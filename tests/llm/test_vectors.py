"""Nearest neighbours and hard negatives against plain numpy, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from routepulse.llm.hard_negatives import hard_negatives
from routepulse.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, score string"
NAN, INF = float("nan"), float("inf")


def rows_of(n, size, seed=1):
    """Random vectors, a third of them near copies of one, and pairs of equal ones."""
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, size)).astype(np.float32)
    x[: n // 3] = x[0] + 0.01 * x[: n // 3]
    x[n // 2] = x[n // 2 + 1]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [(i, int(pick.integers(4)), v.tolist(), 0, "x") for i, v in enumerate(x)]


ODD = [
    (None, 1, [1.0] * 16, 0, ""), (9001, None, [1.0] * 16, 0, ""), (9002, 1, None, 0, ""), (9003, 1, [], 0, ""),
    (9004, 1, [1.0] * 15 + [None], 0, ""), (9005, 1, [NAN] * 16, 0, ""), (9006, 1, [INF] * 16, 0, ""), (9010, 1, [1.0, 2.0], 0, ""),
]


def test_few_rows_are_all_returned(spark):
    table = spark.createDataFrame([(i, 0, [1.0, 0.0], 0, "") for i in range(4)], SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") == 2).select("rank", "vec_id", "score").collect()
    assert [tuple(r) for r in sorted(found)] == [(1, 0, 1.0), (2, 1, 1.0), (3, 3, 1.0)]


@pytest.mark.parametrize("scale", [256, 10**8])
def test_hard_negatives_equal_all_scores(spark, scale):
    rows = rows_of(600, 16)
    table = spark.createDataFrame([*rows, rows[0], *ODD], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 20 == 0, scale=scale)
    labels, expected = [r[1] for r in rows], set()
    codes = [[int(np.floor(scale * np.float64(np.float32(x)))) for x in r[2]] for r in rows]
    for a in range(0, 600, 20):
        own = [sum(p * q for p, q in zip(codes[a], c)) for c in codes]
        ranked = sorted((i for i in range(600) if i != a), key=lambda i: (-own[i], i))
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            inside = [i for i in ranked if labels[i] != labels[a] and 50 * own[p] <= 100 * own[i] <= 95 * own[p]]
            expected |= {(a, p, k, i, own[p], own[i]) for k, i in enumerate(inside[:3], 1)}
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, F.col("vec_id") == 0).isEmpty()
    assert hard_negatives(empty, F.col("vec_id") == 0).isEmpty()
