"""A manifest of hash trees over a table, built by time-forward processing.

The documents of each partition (such as a language) are the leaves of a tree, and the trees'
roots are the leaves of one more tree. Nodes are labelled by level and place. A queue ordered by
label delivers the digests of children to their parents; a second sweep in reverse order then
delivers to each leaf the digests that, with its own, give the root.

The queue is external: a stored table sorted by label, of which each task takes the messages of
one subtree of bounded size, so a table of any size takes a few sweeps.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routepulse.llm.common import stored

# Levels that a sweep climbs: a task holds a subtree of up to 2 ** SWEEP_LEVELS leaves.
SWEEP_LEVELS = 12
# Where a document's own digest stands in a step of its proof.
OWN = "*"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def _parents(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """(level, place) -> digests of its children, for all nodes above the given leaves."""
    queue = [(1, i // 2, i, digest) for i, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    heapify(queue)
    while queue:
        level, place = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (level, place):
            received.append(heappop(queue)[3])
        children[level, place] = received
        if level < levels:
            heappush(queue, (level + 1, place // 2, place, _joined(received)))
    return children


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _height(n: int) -> int:
    """Levels above ``n`` leaves."""
    return (n - 1).bit_length()


def _proofs(digests: list[str], levels: int, above: list[str]) -> list[list[str]]:
    """For each leaf, the steps from it to the top, followed by the steps ``above`` the subtree."""
    children = _parents(digests, levels)
    queue, found = [(-levels, 0, above)], [above] * len(digests)
    while queue:  # from the top down
        level, place, steps = heappop(queue)
        if level == 0:
            found[-place] = steps
            continue
        own = children[-level, -place]
        for i in range(len(own)):
            step = "".join([*own[:i], OWN, *own[i + 1 :]])
            heappush(queue, (level + 1, 2 * place - i, [step, *steps]))
    return found


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds n (leaves of the row's tree) and place (from 0, by ``order``) to rows with a ``tree``.

    Rows are sorted over all machines and numbered within each sorted part; no tree, however
    large, is sorted by one task.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = stored(ordered.select("*", F.spark_partition_id().alias("part"), at.alias("at")), "ordered-leaves")
    runs = numbered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("run"))
    earlier = F.sum("run").over(Window.partitionBy("tree").orderBy("part")) - F.col("run")  # one row for each part
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("run").over(Window.partitionBy("tree")).alias("n"))
    placed = numbered.join(stored(runs, "tree-parts"), ["tree", "part"])
    return stored(placed.select(*leaves.columns, "n", (F.col("at") + F.col("shift")).alias("place")), "placed-leaves")


def _subtree(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("subtree", F.shiftright("place", levels))


def _climb(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Tables of nodes (tree, n, place, digest), from the leaves to one root for each tree."""

    def sweep(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        tree, n, subtree = (nodes[c][0].as_py() for c in ("tree", "n", "subtree"))
        digests, levels = nodes["digest"].to_pylist(), min(_height(n), most)
        top = _joined(_parents(digests, levels)[levels, 0]) if levels else digests[0]
        return pa.table({"tree": [tree], "n": [-(-n >> most)], "place": [subtree], "digest": [top]})

    layers = [leaves]
    while not layers[-1].where("n > 1").isEmpty():
        nodes = _subtree(layers[-1].select("tree", "n", "place", "digest"), most).groupBy("tree", "subtree")
        layers.append(stored(nodes.applyInArrow(sweep, "tree string, n long, place long, digest string"), "tree-nodes"))
    return layers


def _descend(layers: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The leaves with the columns of their tree's row in ``above`` (tree, subroot, root, proof), ``proof`` led by their own steps."""

    def sweep(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        subroot, root, steps = (parent[c][0].as_py() for c in ("subroot", "root", "proof"))
        proofs = _proofs(nodes["digest"].to_pylist(), min(_height(nodes["n"][0].as_py()), most), steps)
        found = nodes.drop_columns(["n", "subtree"])
        for name, values in (("subroot", [subroot] * len(nodes)), ("root", [root] * len(nodes))):
            found = found.append_column(name, pa.array(values, pa.string()))
        return found.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    found = above.withColumn("place", F.lit(0).cast("long"))
    for layer in reversed(layers[:-1] or layers):
        parents = found.select("tree", F.col("place").alias("subtree"), "subroot", "root", "proof").groupBy("tree", "subtree")
        kept = [f"{name} {kind}" for name, kind in layer.dtypes if name != "n"]
        schema = ", ".join([*kept, "subroot string", "root string", "proof array<string>"])
        found = _subtree(layer, most).groupBy("tree", "subtree").cogroup(parents).applyInArrow(sweep, schema)
    return found


def merkle_manifest(
    docs: DataFrame, columns: list[str], id_col: str = "doc_id", partition_col: str = "lang", sweep_levels: int = SWEEP_LEVELS
) -> DataFrame:
    """Digest and proof of every row, from which anyone can check that it belongs to the table.

    A leaf is the digest of the row's ``columns``. Within a partition leaves stand by id; every
    two consecutive nodes (the last alone if their number is odd) are hashed to one until one is
    left, the subroot. The subroots, by partition (a missing one first), give the root likewise.

    Returns doc_id, leaf, subroot, root and proof: for each level upwards the digests hashed there,
    with ``*`` in place of the row's own. Every row gets a proof; rows with equal ids stand by
    their digests. An empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("doc_id"), row_digest(*[F.col(c) for c in columns]).alias("digest"))
    trees = _climb(_placed(stored(leaves, "leaves"), "doc_id", "digest"), sweep_levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("partition"), "digest")
    top = _climb(_placed(subroots, "partition"), sweep_levels)
    start = top[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("proof"))
    above = _descend(top, start, sweep_levels).select(F.col("partition").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _descend(trees, above, sweep_levels).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the steps of its proof give."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))


def siblings(proof: Column) -> Column:
    """The other digests of a proof in one text, level by level."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))
