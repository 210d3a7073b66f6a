"""Near duplicates by SuperMinHash signatures, banding, verification and union-find.

A document is its set of five-word shingles. Its SuperMinHash signature (Ertl, 2017) gives each
shingle a random permutation of the signature's places and lets it bid its rank there; ranks
are correlated, which lowers the variance, and bidding stops once no later rank can win.
Documents that agree on a band of the signature are candidates, and every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text, stored
from routepulse.llm.components import connected_components, merged
from routepulse.llm.crowds import differing, link_crowds, split_groups

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
# Bands of the first comparison.
FIRST_BANDS = 4
# Documents are answered in groups of this many, which bounds a batch of shingle sets.
ANSWER_ROWS = 500


def _mixed(x: np.ndarray) -> np.ndarray:
    """Finaliser of the splitmix64 generator: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; a text without a word has none.
    """
    words = text.lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, dtype=object), categorize=False)
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = _mixed(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


def signature(shingles: np.ndarray, places: int = BANDS * BAND_ROWS) -> np.ndarray:
    """SuperMinHash of a non-empty shingle set: per place the smallest (rank, fraction) bid."""
    best = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    rows = np.arange(len(shingles))
    order = None
    for rank in range(places):
        draw = _mixed(shingles + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = rank + ((draw >> np.uint64(32)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            place, first = pick, pick
        else:
            if order is None:  # long texts fill every place with their first bids
                order = np.tile(np.arange(places, dtype=np.uint8), (len(shingles), 1))
                order[rows, first] = 0
            place = order[rows, pick]
            order[rows, pick] = order[:, rank]
        np.minimum.at(best, place, np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF)))
        if best.max() < (rank + 1) << 32:
            break
    return best


def band_keys(values: np.ndarray) -> list[int]:
    """One 64-bit key for each band of a signature; equal rows of equal bands give equal keys."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64).tolist()


def _per_text(texts: DataFrame, answer: Callable[[bytes], dict], schema: str, types: pa.Schema) -> DataFrame:
    """Run ``answer`` on every text of (doc_id, text), in Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ANSWER_ROWS):
                part = batch.slice(start, ANSWER_ROWS)
                ids, texts = part.column("doc_id"), part.column("text").cast(pa.large_binary())
                rows = [answer(t.as_py()) for t in texts]
                columns = [pa.array([r[f.name] for r in rows], f.type) for f in types]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *types.names])

    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, {schema}")


def _sketch(text: bytes) -> dict:
    shingles = shingle_set(text)
    if not len(shingles):
        return {"n_shingles": 0, "set_id": None, "bands": None}
    same = blake2b(shingles.tobytes(), digest_size=16).digest()
    return {"n_shingles": len(shingles), "set_id": same, "bands": band_keys(signature(shingles))}


SKETCH = pa.schema([("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _links(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets reach the similarity."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    left = contents.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = contents.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    similar = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return stored(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"), "confirmed-links")


def overlaps(members: DataFrame) -> DataFrame:
    """Links (a, b) that join the members (id, first) of groups that overlap, each known by its first member.

    A member of many groups links their first members with the smallest of them instead of with
    itself. Members of a large crowd share these links, so there are about as many as members.
    """
    firsts = members.groupBy("id").agg(F.collect_set("first.id").alias("firsts"))
    return firsts.select(F.explode(F.array_append("firsts", F.col("id"))).alias("a"), F.array_min("firsts").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id reachable
    over links, its own included) and kept (whether that is its own id). Texts without a word
    are linked with nothing. A pair at 80 % shares no band with a probability of 0.02 %.

    Equal sets are joined first, so a large group of copies is one candidate. Within a group of
    candidates not all pairs are made: the group is compared with one member, the links found are
    joined to components, and a group that still holds several is settled by the differences
    between its members (see :mod:`routepulse.llm.crowds`), which loses no link.
    """
    texts = id_and_text(docs, id_col, text_col)
    sketches = stored(_per_text(texts, _sketch, "n_shingles long, set_id binary, bands array<long>", SKETCH), "sketches")
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "n_shingles", "bands")
    sets = stored(sets.agg(F.min("doc_id").alias("id")), "shingle-sets")

    def contents(members: DataFrame) -> DataFrame:
        wanted = stored(members.select(F.col("id").alias("doc_id")).distinct(), "compared-documents")
        shingles = pa.schema([("shingles", pa.list_(pa.int64()))])
        found = texts.join(wanted, "doc_id", "left_semi")
        return stored(_per_text(found, lambda t: {"shingles": shingle_set(t).view(np.int64)}, "shingles array<long>", shingles), "compared-sets")

    def disputed(roots: DataFrame, bands: Column) -> DataFrame:
        """Members of the bands that hold more than one component, with each band's first member."""
        n = F.col("n_shingles")
        placed = sets.join(roots, "id").select("id", n.alias("n"), "root", F.explode(bands).alias("band"))
        crowds = placed.groupBy("band").agg(
            F.count("*").alias("crowd"), F.min(F.struct("id", "n", "root")).alias("first"), F.min("root").alias("low"), F.max("root").alias("high")
        )
        crowds = stored(crowds.where("low != high").drop("low", "high"), "disputed-bands")
        return stored(placed.join(crowds, "band"), "band-members")

    def pairs_with_first(members: DataFrame) -> DataFrame:
        """Each member with its band's first one, if they are in different components and their sizes allow a link."""
        possible = 100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n")
        pairs = members.where((F.col("root") != F.col("first.root")) & possible)
        return pairs.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b"))

    roots = sets.select("id", F.col("id").alias("root"))
    # A few bands join most of a large group, so that its other bands hold one component.
    for bands in (F.slice("bands", 1, FIRST_BANDS), F.col("bands")):
        members = disputed(roots, bands)
        shingles = contents(members)
        roots = merged(roots, _links(pairs_with_first(members), shingles, percent))

    # Bands of one crowd overlap, so their members form one group; a band of two is settled by its one pair.
    several = split_groups(members.where("crowd > 2").select(F.col("band").alias("group"), "id", "n", "first"), roots)
    together = connected_components(overlaps(several))
    together = together.select(F.col("node").alias("id"), F.col("root").alias("group"))
    crowds = several.select("id", "n", "root").distinct().join(together, "id")
    reference = shingles.select(F.col("doc_id").alias("group"), F.col("shingles").alias("reference"))
    crowds = crowds.join(shingles.withColumnRenamed("doc_id", "id"), "id").join(reference, "group")
    crowds = crowds.select("group", "id", "root", "n", differing("shingles", "reference").alias("items"))
    roots = link_crowds(stored(crowds, "crowds"), roots, percent)

    component = F.coalesce("root", "id").alias("component_id")
    found = stored(sets.join(roots, "id", "left").select("set_id", component), "set-components")
    linked = sketches.where("set_id is not null").join(found, "set_id", "left").select("doc_id", "n_shingles", "component_id")
    empty = sketches.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay when one document of each group of near duplicates is kept."""
    dropped = stored(near_duplicates(docs, percent=percent).where("not kept").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti")
