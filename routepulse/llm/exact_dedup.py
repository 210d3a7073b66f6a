"""Exact duplicates by progressive refinement: length, then a hash of the start, then a full hash.

Most texts are already alone by their length and first characters, so only the texts of
surviving groups are hashed in full. Texts never move between machines: which groups survive
is sent to the scan as a bit map of fixed size, whose rare false alarms cost one needless hash
and change no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import ascii_lower, id_and_text, stored

# Bits of the map of surviving groups: 2^24 bits are at most 262,144 rows of 64 bits each.
GROUP_BITS = 24


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    head_chars: int = 256,
    hash_every_text: bool = False,
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z; the largest id of a group stays.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256. A missing
    text equals an empty one. ``text_sha256`` is null for a text whose length and start no
    other text shares, unless ``hash_every_text`` asks for all digests. A row without an id
    stays only when no row of its group has one. An empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text"))
    head = F.xxhash64(ascii_lower(F.substring("text", 1, head_chars)))

    crowded = F.col("count") > 1
    lengths = texts.groupBy("n_bytes").count().where(crowded).select("n_bytes")
    lengths = stored(lengths, "crowded-lengths")
    heads = texts.select("n_bytes", head.alias("head")).join(lengths, "n_bytes", "left_semi")
    heads = heads.groupBy("n_bytes", "head").count().where(crowded)

    slot = F.pmod(F.xxhash64("n_bytes", "head"), F.lit(1 << GROUP_BITS))
    bits = heads.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("cell"))
    bits = bits.agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))

    placed = texts.withColumn("head", head).withColumn("slot", slot)
    placed = placed.withColumn("cell", F.floor(F.col("slot") / 64)).join(F.broadcast(bits), "cell", "left")
    shared = F.coalesce(F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1, F.lit(False))
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    digest = digest if hash_every_text else F.when(shared, digest)
    hashed = stored(placed.select("doc_id", shared.alias("shared"), digest.alias("text_sha256")), "text-hashes")

    groups = hashed.where("shared").groupBy("text_sha256")
    groups = groups.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = stored(groups, "copy-groups")  # a table of its own, so that Spark can split a hot group's rows
    alone = hashed.where("not shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    compared = hashed.where("shared").join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return alone.unionByName(compared).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay when of equal texts only the one with the largest id is kept."""
    dropped = stored(exact_duplicates(docs).where("not kept").select("doc_id"), "exact-copies")
    return docs.join(dropped, "doc_id", "left_anti")
