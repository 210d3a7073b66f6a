"""Logged conversations as chat texts, one for each conversation that no longer one continues.

Chat logs keep a snapshot of the whole conversation after every answer. A rolling hash over the
turns names each prefix of a conversation; one whose own hash is a prefix of a longer one is
dropped, and of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: list[dict]) -> list[bytes]:
    """A hash of the first turn, of the first two turns, and so on."""
    rolling, found = b"", []
    for turn in turns:
        role, text = turn["role"].encode(), turn["text"].encode()
        rolling = blake2b(rolling + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
        found.append(rolling)
    return found


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of the conversations that are no prefix of another, from one row per turn.

    ``turns`` has conv_id, turn, role and text; the result's turns are an array in order of
    ``turn``. Rows repeated in full count once; different rows of one turn stand in order of
    role and text. A missing role or text counts as an empty one, a missing turn number comes
    first, and turns without a conversation id belong to no conversation and are left out.
    """
    row = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    logged = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(row)).alias("turns"))

    @F.arrow_udf("array<binary>")
    def hashes(conversations: pa.Array) -> pa.Array:
        return pa.array([prefix_hashes(c.as_py()) for c in conversations], pa.list_(pa.binary()))

    logged = stored(logged.withColumn("hashes", hashes("turns")), "conversations")
    whole = logged.groupBy(F.element_at("hashes", -1).alias("hash")).agg(F.min("conv_id").alias("conv_id"))
    shorter = F.slice("hashes", 1, F.size("hashes") - 1)
    prefixes = logged.select(F.explode(shorter).alias("hash")).distinct()
    kept = stored(whole.join(prefixes, "hash", "left_anti").select("conv_id"), "maximal-conversations")
    return logged.join(kept, "conv_id", "left_semi").select("conv_id", "turns")


def chat_texts(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): every maximal conversation as one chat text.

    Each turn is its role and text between markers. Markers that stand in a role or text are
    broken up by a space, so that no turn can pose as another.
    """

    def plain(text):
        return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))

    def rendered(turn):
        return F.concat(F.lit(TURN_START), plain(turn.role), F.lit("\n"), plain(turn.text), F.lit(TURN_END + "\n"))

    text = F.array_join(F.transform("turns", rendered), "")
    return maximal_conversations(turns).select("conv_id", F.size("turns").cast("long").alias("n_turns"), text.alias("text"))
