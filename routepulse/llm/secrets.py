"""Secrets in documents: patterns propose candidates, their inner structure confirms keys.

Assignments, access keys and hex strings are reported by their form. A private key or a signed
token is reported only if its base64 or hex decodes to what it claims to be: nested lengths
that fit, or a JSON header that names a signature algorithm.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode, urlsafe_b64decode
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import id_and_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
SIGNED = re.compile(r"(?<![\w.-])(eyJ[\w-]+)\.[\w-]+\.[\w-]+", re.ASCII)
ARMOURED = re.compile(r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END ")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}")
# Kinds in the order in which spans that start together are listed.
FORM_KINDS = ("assign", "access", "hex")
KINDS = (*FORM_KINDS, "signed_token", "private_key")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

INTEGER, OCTETS, OBJECT, SEQUENCE = 0x02, 0x04, 0x06, 0x30  # tags of the DER encoding


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of DER values standing in a row; None if a length doesn't fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 0 < wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at : at + wide], "big")
            at += wide
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an RSA, DSA, EC, wrapped, encrypted or OpenSSH private key with lengths that fit."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):  # cipher, key derivation and its options
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        return fields == 3 and at < len(data)
    outer = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags == [SEQUENCE, OCTETS]:  # encrypted: the method's name, its settings, and the key
        method = der_items(inner[0][1])
        return bool(method) and [tag for tag, _ in method] == [OBJECT, SEQUENCE] and der_items(method[1][1]) is not None
    if tags[0] != INTEGER:
        return False
    numbers = set(tags) == {INTEGER} and (len(tags) == 9 or (len(tags) == 6 and inner[0][1] == b"\0"))  # RSA, DSA
    several_primes = tags[:9] == [INTEGER] * 9 and tags[9:] == [SEQUENCE]
    wrapped = tags[1:3] == [SEQUENCE, OCTETS] and der_items(inner[1][1]) is not None
    return numbers or several_primes or wrapped or (inner[0][1] == b"\1" and tags[1:2] == [OCTETS])


def _decoded(text: str) -> bytes:
    """Bytes of a base64 text, white space left out; none if it isn't base64."""
    text = "".join(text.split()).rstrip("=")
    if "=" in text:
        return b""
    text = text[: len(text) - (len(text) % 4 == 1)]
    return b64decode(text + "=" * (-len(text) % 4))


def _is_signed(header: str) -> bool:
    try:
        found = json.loads(urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in a text, in order; positions count characters."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    hexes = [(*m.span(), "hex") for m in HEX.finditer(text)]
    spans += hexes
    spans += [(*m.span(), "signed_token") for m in SIGNED.finditer(text) if _is_signed(m[1])]
    armoured = [m for m in ARMOURED.finditer(text) if is_private_key(_decoded(m[2]))]
    keys = {m.span() for m in armoured}
    keys |= {m.span() for m in BASE64.finditer(text) if is_private_key(_decoded(m[0]))}
    keys |= {(a, b) for a, b, _ in hexes if b - a >= 64 and is_private_key(bytes.fromhex(text[a : b - (b - a) % 2]))}
    # A key block is one secret; blocks don't overlap, so only the last one before a key can hold it.
    starts = [m.start() for m in armoured]
    for a, b in keys:
        before = bisect_left(starts, a)
        if not before or armoured[before - 1].end() <= a:
            spans.append((a, b, "private_key"))
    return [(a, kind, b) for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, secrets) of every document: an array of (start, kind, end), in order of position.

    Positions count characters from 0, the end exclusive. Spans of different kinds may overlap.
    A missing or empty text, like one without secrets, has an empty array.
    """

    @F.arrow_udf("array<struct<start int, kind string, end int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"start": a, "kind": kind, "end": b} for a, kind, b in find_secrets(t.as_py())] for t in texts]
        return pa.array(rows, SPANS)

    return id_and_text(docs, id_col, text_col).select("doc_id", find("text").alias("secrets"))
