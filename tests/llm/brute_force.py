"""Plain-Python statements of the operators' results, for small tables built by the tests."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def word_list(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
