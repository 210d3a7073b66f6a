"""Secrets in odd texts. All keys and credentials are made up for the tests."""

import random
import re
import time
from base64 import b64encode

import pytest

from routepulse.llm.secrets import find_secrets


def der(tag, *contents):
    content = b"".join(contents)
    size = len(content)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + content


NUMBER, NAME = der(2, b"7" * 20), der(6, b"\x2a\x03")
KEYS = {
    "rsa": der(0x30, der(2, b"\0"), *[NUMBER] * 8),
    "dsa": der(0x30, der(2, b"\0"), *[NUMBER] * 5),
    "ec": der(0x30, der(2, b"\1"), der(4, b"k" * 32)),
    "wrapped": der(0x30, der(2, b"\0"), der(0x30, NAME), der(4, b"k" * 40)),
    "encrypted": der(0x30, der(0x30, NAME, der(0x30, NUMBER)), der(4, b"k" * 40)),
}


def block(text):
    return f"-----BEGIN PRIVATE KEY-----\n{text}\n-----END PRIVATE KEY-----"


@pytest.mark.parametrize("kind", KEYS)
def test_private_keys_in_a_block_or_alone(kind):
    text = b64encode(KEYS[kind]).decode()
    assert [k for _, k, _ in find_secrets(block(text))] == ["private_key"]
    assert [k for _, k, _ in find_secrets(f"see {text} here")] == ["private_key"]


@pytest.mark.parametrize("text", ["AB=CDEFG", "A", "=", "====", " ", "A=B=C", b64encode(KEYS["rsa"][:-1]).decode(), "eyJ."])
def test_malformed_blocks_hold_no_key(text):
    assert find_secrets(block(text)) == []


def test_thousands_of_keys_in_one_text():
    key = b64encode(KEYS["ec"]).decode()
    text, start = f"{block(key)} {key} " * 4000, time.perf_counter()
    assert len(find_secrets(text)) == 8000 and time.perf_counter() - start < 5


def test_secrets_known_by_their_form_equal_plain_patterns():
    def plain(text):
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
            "(?ai:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return [(a, kind, b) for a, _, kind, b in sorted(found)]

    pick = random.Random(1)
    parts = ["password", "Secret", "api_key", "apikey", "TOKEN", "AKIA", "ABCDEFGH12", "0123456789abcdef", "deadbeef", " ", ":", "=", "'", '"', "é", "\n", "x.y-z", "ſecret"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert [s for s in find_secrets(text) if s[1] in ("assign", "access", "hex")] == plain(text)
