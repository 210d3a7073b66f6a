"""Hashed character n-grams of texts, the inputs of the text classifiers."""

from __future__ import annotations

import numpy as np


def gram_buckets(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """A bucket below ``2 ** bits`` for each n-gram of the lower-cased text, repeats included.

    The text gets a space at either end, so that n-grams see where its words begin and end.
    """
    padded = f" {text.lower()} ".replace("\n", " ")
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolling, found = np.zeros(len(codes) + 1, np.uint32), []
    for n in range(1, min(max(sizes), len(codes)) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        if n in sizes:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.empty(0, np.uint32)
