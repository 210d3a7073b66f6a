"""A minimal acyclic transducer from words to token ids.

Words that share endings share states, and the numbers on a word's arcs add up to its rank,
under which its ids are stored. The whole automaton is one array of integers in a file that
Spark delivers to every machine, where all workers map the same pages into memory.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from routepulse.session import fresh_work_dir


def compile_lexicon(words: list[str], sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compile distinct words with their ids (``sizes`` per word, ``ids`` in a row) to one array."""
    order = sorted(range(len(words)), key=lambda i: words[i].encode())
    states: dict[tuple, int] = {}  # (accepts, arcs) to number; equal endings are the same state
    path: list[tuple[bool, list]] = [(False, [])]  # open states along the word before
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, arcs = path.pop()
            target = states.setdefault((accepts, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], target))

    for i in order:
        word = words[i].encode()
        shared = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path += [(False, []) for _ in word[shared:]]
        path[-1] = (True, path[-1][1])
        last = word
    close(0)
    root = states.setdefault((path[0][0], tuple(path[0][1])), len(states))

    accepted, arcs = [], []  # words below each state; (state and byte, target, words passed over)
    for state, (accepts, out) in enumerate(states):
        passed = int(accepts)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, passed))
            passed += accepted[target]
        accepted.append(passed)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    rows = [ids[ends[i] : ends[i + 1]] for i in order]
    return np.concatenate(
        [
            [len(arcs), len(states), len(words), root],
            *np.array(arcs, np.int64).reshape(-1, 3).T,
            [accepts for accepts, _ in states],
            np.concatenate([[0], np.cumsum([len(r) for r in rows])]),
            *rows,
        ]
    ).astype(np.int64)


class Lexicon:
    """Looks up many words at once in a compiled array."""

    def __init__(self, data: np.ndarray):
        n_arcs, n_states, n_words, self.root = map(int, data[:4])
        cuts = np.cumsum([4, n_arcs, n_arcs, n_arcs, n_states, n_words + 1])
        self.arcs, self.targets, self.passed, self.accepts, self.ends, self.ids = np.split(data, cuts)[1:]

    def find(self, words: pa.Array) -> np.ndarray:
        """Rank of each word, or -1."""
        lengths = np.array([len(w.as_buffer()) if w.is_valid else 0 for w in words], np.int64)
        text = np.frombuffer(b"".join(w.as_buffer() for w in words) + b"\0", np.uint8)
        start = np.cumsum(lengths) - lengths
        state, rank = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        going, at = np.arange(len(words)), 0
        if not len(self.arcs):
            return np.where((lengths == 0) & (self.accepts[self.root] == 1), 0, -1)
        while len(going := going[lengths[going] > at]):
            wanted = state[going] << 8 | text[start[going] + at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            rank[going[~found]] = -1
            going, arc, at = going[found], arc[found], at + 1
            state[going] = self.targets[arc]
            rank[going] += self.passed[arc]
        return np.where((rank >= 0) & (self.accepts[state] == 1), rank, -1)

    def ids_of(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each ranked word, and all their ids in a row."""
        sizes = self.ends[rank + 1] - self.ends[rank]
        skip = self.ends[rank] - (np.cumsum(sizes) - sizes)
        return sizes, self.ids[np.repeat(skip, sizes) + np.arange(sizes.sum())]


def share_lexicon(spark: SparkSession, data: np.ndarray) -> str:
    """Write a compiled lexicon to the shared folder, deliver it to all machines; its name."""
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{fresh_work_dir(spark, 'lexicon')}/{name}")
    np.save(file := io.BytesIO(), data)
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(file.getvalue()))
    out.close()
    context.addFile(path.toString())
    return name


def open_lexicon(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
