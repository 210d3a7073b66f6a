"""Language of texts by hierarchical discrimination.

The language family is decided first; linear support vector machines, one for each pair, then
tell the related languages of that family apart. Inputs are frequencies of character n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.char_grams import gram_buckets
from routepulse.llm.common import stored

GRAM_SIZES, BITS = (1, 2, 3), 11
# Labelled documents of each language used for fitting.
ROWS_PER_LANGUAGE = 1_000
TEXTS_AT_A_TIME = 500
UNKNOWN = "und"
# Families by ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}


def family_of(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def _frequencies(texts: Iterable[str | None]) -> np.ndarray:
    """One row for each text: square roots of its n-grams' shares, which have length 1."""
    counts = [np.bincount(gram_buckets(t or "", GRAM_SIZES, BITS), minlength=1 << BITS) for t in texts]
    rows = np.array(counts, np.float64).reshape(-1, 1 << BITS)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class Duel:
    """A linear support vector machine that tells two classes apart."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


def _winner(rows: np.ndarray, classes: list[str], duels: list[Duel]) -> tuple[np.ndarray, np.ndarray]:
    """The class with the most votes for each row, and its share of the votes it could get."""
    votes = np.full((len(rows), len(classes)), 1.0 if len(classes) == 1 else 0.0)
    for duel in duels:
        vote = 1 / (1 + np.exp(-2 * np.clip(rows @ duel.weights + duel.intercept, -300, 300)))
        votes[:, classes.index(duel.first)] += vote / (len(classes) - 1)
        votes[:, classes.index(duel.second)] += (1 - vote) / (len(classes) - 1)
    return votes.argmax(axis=1), votes.max(axis=1, initial=0)


@dataclass(frozen=True)
class LanguageModel:
    languages: dict[str, list[str]]  # of each family
    families: list[Duel]
    within: dict[str, list[Duel]]

    def _predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        rows, names = _frequencies(texts), list(self.languages)
        family, score = _winner(rows, names, self.families)
        lang = np.full(len(rows), UNKNOWN, object)
        for i, name in enumerate(names):
            own = np.flatnonzero(family == i)
            best, sure = _winner(rows[own], self.languages[name], self.within[name])
            lang[own], score[own] = np.array(self.languages[name], object)[best], score[own] * sure
        wordless = np.array([not any(map(str.isalpha, t or "")) for t in texts], bool)
        lang[wordless], score[wordless] = UNKNOWN, 0.0
        return lang, score

    def predict(self, text: Column) -> Column:
        """Struct (lang, score) of a text; ``und`` and 0 for one without a letter."""

        @F.arrow_udf("struct<lang string, score double>")
        def predict(texts: pa.Array) -> pa.Array:
            if not self.languages:
                return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts))
            parts = [self._predict(texts.slice(i, TEXTS_AT_A_TIME).to_pylist()) for i in range(0, len(texts), TEXTS_AT_A_TIME)]
            langs = pa.array([lang for part, _ in parts for lang in part], pa.string())
            return pa.StructArray.from_arrays([langs, pa.array([s for _, part in parts for s in part], pa.float64())], ["lang", "score"])

        return predict(text)


def fit_languages(docs: DataFrame, most: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents (doc_id, text, lang).

    About ``most`` documents of each language are used, chosen by a hash of their id; those
    without a text, language or id are left out. Without any, every text is ``und``.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages: dict[str, list[str]] = {}
    for lang in sorted(sizes):
        languages.setdefault(family_of(lang), []).append(lang)
    if not languages:
        return LanguageModel({}, [], {})

    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most / n)])
    inputs = F.arrow_udf(_input_rows, "array<double>")
    rows = stored(known.where(turn < share[F.col("lang")]).select("lang", inputs("text").alias("inputs")), "language-inputs")
    rows = rows.withColumn("features", array_to_vector("inputs"))

    def duel(first: str, second: str, first_langs: list[str], second_langs: list[str]) -> Duel:
        pair = rows.where(F.col("lang").isin(first_langs + second_langs))
        label = F.col("lang").isin(first_langs).cast("double").alias("label")
        fitted = LinearSVC(regParam=1e-3, maxIter=15).fit(pair.select(label, "features"))
        return Duel(first, second, fitted.coefficients.toArray(), fitted.intercept)

    families = [duel(a, b, languages[a], languages[b]) for a, b in combinations(languages, 2)]
    within = {name: [duel(a, b, [a], [b]) for a, b in combinations(langs, 2)] for name, langs in languages.items()}
    return LanguageModel(languages, families, within)


def _input_rows(texts: pa.Array) -> pa.Array:
    rows = _frequencies(texts.to_pylist())
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) << BITS, rows.ravel())
