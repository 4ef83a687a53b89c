"""Language identification in two steps: the language family, then the language within it.

Both steps hold one linear support vector machine for each pair of classes over hashed
letter triples. A closely related pair so gets a machine of its own, which no
other language disturbs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import held_out, read_table
from cartlens.llm.sampling import labelled_sample

BUCKETS = 1 << 11
UNKNOWN = "und"

# Families by ISO 639-1 code; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl da sv no nb nn is af fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "turkic": "tr az kk ky uz tk tt",
    "indic": "hi ur bn pa gu mr ne si",
    "semitic": "ar he mt am",
    "uralic": "fi et hu",
}
# Letters lower-cased, other ASCII characters as one blank.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def has_letter(text: str) -> bool:
    """Whether any character is a letter. Fractions, circled digits and the like are none."""
    return any(map(str.isalpha, text))


def family_of(lang: str) -> str:
    """The family of a language code such as ``en`` or ``en-GB``."""
    code = re.split("[-_]", lang.lower())[0]
    return next((f for f, codes in FAMILIES.items() if code in codes.split()), f"only {lang}")


def features(text: str) -> np.ndarray:
    """Root frequencies of hashed byte pairs and triples in the letters of a text, scaled to length 1."""
    b = np.frombuffer(b" " + b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split()) + b"  ", np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(40503) + b[1:]
    triples = pairs[:-1] * np.uint32(2654435) + b[2:] * np.uint32(97)
    mixed = [(x * np.uint32(2654435761)) >> np.uint32(21) for x in (pairs, triples)]
    seen = np.sqrt(sum(np.bincount(x, minlength=BUCKETS) for x in mixed))
    return (seen / max(1e-9, np.linalg.norm(seen))).astype(np.float32)


@dataclass
class Machines:
    """One-versus-one machines over some classes; with a single class there are none."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the most votes, ties to the larger summed margin, and its confidence."""
        k = len(self.classes)
        if k == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        margin = x @ self.weights.T + self.bias
        votes, sums, least = np.zeros((len(x), k)), np.zeros((len(x), k)), np.full((len(x), k), np.inf)
        for m, (i, j) in enumerate(combinations(range(k), 2)):
            for c, side in ((i, margin[:, m]), (j, -margin[:, m])):
                votes[:, c] += side > 0
                sums[:, c] += np.tanh(side)
                least[:, c] = np.minimum(least[:, c], side)
        best = (votes + sums / (2 * k)).argmax(1)
        return best, 1 / (1 + np.exp(-np.clip(3 * least[np.arange(len(x)), best], -30, 30)))


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 80) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss for signs ``y``, by accelerated gradient steps; classes weigh the same."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], 1)
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        grad = -2 * ((weight * y * short) @ x) + np.float32(penalty) * ahead
        after = ahead - np.float32(0.25) * grad
        ahead, w = after + np.float32(t / (t + 3)) * (after - w), after
    return w[:-1], w[-1]


def _machines(x: np.ndarray, names: np.ndarray) -> Machines:
    classes = sorted(set(names))
    found = []
    for a, b in combinations(classes, 2):
        own = (names == a) | (names == b)
        found.append(_machine(x[own], np.where(names[own] == a, 1.0, -1.0)))
    return Machines(classes, np.array([w for w, _ in found]).reshape(len(found), x.shape[1]), np.array([b for _, b in found]))


@dataclass
class LanguageModel:
    """Machines between families, and within each family."""

    families: Machines | None
    within: dict[str, Machines]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 without any letter or any learned language."""
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = np.array([i for i, t in enumerate(texts) if t and self.families and has_letter(t)], int)
        if not len(known):
            return langs, scores
        x = np.array([features(texts[i]) for i in known])
        family, sure = self.families.decide(x)
        for f, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == f)
            if len(own):
                lang, surer = self.within[name].decide(x[own])
                scores[known[own]] = sure[own] * surer
                for i, c in zip(known[own], lang, strict=True):
                    langs[i] = self.within[name].classes[c]
        return langs, scores


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Fit the machines of both steps."""
    if not len(texts):
        return LanguageModel(None, {})
    x, langs = np.array([features(t) for t in texts]), np.array(langs, object)
    family = np.array([family_of(s) for s in langs], object)
    return LanguageModel(_machines(x, family), {f: _machines(x[family == f], langs[family == f]) for f in sorted(set(family))})


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.predict(list(batch[i : i + 1024])) for i in range(0, len(batch), 1024)]
            yield pd.DataFrame({"lang_pred": [s for langs, _ in parts for s in langs], "score": [s for _, scores in parts for s in scores]})

    return predict(text)


def fit_language(docs: DataFrame, per_language: int = 800) -> LanguageModel:
    """Train on about ``per_language`` documents of each language outside the held-out fifth."""
    labels = docs.where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs.select("doc_id", "text"), labels, per_language)
    return train(list(sample["text"]), list(sample["label"]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its own label could have been learned from."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), language(F.col("text"), fit_language(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
