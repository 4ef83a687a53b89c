"""Text quality learned from trusted good texts and unlabelled ones.

Nobody has to mark bad texts: with an estimated share of good texts among all, the
error on bad ones follows from the unlabelled texts less what good ones add to
them. That difference can't be negative; where training drives it below zero, it
is pushed back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import held_out, read_table
from cartlens.llm.sampling import labelled_sample

GOOD_SCORE = 0.7
_SYMBOLS = b".,;:!?'\"-()|&%$#*@=<>/\\_[]{}+~^`"


def features(text: str | None) -> np.ndarray:
    """What a text is made of: shares of kinds of characters, word lengths and repetition."""
    data = (text or "").encode("utf-8", "replace")
    seen, n = np.bincount(np.frombuffer(data, np.uint8), minlength=256), max(1, len(data))
    words = data.split()
    k = max(1, len(words))
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return np.array(
        [
            *np.sqrt(seen[list(_SYMBOLS)] / n),
            seen[65:91].sum() / n, seen[97:123].sum() / n, seen[48:58].sum() / n, seen[128:].sum() / n, seen[10] / n, seen[32] / n,
            np.log1p(k) / 10, distinct / k, np.log(distinct + 1) / np.log(k + 1), repeats / k, np.sqrt(repeats / k), n / k / 10,
        ]
    )


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Above 0 for texts that are more likely good than bad."""
        w, b, v, c = self.weights
        return np.tanh(np.clip((x - self.mean) / self.spread, -8, 8) @ w + b) @ v + c[0]


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 800, seed: int = 11) -> QualityModel:
    """Minimise the non-negative risk of features of ``good`` and ``unlabelled`` texts; ``prior`` is the share of good ones."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled]) if len(good) + len(unlabelled) else np.zeros((1, len(features(""))))
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, [
        rng.normal(0, 0.3, (both.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1),
    ])
    if not len(good) or not len(unlabelled):
        return model
    scaled = [np.clip((x - model.mean) / model.spread, -8, 8) for x in (good, unlabelled)]
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for t in range(1, steps + 1):
        p, u = (x[rng.integers(0, len(x), 512)] for x in scaled)
        w, b, v, c = model.weights
        x = np.concatenate([p, u])
        h = np.tanh(x @ w + b)
        z = np.clip(h @ v + c[0], -30, 30)
        s = 1 / (1 + np.exp(-z))
        loss_bad = np.log1p(np.exp(z))
        bad_risk = loss_bad[512:].mean() - prior * loss_bad[:512].mean()
        # Slopes of the risk of calling good texts bad, and of calling bad texts good.
        on_good = np.concatenate([prior * (s[:512] - 1), np.zeros(512)]) / 512
        on_bad = np.concatenate([-prior * s[:512], s[512:]]) / 512
        slope = on_good + on_bad if bad_risk >= 0 else -on_bad
        inner = slope[:, None] * v * (1 - h**2)
        grads = [x.T @ inner + 1e-4 * w, inner.sum(0), h.T @ slope + 1e-4 * v, np.array([slope.sum()])]
        for value, g, m1, m2 in zip(model.weights, grads, first, second, strict=True):
            m1 += 0.1 * (g - m1)
            m2 += 0.001 * (g * g - m2)
            value -= 0.01 * (1 - t / (steps + 1)) * (m1 / (1 - 0.9**t)) / (np.sqrt(m2 / (1 - 0.999**t)) + 1e-8)
    # Few texts leave the boundary too low. It rises as long as the expected share of all
    # texts and nearly every trusted one stay above it.
    highest = min(np.quantile(model.logits(unlabelled), 1 - prior), np.quantile(model.logits(good), 0.002))
    model.weights[3][0] -= max(0.0, highest) / 2
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a whole text, at least ``GOOD_SCORE`` if it is more likely good; null is taken as empty."""
    shift = np.log(GOOD_SCORE / (1 - GOOD_SCORE))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([features(t) for t in batch]).reshape(len(batch), -1)
            z = model.logits(x) + shift if len(batch) else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel:
    """Train on about ``sample`` trusted good texts and as many of all texts.

    Labels of the held-out quarter are never read. The prior is the share of good
    texts among the other labels, 0.5 if there are none.
    """
    known = labels.where(~held_out(F.col("doc_id"), 4, 2) & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    texts = docs.select("doc_id", "text")
    good = labelled_sample(texts, known.where("quality = 1").select("doc_id", F.lit(1).alias("label")), sample)
    other = labelled_sample(texts, docs.select("doc_id", F.lit(0).alias("label")), sample)
    blank = np.zeros((0, len(features(""))))
    return train(*[np.array([features(t) for t in x["text"]]) if len(x) else blank for x in (good, other)], prior=0.5 if prior is None else prior)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label could have been learned from."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(F.col("text"), fit_quality(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
