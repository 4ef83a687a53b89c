"""Toxic documents, found by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the rows that the word and its beginnings hash to,
so inflected forms share what was learned. Filters of several widths slide over
the words, each keeps its largest response in the whole text, and a logistic unit
weighs these. Training runs in numpy on a bounded sample; thresholds follow from the
scores of all labelled texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import held_out, packed, read_table, sized, unpacked
from cartlens.llm.sampling import labelled_sample

ROWS = 1 << 16
PREFIX_BYTES = range(3, 11)
# A word piece in this share of as many texts as are toxic counts half of what its odds say.
HALF_TRUST = 0.02
DIMS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
CACHED_WORDS = 300_000
# Scores are counted in steps of this part of a logit.
LOGIT_BINS = 64
# A language with fewer texts of either kind has no threshold of its own.
LEAST_TEXTS = 10

# Letters and bytes above ASCII make words; capitals are lowered.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _rows(word: bytes) -> tuple[int, ...]:
    """The embedding rows of a word; row 0 stays empty."""
    pieces = [b"=" + word] + [word[:n] if len(word) >= n else b"" for n in PREFIX_BYTES]
    return tuple(1 + zlib.crc32(p) % (ROWS - 1) if p else 0 for p in pieces)


class WordRows(dict):
    """Numbers words in the order they appear, and keeps their embedding rows."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[tuple[int, ...]] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.rows.append(_rows(word))
        return place

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").translate(_LETTERS).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class ToxicityModel:
    """Weights of the network, and a threshold for each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text, and where it begins.

        ``words`` are embeddings of all texts' words in a row, ``sizes`` how many each text has. Texts are
        followed by empty words, so that short ones have a place for every filter.
        """
        pad = max(WIDTHS)
        ends = np.cumsum(sizes + pad)
        begins = ends - sizes - pad
        padded = np.zeros((int(ends[-1]) + pad, words.shape[1]), np.float32)
        padded[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(words))] = words
        best, where = [], []
        for weights in self.filters:
            n = len(padded) - len(weights) + 1
            reply = sum(padded[j : j + n] @ w for j, w in enumerate(weights))[: int(ends[-1])]
            top = np.maximum.reduceat(reply, begins, axis=0)
            best.append(top)
            where.append(reply)
        return np.concatenate(best, 1), (padded, where, begins, ends)

    def logits(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        top, _ = self.pooled(words, sizes)
        return np.maximum(top + self.bias, 0) @ self.out[:-1] + self.out[-1] + self.shift


def _embed(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(table[rows[:, i]] for i in range(rows.shape[1]))


def _odds(docs: list[np.ndarray], rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log odds of each embedding row to appear in toxic texts, less for rare rows; 0 for those in under three texts."""
    seen = np.zeros((2, ROWS))
    for words, y in zip(docs, toxic, strict=True):
        seen[int(y), np.unique(rows[np.unique(words)])] += 1
    odds = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((1 - toxic).sum() + 1))
    odds[seen.sum(0) < 3] = 0
    odds[0] = 0
    return odds * seen.sum(0) / (seen.sum(0) + HALF_TRUST * toxic.sum())


def train(texts: list[str], toxic: np.ndarray, epochs: int = 6, seed: int = 7) -> ToxicityModel:
    """Fit the network on labelled texts.

    Embeddings start from how often words appear in toxic texts. Words in fewer than
    three texts are not learned, so that no text is known by its rare words.
    Without texts of both kinds the model gives every document one score.
    """
    rng = np.random.default_rng(seed)
    known = WordRows()
    docs = [known.of(t) for t in texts]
    rows = np.array(known.rows or [_rows(b"")], np.int64)
    toxic = np.asarray(toxic, np.float64)
    table = np.zeros((ROWS, DIMS), np.float32)
    filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = np.append(np.full(len(WIDTHS) * FILTERS, 0.2), -1.0).astype(np.float32)
    model = ToxicityModel(table, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), out)
    if len(set(toxic)) < 2:
        model.out[:] = 0
        model.shift = 5.0 if len(toxic) and toxic.min() == 1 else -5.0
        return model

    odds = _odds(docs, rows, toxic)
    live = odds != 0
    table[:, 0] = odds / 4
    table[live, 1:] = rng.normal(0, 0.05, (int(live.sum()), DIMS - 1))
    for f in filters:
        f[:, 0] += 0.5 / len(f)
    model.bias -= 0.5
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    pace = [np.full(p.shape, 1e-3, np.float32) for p in (table, *filters, model.bias, model.out)]

    def step(value: np.ndarray, grad: np.ndarray, seen: np.ndarray, at=slice(None), rate: float = 0.03) -> None:
        seen[at] += grad**2
        value[at] -= rate * grad / np.sqrt(seen[at])

    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 64)):
            sizes = np.array([len(docs[i]) for i in batch])
            own = rows[np.concatenate([docs[i] for i in batch])]
            top, (padded, replies, begins, ends) = model.pooled(_embed(table, own), sizes)
            hidden = np.maximum(top + model.bias, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.out[:-1] + model.out[-1], -30, 30)))
            error = ((p - toxic[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * model.out[:-1] * (hidden > 0)
            # Only the word positions that gave the largest response learn.
            place = np.full(len(padded), -1)
            place[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(own))] = np.arange(len(own))
            grads, change = [np.zeros_like(f) for f in filters], {}
            for k, reply in enumerate(replies):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                at = np.stack([begins[d] + reply[begins[d] : ends[d]].argmax(0) for d in range(len(batch))])
                for j in range(WIDTHS[k]):
                    grads[k][j] = np.einsum("dfe,df->ef", padded[at + j], part)
                    word = place[at + j]
                    d, f = np.nonzero((word >= 0) & (part != 0))
                    for r in range(own.shape[1]):
                        change.setdefault("row", []).append(own[word[d, f], r])
                        change.setdefault("grad", []).append(part[d, f, None] * filters[k][j].T[f])
            if change:
                row, inverse = np.unique(np.concatenate(change["row"]), return_inverse=True)
                grad = np.zeros((len(row), DIMS), np.float32)
                np.add.at(grad, inverse, np.concatenate(change["grad"]))
                grad[~live[row]] = 0
                step(table, grad, pace[0], row)
            for f, g, seen in zip(filters, grads, pace[1:], strict=False):
                step(f, g, seen)
            step(model.bias, back.sum(0), pace[-2])
            step(model.out, np.append(hidden.T @ error, error.sum()), pace[-1])

    return model


def set_thresholds(model: ToxicityModel, counts: pd.DataFrame) -> None:
    """Set the common shift and the threshold of each language from counts of scored texts.

    ``counts`` has ``lang``, ``label``, ``learned``, ``logit`` and ``texts``. The network knows the texts it
    learned from too well, so the others stand for them: these weigh as much as all texts of their language and label.
    """
    counts = counts.assign(lang=counts["lang"].fillna(""))
    kinds = ["lang", "label"]
    total = counts.groupby(kinds)["texts"].transform("sum")
    fresh = counts[~counts["learned"]]
    fresh = fresh.assign(weight=fresh["texts"] * total[fresh.index] / fresh.groupby(kinds)["texts"].transform("sum"))
    model.shift = -_threshold(*(fresh[c].to_numpy(float) for c in ("logit", "label", "weight")))
    for lang, own in fresh.groupby("lang"):
        if lang and min(own.loc[own["label"] == y, "texts"].sum() for y in (0, 1)) >= LEAST_TEXTS:
            cut = _threshold(own["logit"].to_numpy(float) + model.shift, own["label"].to_numpy(float), own["weight"].to_numpy(float))
            model.thresholds[lang] = float(1 / (1 + np.exp(-cut)))


def _threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray | float = 1.0) -> float:
    """The logit that parts both classes with the fewest errors, half-way within the gap; 0 without both.

    A missed toxic text weighs as much as two false alarms. Equal logits stay on one side, so a model that tells
    nothing apart gives all texts the same answer, that of the weightier class.
    """
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    order = np.argsort(logits)
    z, y, n = logits[order], toxic[order], np.broadcast_to(weight, len(order))[order]
    z = np.concatenate([[z[0] - 1], z, [z[-1] + 1]])
    missed, kept = (np.concatenate([[0], np.cumsum(c)]) for c in (y * n, (1 - y) * n))
    errors = np.where(z[1:] > z[:-1], 2 * missed + kept[-1] - kept, np.inf)
    best = np.flatnonzero(errors <= errors.min() + 1e-9 * n.sum())
    cut = int(best[len(best) // 2])
    return float((z[cut] + z[cut + 1]) / 2)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a whole text; null and empty texts get that of no words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, vectors = WordRows(), np.zeros((0, DIMS), np.float32)
        for batch in batches:
            out = []
            for i in range(0, len(batch), 128):
                if len(known) > CACHED_WORDS:
                    known, vectors = WordRows(), np.zeros((0, DIMS), np.float32)
                docs = [known.of(t) for t in batch[i : i + 128]]
                if len(known) > len(vectors):
                    new = np.array(known.rows[len(vectors) :], np.int64)
                    vectors = np.concatenate([vectors, _embed(model.embedding, new)])
                out.append(model.logits(vectors[np.concatenate(docs)], np.array([len(d) for d in docs])))
            z = np.concatenate(out) if out else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30))))

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Train on about ``per_label`` toxic and as many clean documents, and set the thresholds from all labelled ones.

    Labels of the held-out fifth are never read. Another fifth serves the thresholds alone.
    """
    labels = labels.where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", F.col("toxic").alias("label")).dropna().distinct()
    texts = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    sample = labelled_sample(texts, labels.where(~held_out(F.col("doc_id"), 5, 1)), per_label)
    model = train(list(sample["text"]), sample["label"].to_numpy())
    if sample["label"].nunique() < 2:
        return model
    ids = [(int(i),) for i in sample["doc_id"].unique()]
    learned = docs.sparkSession.createDataFrame(ids, "doc_id long").withColumn("learned", F.lit(True))
    known = labels.join(F.broadcast(learned), "doc_id", "left").withColumn("learned", F.coalesce("learned", F.lit(False)))
    scored = texts.join(sized(known), "doc_id").select("lang", "label", "learned", toxicity_score(F.col("text"), model).alias("score"))
    step = F.floor(F.ln(F.col("score") / (1 - F.col("score"))) * LOGIT_BINS)
    counts = scored.groupBy("lang", "label", "learned", ((step + 0.5) / LOGIT_BINS).alias("logit")).agg(F.count(F.lit(1)).alias("texts"))
    set_thresholds(model, counts.toPandas())
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``toxic``, which holds the score to the threshold of the document's language.

    Languages without enough labelled texts, and null, are held to 0.5. Columns of
    both names in the input are replaced.
    """
    levels = F.lit(0.5)
    for lang, level in sorted(model.thresholds.items()):
        levels = F.when(F.col("lang") == lang, level).otherwise(levels)
    return docs.withColumn("score", toxicity_score(F.col("text"), model)).withColumn("toxic", F.col("score") >= levels)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier, trained on the labelled ones, holds for toxic.

    Null and empty texts are scored as texts without words. Rows that repeat a text in the same
    language stay or go together. All columns are returned as they are, whatever their names.
    """
    return unpacked(with_toxicity(packed(docs), fit_toxicity(docs, labels)).where(~F.col("toxic")), docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label could have been learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic",
    )
