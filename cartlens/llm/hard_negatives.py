"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors are scored against all rows, block by block. Scores go through a secondary
sort: each is packed into one key of anchor, falling score and row id, rows are
dealt out by anchor and sorted by key. A reader then passes over each anchor's rows
once. A positive opens a window of scores, and the next rows of other labels within
it are its negatives, so no anchor's rows are ever held together.

Before the sort each block drops what can't be among the results: all but its best
positives, and, once the positives are known, all but the first negatives in the window of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, staged

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of its positive.
LEAST_PERCENT = 80
# Components of the anchors' vectors that every task holds at once. More anchors are mined in turns.
HELD_COMPONENTS = 1 << 21
# Rows in one block, and anchors scored against them at once.
BLOCK_ROWS = 8_192
SLICE = 128
_LOW = np.iinfo(np.int64).min
_KEY = np.dtype([("anchor", ">u8"), ("fall", ">u8"), ("kind", "u1"), ("id", ">u8")])


def pack(anchor: np.ndarray, score: np.ndarray, negative: bool, ids: np.ndarray) -> list[bytes]:
    """Keys that sort by anchor, falling score, positives first, then row id."""
    keys = np.zeros(len(anchor), _KEY)
    flip = np.uint64(1 << 63)
    keys["anchor"], keys["kind"] = anchor, negative
    keys["fall"] = ~(score.astype(np.int64).view(np.uint64) ^ flip)
    keys["id"] = ids.astype(np.int64).view(np.uint64) ^ flip
    data = keys.tobytes()
    return [data[i : i + _KEY.itemsize] for i in range(0, len(data), _KEY.itemsize)]


def unpack(keys: pd.Series) -> Iterator[tuple[int, int, bool, int]]:
    """Anchor, score, whether it is a negative, and row id of each key."""
    found, flip = np.frombuffer(b"".join(keys), _KEY), np.uint64(1 << 63)
    score = (~found["fall"].astype(np.uint64) ^ flip).view(np.int64)
    ids = (found["id"].astype(np.uint64) ^ flip).view(np.int64)
    return zip(found["anchor"].tolist(), score.tolist(), found["kind"].astype(bool).tolist(), ids.tolist(), strict=True)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, in floating point wherever it holds their sums."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    limit = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), limit.min + 1, limit.max).astype(np.int64)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row above the lowest number, ties to the first column."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(scores), 1), _LOW)
    above, level = scores > least, (scores == least) & (scores > _LOW)
    level &= level.cumsum(1) <= k - above.sum(1, keepdims=True)
    return np.nonzero(above | level)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a task in blocks of ``BLOCK_ROWS`` or more, each in the order of their ids."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held).sort_values("vec_id", kind="stable")
            held = []
    if held:
        yield pd.concat(held).sort_values("vec_id", kind="stable")


def _scored(anchors: pd.DataFrame, keep: Callable) -> Callable:
    """A function over all rows that packs those which ``keep`` chooses from the scores of a slice of anchors."""
    ids, labels = (anchors[c].to_numpy(np.int64) for c in ("vec_id", "label"))
    vectors = np.stack(anchors["vector"].tolist())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            block = block[block["vector"].map(len) == vectors.shape[1]]
            if not len(block):
                continue
            data, own, label = np.stack(block["vector"].tolist()), block["vec_id"].to_numpy(), block["label"].to_numpy()
            for begin in range(0, len(ids), SLICE):
                part = slice(begin, begin + SLICE)
                scores = products(vectors[part], data)
                same = labels[part, None] == label
                scores[ids[part, None] == own] = _LOW
                for anchor, row, negative in keep(part, scores, same):
                    yield pd.DataFrame({"anchor": anchor + begin, "key": pack(anchor + begin, scores[anchor, row], negative, own[row])})

    return run


def _sorted_by_key(pairs: DataFrame) -> DataFrame:
    return pairs.repartition("anchor").sortWithinPartitions("key").select("key")


def _mine(rows: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    """The negatives of as many anchors as one machine can hold."""
    ids = anchors["vec_id"].tolist()

    def best_positives(part: slice, scores: np.ndarray, same: np.ndarray) -> Iterator:
        yield *best(np.where(same, scores, _LOW), positives), False

    def first_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, seen = None, 0
        for batch in batches:
            out = []
            for anchor, score, _, row in unpack(batch["key"]):
                now, seen = anchor, 1 + (seen if anchor == now else 0)
                if seen <= positives:
                    out.append((anchor, score, row))
            yield pd.DataFrame(out, columns=["anchor", "score", "vec_id"])

    pairs = rows.mapInPandas(_scored(anchors, best_positives), "anchor long, key binary")
    # At most ``positives`` rows for each anchor.
    found = _sorted_by_key(pairs).mapInPandas(first_of_each, "anchor long, score long, vec_id long").toPandas()
    found = found.sort_values(["anchor", "score", "vec_id"], ascending=[True, False, True], ignore_index=True)
    turn = found.groupby("anchor").cumcount()
    tops = np.full((len(anchors), positives), _LOW)
    tops[found["anchor"], turn] = found["score"]

    def best_in_windows(part: slice, scores: np.ndarray, same: np.ndarray) -> Iterator:
        chosen = np.zeros(scores.shape, bool)
        others = np.where(same, _LOW, scores)
        for top in tops[part].T:
            # Only a score of zero or more has a window below it.
            whole, rest = np.divmod(np.maximum(top, 0), 100)
            least = whole * percent - (-rest * percent // 100)
            within = (others <= top[:, None]) & (others >= least[:, None])
            row, column = best(np.where(within, others, _LOW), negatives)
            chosen[row, column] = True
        yield *np.nonzero(chosen), True

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, opened = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, row in unpack(batch["key"]):
                if anchor != now:
                    now, opened = anchor, []
                if not negative:
                    opened.append([row, score, 0])
                    continue
                opened = [w for w in opened if w[2] < negatives and percent * w[1] <= 100 * score]
                for w in opened:
                    w[2] += 1
                    out.append((ids[anchor], w[0], w[2], row, w[1], score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    opening = pack(found["anchor"].to_numpy(), found["score"].to_numpy(), False, found["vec_id"].to_numpy())
    opening = rows.sparkSession.createDataFrame(pd.DataFrame({"anchor": found["anchor"], "key": opening}), "anchor long, key binary")
    pairs = rows.mapInPandas(_scored(anchors, best_in_windows), "anchor long, key binary").union(opening)
    return _sorted_by_key(pairs).mapInPandas(
        windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )


def hard_negatives(
    vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT, held: int = HELD_COMPONENTS,
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (whole numbers) and ``is_anchor``. A row's
    score is its inner product with the anchor; higher ones come first, ties by smaller
    id. An anchor's positives are its first ``positives`` other rows of the same
    label. For each, the first ``negatives`` rows of other labels that score from ``percent`` per cent
    of the positive's score up to all of it are returned, ``rank`` by rank.

    Rows with a null take no part, equal rows count once, and no row under the anchor's own id
    is its positive or negative. Vectors of another length than the anchor's are no candidates.
    """
    columns = ["vec_id", "label", "vector"]
    rows = staged(vectors.dropna(subset=[*columns, "is_anchor"]).select(*columns, "is_anchor").distinct())
    anchors = rows.where("is_anchor").withColumn("length", F.size("vector"))
    lengths = anchors.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()
    found = None
    for length, n in lengths:
        turns = 1 + n * length // held
        for turn in range(turns):
            mine = anchors.where((F.col("length") == length) & (F.pmod(F.xxhash64("vec_id", "vector"), F.lit(turns)) == turn))
            own = mine.select(*columns).toPandas()
            if len(own):
                mined = _mine(rows.select(*columns), own, positives, negatives, percent)
                found = mined if found is None else found.union(mined)
    if found is None:
        names = ("anchor_id long", "positive_id long", "rank int", "negative_id long", "positive_score long", "negative_score long")
        return vectors.sparkSession.createDataFrame([], ", ".join(names))
    return found


def embedding_hard_negatives(spark: SparkSession, data_dir: str, every: int = 100, moved: int = 7, labels: int = 10) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by ``every``, among all embeddings.

    Components are taken as 256ths, rounded down. Rows whose id is divisible by ``moved``
    take the next of the ``labels`` labels first, so that close rows of another label exist.
    Vectors that are null or hold a null or non-finite component take no part.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % moved == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, data_dir, "embeddings").where(F.coalesce(fit, F.lit(False))).select(
        "vec_id", label.cast("long").alias("label"), F.transform(wide, lambda x: F.floor(x * 256)).alias("vector"),
        (F.col("vec_id") % every == 0).alias("is_anchor"),
    ))
