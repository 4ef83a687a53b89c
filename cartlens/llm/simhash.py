"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

The distinct fingerprints form a binary trie. Pairs of its nodes are followed
downwards together; bits in which they differ are added up, and a pair is given
up when the sum exceeds the allowed distance. Two fingerprints within ``d`` bits
agree on at least one of ``d + 1`` blocks of bits, so the trie is built once with
each block on top. Below the top block only one node pairs with itself, which
gives many small subtries that Spark deals out to its tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import checkpointed, packed, read_table, sized, text_key, unpacked
from cartlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints below one pair of nodes, and of all pairs, that a task takes at once.
NODE_ROWS = 20_000
TASK_ROWS = 20_000
# Levels by which the pairs of a crowded subtrie are split further between tasks.
STEP_BITS = 4
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    count, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for begin in range(0, count, 65536):
        n = min(65536, count - begin)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(n)), np.uint64, n)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Column form of ``fingerprint``."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(text)


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of each link the smaller of their labels, all along."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, up := label[label]):
            label = up


def trie_classes(keys: np.ndarray, pairs: np.ndarray, max_bits: int) -> np.ndarray:
    """Follow node pairs down a trie; label entries so that linked ones share a label.

    ``keys`` are unsigned 64-bit numbers, sorted within each node. A row of
    ``pairs`` is (begin and end of one node, begin and end of the other, depth,
    differing bits so far); both are the same for a node paired with itself.
    """
    label, ones = np.arange(len(keys)), {}
    todo = [(d, pairs[pairs[:, 4] == d][:, [0, 1, 2, 3, 5]]) for d in np.unique(pairs[:, 4])]
    while todo:
        depth, front = todo.pop()
        if not len(front):
            continue
        if depth == 64:
            label = _unite(label, front[:, 0], front[:, 2])
            continue
        if len(front) > FRONTIER:
            todo += [(depth, front[: len(front) // 2]), (depth, front[len(front) // 2 :])]
            continue
        if depth not in ones:
            bit = (keys >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        a, b, c, d, used = front.T
        n = ones[depth]
        ab, cd = b - (n[b] - n[a]), d - (n[d] - n[c])
        own = a == c
        below = [
            np.stack([a, ab, c, cd, used], 1), np.stack([ab, b, cd, d, used], 1), np.stack([a, ab, cd, d, used + 1], 1),
            np.stack([ab, b, c, cd, used + 1], 1)[~own],
        ]
        below = np.concatenate(below)
        alive = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)
        alone = (below[:, 0] == below[:, 2]) & (below[:, 1] - below[:, 0] < 2)
        todo.append((depth + 1, below[alive & ~alone]))
    return label


def _follow(max_bits: int):
    """The task that takes whole node pairs and returns each linked fingerprint with one of its class."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(order=group["key"].to_numpy().view(np.uint64))
        group = group.sort_values(["block", "a", "b", "side", "order"], ignore_index=True)
        keys, prints = group["order"].to_numpy(), group["print"].to_numpy()
        node = group[["block", "a", "b", "side"]].to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]).any(1)]))
        ends = np.concatenate([begins[1:], [len(keys)]])
        used, depth = group["used"].to_numpy()[begins], group["depth"].to_numpy()[begins]
        head = node[begins]
        own = head[:, 3] == 0
        left = np.flatnonzero(~own & (head[:, 3] == 1))
        left = left[(left + 1 < len(head))]
        left = left[(head[left, :3] == head[left + 1, :3]).all(1)]
        itself = np.flatnonzero(own & (ends - begins > 1))
        pairs = np.concatenate([
            np.stack([begins[itself], ends[itself], begins[itself], ends[itself], depth[itself], used[itself]], 1),
            np.stack([begins[left], ends[left], begins[left + 1], ends[left + 1], depth[left], used[left]], 1),
        ])
        label = trie_classes(keys, pairs, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"u": prints[linked], "v": prints[label[linked]]})

    return run


def _descend(pairs: DataFrame, max_bits: int) -> DataFrame:
    """Split node pairs ``STEP_BITS`` levels further down, dropping those that differ too much."""
    masks = F.array(*[F.lit(m) for m in range(1 << STEP_BITS) if m.bit_count() <= max_bits])
    own = F.expr(f"shiftrightunsigned(key, cast(64 - depth - {STEP_BITS} as int)) & {(1 << STEP_BITS) - 1}")
    split = pairs.withColumn("own", own).withColumn("mask", F.explode(masks))
    split = split.withColumn("used", F.col("used") + F.bit_count("mask")).where(F.col("used") <= max_bits)
    mine, other = F.col("own"), F.col("own").bitwiseXOR(F.col("mask"))
    first = (F.col("side") == 1) | ((F.col("side") == 0) & (mine < other))
    a, b = F.col("a") * (1 << STEP_BITS), F.col("b") * (1 << STEP_BITS)
    return split.select(
        "print", "key", "block",
        (a + F.when(first, mine).otherwise(other)).alias("a"), (b + F.when(first, other).otherwise(mine)).alias("b"),
        F.when((F.col("side") == 0) & (F.col("mask") == 0), 0).when(first, 1).otherwise(2).alias("side"),
        (F.col("depth") + STEP_BITS).alias("depth"), "used",
    )


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct fingerprints within ``max_bits`` differing bits.

    Each task returns a spanning set of the links it finds, not every pair. A node
    pair above ``NODE_ROWS`` fingerprints is split level by level between tasks
    until its parts are small enough.
    """
    blocks = max_bits + 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    tops = F.array(*[
        F.struct(F.lit(i).alias("block"), F.lit(a).alias("turn"), F.lit(b - a).alias("depth")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    rolled = F.expr("if(top.turn = 0, print, shiftleft(print, top.turn) | shiftrightunsigned(print, 64 - top.turn))")
    pairs = prints.withColumn("top", F.explode(tops)).select("print", rolled.alias("key"), "top.block", "top.depth")
    pairs = pairs.withColumn("a", F.expr("shiftrightunsigned(key, 64 - depth)"))
    pairs = pairs.select("print", "key", "block", "a", F.col("a").alias("b"), F.lit(0).alias("side"), "depth", F.lit(0).alias("used"))
    found = None
    while True:
        node = ["block", "a", "b"]
        rows = pairs.groupBy(*node).agg(F.count(F.lit(1)).alias("rows"), F.min("side").alias("lo"), F.max("side").alias("hi"))
        rows = checkpointed(rows.where("rows > 1 and (lo = 0 or lo < hi)").drop("lo", "hi"))
        total = rows.agg(F.sum("rows"), F.max("rows")).first()
        small = pairs.join(sized(rows.where(F.col("rows") <= NODE_ROWS)), node).drop("rows")
        tasks = 1 + (total[0] or 0) // TASK_ROWS
        links = small.groupBy(F.pmod(F.xxhash64(*node), F.lit(tasks)).alias("task")).applyInPandas(_follow(max_bits), "u long, v long")
        found = links if found is None else found.union(links)
        if (total[1] or 0) <= NODE_ROWS:
            return found
        pairs = checkpointed(_descend(pairs.join(rows.where(F.col("rows") > NODE_ROWS), node).drop("rows"), max_bits))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``key`` (a hash of the text), ``print`` and ``component_id`` of every document.

    Words are parted by ASCII white space, A-Z are lower-cased. Documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest document id that links lead to. Null and
    empty texts share the fingerprint 0. Null ids never name a component, unless
    it has no other. Repeated rows are linked like other copies.
    """
    rows = checkpointed(docs.select("doc_id", text_key(F.col("text")).alias("key"), fingerprints(F.col("text"), shingle).alias("print")))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    classes = checkpointed(connected_components(near_links(prints.select("print"), max_bits)))
    named = classes.join(prints, classes["node"] == prints["print"])
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = named.join(lowest, "root").select("print", "component_id")
    by_print = prints.join(linked, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(by_print, "print").select("doc_id", "key", "print", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one whose id names it.

    Documents without an id stay only if no other of their component has one, one for each.
    Null and empty texts are copies of each other. Of rows that repeat id and text one stays.
    All columns are returned as they are, whatever their names.
    """
    chosen = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = chosen.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("print")).alias("print")).agg(F.min("key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("component_id")) & (text_key(F.col("text")) == F.col("_key"))
    return unpacked(packed(docs).join(chosen, same, "left_semi").dropDuplicates(["doc_id", "text"]), docs)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
