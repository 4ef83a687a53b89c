"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Every word shingle of a document visits all places of the signature in a random
order of its own, and each place keeps its earliest visit. As one shingle never
takes the same rank in two places, signatures vary less than with independent
hashes, and a text stops as soon as no later visit could be the earliest.

Signatures are cut into bands. Documents that share a band are candidates, and their
shingle sets are compared in full. A band shared by many is not compared pair by
pair. Each document first meets one leader, the candidate most typical of its bands,
which links groups of copies at once. Documents that still share a band with
another group meet only those with which they share one of their rarest shingles.
Two sets can't reach the least similarity without such a shingle, so no link is lost, and
a passage that thousands of documents have in common brings none of them together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import checkpointed, read_table, sized, staged, text_key
from cartlens.llm.components import connected_components

SHINGLE_WORDS = 2
MIN_PERCENT = 80
# 32 bands of 5 places: sets that share four fifths agree on no band three times in a million.
BANDS = 32
BAND_PLACES = 5
# Shingles of all sets together that are few enough to send to every machine.
BROADCAST_SHINGLES = 2_000_000
# Shingles whose visiting orders are held at once.
CHUNK = 1_024

# Multipliers that spread the bits of a 64-bit number, and shifts of the right type.
_ODD, _FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31, _S32, _LOW = (np.uint64(n) for n in (30, 27, 31, 32, 0xFFFFFFFF))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> _S30)) * _FIRST
    x = (x ^ (x >> _S27)) * _SECOND
    return x ^ (x >> _S31)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, or of all words if there are fewer."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = hashes[: len(words) - width + 1]
    for i in range(1, width):
        out = out * _ODD + hashes[i : len(words) - width + 1 + i]
    out = np.sort(_mixed(out + np.uint64(width)))
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out


def signature(shingles: np.ndarray, places: int = BANDS * BAND_PLACES) -> np.ndarray:
    """The SuperMinHash of a set: the earliest visit to each place, as rank and a random fraction."""
    first = np.full(places, np.iinfo(np.uint64).max)
    for begin in range(0, len(shingles), CHUNK):
        draw = shingles[begin : begin + CHUNK]
        each = np.arange(len(draw))
        for rank in range(places):
            if rank > int(first.max()) >> 32:
                break
            draw = draw * _FIRST + _ODD
            pick = rank + ((draw >> _S32) * np.uint64(places - rank) >> _S32).astype(np.int64)
            # The order starts as 0, 1, 2, ...; each rank swaps one of the places ahead to the front.
            if rank == 0:
                place = pick
            else:
                if rank == 1:
                    order = np.tile(np.arange(places, dtype=np.uint16), (len(draw), 1))
                    order[each, place] = 0
                place = order[each, pick]
                order[each, pick] = order[:, rank]
            np.minimum.at(first, place, (draw & _LOW) | np.uint64(rank << 32))
    return first


def bands(signatures: np.ndarray, count: int = BANDS) -> np.ndarray:
    """One number for the places of each band, for a row per signature."""
    rows = signatures.reshape(len(signatures), count, -1)
    out = np.arange(count, dtype=np.uint64)
    for i in range(rows.shape[2]):
        out = _mixed(out * _ODD + rows[:, :, i])
    return out.view(np.int64)


def _signed(text: Column) -> Column:
    """The size of a text's set, a hash of all of it and its bands."""

    @F.pandas_udf("n long, node long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text) for text in texts]
        found = iter(bands(np.stack([signature(s) for s in sets])))
        nodes = [xxhash.xxh64_intdigest(s.tobytes()) if len(s) else None for s in sets]
        return pd.DataFrame({
            "n": [len(s) for s in sets],
            "node": pd.array([None if n is None else n - (n >> 63 << 64) for n in nodes], "Int64"),
            "bands": [own if len(s) else None for s, own in zip(sets, found, strict=True)],
        })

    return sign(text)


def _shingles(text: Column) -> Column:
    """A text's set."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text).view(np.int64) for text in texts], dtype=object)

    return shingles(text)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``u``, ``v`` whose sets share at least ``percent`` per cent of their union."""
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    if total <= BROADCAST_SHINGLES:
        sets = F.broadcast(sets)
    u, v = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "uv")
    both = pairs.join(v, "v").join(u, "u").withColumn("shared", F.size(F.array_intersect("u_set", "v_set")))
    return both.where(100 * F.col("shared") >= percent * (F.size("u_set") + F.size("v_set") - F.col("shared"))).select("u", "v")


def _led(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each set ``u`` and the leader ``v`` that it shares most bands with.

    A band is led by the set whose bands have most members in all, which is the one
    most like the others.
    """
    weight = members.join(sized(sizes), "band").groupBy("node").agg(F.sum("size").alias("weight"))
    leaders = members.join(sized(weight), "node").groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    shared = members.join(sized(leaders), "band").where("node != leader").groupBy("node", "leader").agg(F.count(F.lit(1)).alias("times"))
    return shared.groupBy(F.col("node").alias("u")).agg(F.max_by("leader", F.struct("times", "leader")).alias("v"))


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u``, ``v`` of sets of different ``root`` that share one of their rarest shingles and may be similar enough.

    In one order of all shingles, rarest first, similar sets have a common one among the
    first that each could do without. It must also leave enough shingles after it in both sets.
    """
    each = sets.select("node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Shingles of a single set come first in the order, and can't be shared.
    own = each.join(sized(common), "shingle").groupBy("node", "root", "n").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("own"))
    own = own.select("node", "root", "n", F.posexplode("own").alias("i", "s"), (F.col("n") - F.size("own")).alias("alone"))
    own = own.select("node", "root", "n", F.col("s.shingle").alias("shingle"), (F.col("n") - F.col("alone") - F.col("i")).alias("left"))
    own = checkpointed(own.where(100 * F.col("left") >= percent * F.col("n")))
    u, v = (own.select("shingle", *(F.col(c).alias(f"{p}_{c}") for c in ("node", "root", "n", "left"))) for p in "uv")
    # What both have left is the most that they can share.
    enough = (100 + percent) * F.least("u_left", "v_left") >= percent * (F.col("u_n") + F.col("v_n"))
    pairs = u.join(v, "shingle").where("u_node < v_node and u_root != v_root").where(enough)
    return pairs.select(F.col("u_node").alias("u"), F.col("v_node").alias("v")).distinct()


def _links(nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all distinct sets that links lead to another one."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = checkpointed(members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    members = staged(members.join(sized(sizes), "band").drop("size"))

    # One text for each set that shares a band.
    wanted = members.select("node").distinct().join(nodes.select("node", "key"), "node")
    texts = docs.select("text", text_key(F.col("text")).alias("key")).join(sized(wanted), "key").groupBy("node").agg(F.first("text").alias("text"))
    sets = staged(texts.select("node", _shingles(F.col("text")).alias("shingles")))

    links = checkpointed(_confirmed(_led(members, sizes), sets, percent))
    classes = checkpointed(connected_components(links))
    placed = members.join(sized(classes), "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("band")
    open_nodes = checkpointed(placed.join(sized(apart), "band").select("node", "root").distinct())
    sets = sets.join(sized(open_nodes), "node")
    more = _confirmed(_sharing_rare(sets, percent), sets, percent)
    return connected_components(links.union(checkpointed(more)))


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Words are parted by ASCII white space, A-Z are lower-cased. A document's set holds
    its distinct shingles of two words; a single word is a set of its own. Documents are linked if
    their sets share at least ``percent`` per cent of their union, and ``component_id`` is
    the smallest document id that links lead to. ``kept`` is true for the document that names the component.

    Null texts and texts without words have an empty set and are linked with nothing. Null ids
    never name a component, unless it has no other. Repeated rows are linked like other copies, and stay or go together.
    Shingles and sets are told apart by 64-bit hashes.
    """
    signed = docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).withColumn("own", _signed(F.col("text")))
    rows = staged(signed.select("doc_id", "key", "own.*"))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("bands").alias("bands"), F.min("key").alias("key"), F.min("doc_id").alias("first")
    )
    nodes = staged(nodes)
    named = _links(nodes, docs, percent).join(nodes.select("node", "first"), "node")
    lowest = named.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = named.join(lowest, "root").select("node", "lowest")
    by_node = nodes.select("node", "first").join(linked, "node", "left").select("node", F.coalesce("lowest", "first").alias("lowest"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("lowest"))
    found = rows.join(by_node, "node", "left").withColumn("component_id", component)
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size, near-duplicate component and whether it stays, for every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
