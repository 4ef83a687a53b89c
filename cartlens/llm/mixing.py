"""Mixing overlapping sources to target weights.

Documents are summed by the set of sources they belong to, a min-cost flow
routes the words of these sets to the sources' quotas, and seeded documents
fill each set's share. A further repetition of the same words costs more than
the one before, so nothing is repeated while unused words could serve.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import packed, read_table, staged, unpacked

# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
# How often a document may be taken, and what each further time costs a word.
REPEAT_COSTS = (0, 1, 3)
PIECE_ROWS = 50_000


def quotas(sizes: dict, weights: dict, total: int, limit: int) -> dict:
    """Split ``total`` by weight, none above ``limit`` times its size; what is cut off is shared out again."""
    found, left, open_ = {}, float(total), [s for s in sizes]
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * unit > limit * sizes[s]]
        if not full:
            return found | {s: weights[s] * unit for s in open_}
        for s in full:
            found[s] = float(limit * sizes[s])
            left -= found[s]
        open_ = [s for s in open_ if s not in found]
    return found


def route(sizes: dict, wanted: dict, costs: tuple[int, ...] = REPEAT_COSTS) -> dict:
    """Words that each membership pattern gives to each of its sources, at the least repetition cost.

    ``sizes`` has the words of each pattern (a tuple of sources), ``wanted`` each
    source's quota. Every pattern can be taken once for each of ``costs``. Paths
    of the least cost are filled one after another until no quota can grow.
    """
    start, end = ("start",), ("end",)
    room: dict = defaultdict(lambda: defaultdict(int))
    price: dict = {}

    def arc(a, b, amount: int, cost: int) -> None:
        room[a][b] += amount
        room[b][a] += 0
        price[a, b], price[b, a] = cost, -cost

    for pattern, size in sizes.items():
        for epoch, cost in enumerate(costs):
            arc(start, ("epoch", pattern, epoch), size, cost)
            arc(("epoch", pattern, epoch), ("pattern", pattern), size, 0)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), size * len(costs), 0)
    for source, amount in wanted.items():
        arc(("source", source), end, amount, 0)
    level: dict = defaultdict(int)
    while True:
        far, via, queue, n = {start: 0}, {}, [(0, 0, start)], 0
        while queue:
            d, _, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for b, free in room[a].items():
                step = d + price[a, b] + level[a] - level[b]
                if free > 0 and step < far.get(b, float("inf")):
                    far[b], via[b], n = step, a, n + 1
                    heapq.heappush(queue, (step, n, b))
        if end not in far:
            break
        for a in room:
            level[a] += min(far.get(a, far[end]), far[end])
        path, b = [], end
        while b != start:
            path.append((via[b], b))
            b = via[b]
        amount = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= amount
            room[b][a] += amount
    return {(p, s): room["source", s]["pattern", p] for p in sizes for s in p}


def mix_sources(
    docs: DataFrame, size: Column, sources: Column, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, seed: int = 17,
) -> DataFrame:
    """Choose how many words of each document a mix takes.

    ``sources`` is an array of the sources a document belongs to, ``size`` its
    words. Quotas split ``share`` of all words by ``weights``, given to the sources
    in code point order with null last; none is above three times what the source has.
    Returns ``doc_id``, ``key`` (a hash of the text), ``size``, ``sources``, ``taken``
    and ``quotas`` (a map of the document's sources to their size and quota is in
    ``source_size`` and ``target`` of the first one).

    Each set of sources is taken in whole rounds, and then once more for documents
    in the order of a seeded hash until its share is full. The last of them
    may give only a part of its words, so quotas are met to the word. Repeated
    rows are documents of their own; a null or empty text has size 0 and gives
    nothing. An empty input gives an empty result.

    One row for each set of sources reaches the driver. Only the piece of a set
    in which its share runs out is put in order.
    """
    rows = staged(
        docs.select(
            "doc_id", F.xxhash64("text").alias("key"), size.cast("long").alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources")
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "key"))
    )
    sums = rows.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    by_pattern = {tuple(r["sources"]): int(r["size"]) for r in sums}
    has: dict = defaultdict(int)
    for pattern, words in by_pattern.items():
        for source in pattern:
            has[source] += words
    in_order = sorted(has, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(in_order)}
    limit = len(REPEAT_COSTS)
    target = quotas({s: has[s] for s in in_order}, weight, round(share * sum(by_pattern.values())), limit)
    flow = route(by_pattern, {s: round(t) for s, t in target.items()})

    plan = []
    for r in sums:
        pattern = tuple(r["sources"])
        words = sum(flow[pattern, s] for s in pattern)
        rounds, rest = divmod(words, max(1, by_pattern[pattern]))
        first = pattern[0] if pattern else None
        pieces = -(-r["rows"] // PIECE_ROWS)
        plan.append((list(pattern), pieces, int(rounds), int(rest), has.get(first, 0), float(target.get(first, 0.0))))
    kind = "sources array<string>, pieces long, rounds long, rest long, source_size long, target double"
    planned = docs.sparkSession.createDataFrame(plan, kind)
    same = F.col("r.sources").eqNullSafe(F.col("p.sources"))
    placed = rows.alias("r").join(F.broadcast(planned).alias("p"), same).select("r.*", "pieces", "rounds", "rest", "source_size", "target")
    placed = placed.withColumn("piece", F.pmod("draw", F.col("pieces")))

    upto = Window.partitionBy("sources").orderBy("piece")
    sums = placed.groupBy("sources", "piece", "rest").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(upto) - F.col("words")
    )
    # A piece is taken whole, in part or not at all; only one in part needs an order.
    cut = sums.select("sources", "piece", "before", (F.col("before") + F.col("words") <= F.col("rest")).alias("whole"), (F.col("before") < F.col("rest")).alias("begun"))
    same = F.col("d.sources").eqNullSafe(F.col("c.sources")) & (F.col("d.piece") == F.col("c.piece"))
    dealt = placed.alias("d").join(F.broadcast(cut).alias("c"), same).select("d.*", "before", "whole", "begun")
    within = Window.partitionBy("sources", "piece").orderBy("draw", "doc_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    partial = F.col("begun") & ~F.col("whole")
    room = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    settled = dealt.where(~partial).withColumn("extra", F.when(F.col("whole"), F.col("size")).otherwise(0))
    ordered = dealt.where(partial).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    return settled.unionByName(ordered).select(
        "doc_id", "key", "size", "sources", (F.col("rounds") * F.col("size") + F.col("extra")).alias("taken"), "source_size", "target"
    )


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: repeated, once or not at all.

    A document of which only a part is needed to fill a quota is taken whole.
    Documents without words carry nothing to a mix and go. Rows that repeat id and text
    are taken equally often. All columns are returned as they are, whatever their names.
    """
    taken = mix_sources(docs, n_words(F.col("text")), F.array("source")).where("taken > 0")
    # Rows that repeat id and text share what they are taken for.
    copies = taken.groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key")).agg(
        F.ceil(F.sum("taken") / F.sum("size")).cast("int").alias("_copies")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    taken = packed(docs).join(copies, same)
    return unpacked(taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))), docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), n_words(F.col("text")), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
