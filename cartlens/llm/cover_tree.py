"""Exact nearest vectors by inner product, with a dual-tree search over cover trees.

The top of one tree is fitted to a bounded sample and indexes queries and data
alike; Spark deals out its nodes. A pair of nodes is searched only if the best
score that their centres and covering radii allow can still enter the results of
some query in the node, and within a pair the same rule holds from level to level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import checkpointed, read_table

TOP_NODES = 64
SAMPLE_ROWS = 4_096
PIECE_ROWS = 4_096
LEAF_ROWS = 64
_LOW = np.iinfo(np.int64).min


class Node:
    """A cover-tree node: its rows, centre, covering radius, and children of at most half the radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, own = rows, points[rows]
        self.centre = own[0]
        away = np.sqrt(((own - self.centre) ** 2).sum(1))
        self.radius, self.length = float(away.max()), float(np.sqrt((self.centre**2).sum()))
        self.children: list[Node] = []
        if len(rows) <= LEAF_ROWS or self.radius == 0:
            return
        # New centres are the rows farthest from all others, until they cover the node at half its radius.
        nearest, owner, n = away, np.zeros(len(rows), int), 1
        while nearest.max() > self.radius / 2 and n < len(rows) // (LEAF_ROWS // 4):
            far = int(nearest.argmax())
            away = np.sqrt(((own - own[far]) ** 2).sum(1))
            closer = away < nearest
            nearest, owner, n = np.where(closer, away, nearest), np.where(closer, n, owner), n + 1
            owner[far] = n - 1
        groups = [np.flatnonzero(owner == i) for i in range(n)]
        if n > 1:
            self.children = [Node(points, rows[g[np.argsort(nearest[g], kind="stable")]]) for g in groups if len(g)]


def best_score(a_length: float, a_radius: float, b_length: float, b_radius: float, product: float) -> float:
    """No inner product between two balls is above this, whatever its sign and the rounding of its terms."""
    reach = a_length * b_radius + b_length * a_radius + a_radius * b_radius
    return product + reach + 1e-9 * (a_length * b_length + reach) + 1e-6


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where all sums fit, else in whole numbers."""
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if top < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    limit = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), limit.min, limit.max).astype(np.int64)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, worst: np.ndarray) -> pd.DataFrame:
    """The ``k`` best rows of ``data`` for each query, ties to the smaller id; none scores under the query's ``worst``."""
    score, found = np.full((len(queries), k), _LOW), np.full((len(queries), k), np.iinfo(np.int64).max)
    worst = worst.copy()
    floats = queries.astype(np.float64), data.astype(np.float64)
    pairs = [(Node(floats[0], np.arange(len(queries))), Node(floats[1], np.arange(len(data))))]
    while pairs:
        q, d = pairs.pop()
        if best_score(q.length, q.radius, d.length, d.radius, float(q.centre @ d.centre)) < worst[q.rows].min():
            continue
        if q.children or d.children:
            nodes = [(a, b) for a in (q.children or [q]) for b in (d.children or [d])]
            # The most promising pair is searched first, which raises the bar for the others.
            pairs += sorted(nodes, key=lambda p: float(p[0].centre @ p[1].centre))
            continue
        new = _scores(queries[q.rows], data[d.rows])
        own = np.where(query_ids[q.rows][:, None] == ids[d.rows][None, :], _LOW, new)
        all_scores = np.concatenate([score[q.rows], own], 1)
        all_ids = np.concatenate([found[q.rows], np.broadcast_to(ids[d.rows], own.shape)], 1)
        first = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
        score[q.rows] = np.take_along_axis(all_scores, first, 1)
        found[q.rows] = np.take_along_axis(all_ids, first, 1)
        worst[q.rows] = np.maximum(worst[q.rows], score[q.rows, -1])
    row, rank = np.nonzero(score > _LOW)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, rank], "score": score[row, rank]})


def _top_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of the sample that lie far from each other."""
    chosen, nearest = [0], np.sqrt(((sample - sample[0]) ** 2).sum(1))
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.sqrt(((sample - sample[chosen[-1]]) ** 2).sum(1)))
    return sample[chosen]


def _place(centres: np.ndarray):
    """Pandas UDF: the nearest top node of a vector, and its distance from the centre."""
    lengths = (centres**2).sum(1)

    @F.pandas_udf("node int, away double")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(list(batch)).astype(np.float64) if len(batch) else np.zeros((0, centres.shape[1]))
            node = (lengths - 2 * x @ centres.T).argmin(1)
            yield pd.DataFrame({"node": node, "away": np.sqrt(((x - centres[node]) ** 2).sum(1))})

    return place


def _search_pieces(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Search each data piece for the queries sent to it; both are matched by ``piece`` and ``part``."""

    def run(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search(
            np.stack(a["query"]), a["query_id"].to_numpy(), np.stack(b["vector"]), b["vec_id"].to_numpy(), k, a["worst"].to_numpy()
        )

    keys = ["node", "piece", "part"]
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "worst", *[F.col(c).alias(c) for c in keys])
    return queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_by_product(vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id``, ``vector`` (whole numbers) and ``is_query``. A query is
    never its own result; ties go to the smaller id. Rows without an id or vector take
    no part, nor do vectors of another length than most have. Fully repeated rows count once.

    Every query first searches its own top node. The worst kth score in each group
    of queries then rules out the other nodes that can't reach it. Queries travel to
    the pieces of the data, which are shuffled once for every ``PIECE_ROWS`` queries.
    """
    vectors = vectors.select("vec_id", "vector", "is_query").dropna(subset=["vec_id", "vector"]).distinct()
    sums = vectors.agg(F.mode(F.size("vector")).alias("size"), F.count(F.lit(1)).alias("rows")).first()
    vectors = vectors.where(F.size("vector") == F.lit(sums["size"] or 0))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").collect()
    points = np.array([r["vector"] for r in sample], np.float64).reshape(len(sample), sums["size"] or 0)
    centres = _top_centres(points, min(TOP_NODES, 1 + sums["rows"] // PIECE_ROWS)) if len(points) else np.zeros((1, 0))
    rows = checkpointed(vectors.withColumn("top", _place(centres)("vector")).select("vec_id", "vector", "is_query", "top.*"))

    asked = F.col("is_query")
    tops = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius"), F.count_if(asked).alias("queries"),
        F.coalesce(F.max(F.when(asked, F.col("away"))), F.lit(0.0)).alias("query_radius"),
    ).collect()
    parts = 1 + sum(t["queries"] for t in tops) // PIECE_ROWS
    pieces = {t["node"]: 1 + t["rows"] // PIECE_ROWS for t in tops}

    def sent(queries: DataFrame, to: dict[int, list[int]]) -> DataFrame:
        """Each query once for every piece of the nodes that its own node is sent to."""
        places = [(own, node, pieces[node]) for own, nodes in to.items() for node in nodes]
        targets = queries.sparkSession.createDataFrame(places, "own int, node int, pieces int")
        spread = queries.withColumnRenamed("node", "own").join(F.broadcast(targets), "own")
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
        return spread.select("vec_id", "vector", "worst", "node", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), part)

    many = F.lit(0)
    for node, n in pieces.items():
        many = F.when(F.col("node") == node, F.pmod(F.xxhash64("vec_id", F.lit("piece")), F.lit(n)).cast("int")).otherwise(many)
    data = rows.select("vec_id", "vector", "node", many.alias("piece"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = rows.where(asked).select("vec_id", "vector", "node", F.lit(int(_LOW)).alias("worst"))
    own = checkpointed(_best(_search_pieces(sent(queries, {n: [n] for n in pieces}), data, k), k).drop("rank"))

    kth = own.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    queries = queries.join(kth, "vec_id", "left").withColumn("worst", F.coalesce("kth", "worst")).drop("kth")
    worst = {r["node"]: r["worst"] for r in queries.groupBy("node").agg(F.min("worst").alias("worst")).collect()}
    length = np.sqrt((centres**2).sum(1))
    others = {
        a["node"]: [
            b["node"] for b in tops
            if a["node"] != b["node"] and worst[a["node"]] <= best_score(
                length[a["node"]], a["query_radius"], length[b["node"]], b["radius"], float(centres[a["node"]] @ centres[b["node"]])
            )
        ]
        for a in tops if a["queries"]
    }
    return _best(own.union(_search_pieces(sent(queries, others), data, k)), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` most similar embeddings of every row whose id is divisible by ``every``, among all rows.

    Components are taken as 256ths, rounded down. Vectors with null or non-finite components take no part.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    fit = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(F.coalesce(fit, F.lit(False))).select(
        "vec_id", F.transform(wide, lambda x: F.floor(x * 256)).alias("vector"), (F.col("vec_id") % every == 0).alias("is_query")
    )
    return nearest_by_product(vectors, k)
