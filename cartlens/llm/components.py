"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.common import checkpointed


def _hook(edges: DataFrame) -> DataFrame:
    """Tie the larger side ``v`` of each edge to the smallest node next to ``u``, for every ``u``."""
    lowest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(lowest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for links ``u``, ``v`` between numbers.

    Nodes without a link to another one don't appear. Large-star and small-star
    steps take turns until the links no longer change, which takes a number of
    rounds that grows with the logarithm of the longest chain. Each round is
    saved in the checkpoint folder, and a node with very many links is reduced by
    a partial aggregate before it is shuffled.
    """
    edges = checkpointed(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hooked = _hook(large)
        small = hooked.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(hooked.select("u", "m"))
        edges = checkpointed(small.distinct())
