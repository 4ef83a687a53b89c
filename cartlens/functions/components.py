"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import ensure_work_dir


def _saved(links: DataFrame) -> DataFrame:
    """Distinct ``links``, written to the work folder and read back.

    A checkpoint would keep what the optimizer knows of the columns, and with each round planning would take longer.
    """
    spark = links.sparkSession
    path = f"{ensure_work_dir(spark)}/cartlens/links-{uuid.uuid4().hex[:12]}"
    links.distinct().write.parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def _hooked(links: DataFrame) -> DataFrame:
    """``links`` with ``m``, the smallest of ``u`` and all nodes next to it."""
    return links.join(links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "u")


def _both(first: tuple[str, str], second: tuple[str, str]):
    """Two links from each row, given as column names of their ends."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in (first, second))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for links ``u``, ``v`` between numbers or texts.

    Nodes without a link to another one don't appear. Two steps take turns until the links no longer change: each
    node's larger neighbours, then its smaller ones, are tied to the smallest node known to it. The number of
    rounds grows with the logarithm of the longest chain. A node with very many links is
    reduced by a partial aggregate before it is shuffled.
    """
    edges = _saved(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = now
        large = _saved(_hooked(edges.select(_both(("u", "v"), ("v", "u")))).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = _saved(_hooked(large).select(_both(("v", "m"), ("u", "m"))).where("u != v"))
