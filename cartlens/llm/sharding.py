"""Training shards cut from a Hilbert curve over document metadata.

Documents that are close in several metadata columns at once come to lie close
on the curve, so the files of a shard have narrow minimum and maximum values in
every one of these columns, and a reader that filters on any of them skips most
files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import DOCUMENT_COLUMNS, checkpointed, packed, read_table, unpacked

# Rows that are put in order together in one task.
PIECE_ROWS = 100_000


def with_hilbert_index(cells: DataFrame, axes: list[str], bits: int, name: str = "curve") -> DataFrame:
    """``cells`` with the position on the Hilbert curve of its ``axes``, integers below 2**bits."""

    def steps(lowest: int) -> Column:
        """Every bit from the highest down to ``lowest``, and within it every axis."""
        return F.array(*[
            F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, lowest - 1, -1) for i in range(len(axes))
        ])

    def turn(x: Column, step: Column) -> Column:
        low, own = step["q"] - 1, F.get(x, step["i"])
        has_bit = own.bitwiseAND(step["q"]) != 0
        flip = F.when(has_bit, low).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low))
        return F.transform(x, lambda v, j: v.bitwiseXOR(F.when((j == 0) | ((j == step["i"]) & ~has_bit), flip).otherwise(0)))

    def xor_all(x: Column) -> Column:
        return F.aggregate(x, F.lit(0), lambda a, v: a.bitwiseXOR(v))

    def fix(a: Column, step: Column) -> Column:
        return F.when((step["i"] == 0) & (F.col("_last").bitwiseAND(step["q"]) != 0), a.bitwiseXOR(step["q"] - 1)).otherwise(a)

    def place(a: Column, step: Column) -> Column:
        return a * 2 + F.when(F.get("_gray", step["i"]).bitwiseXOR(F.col("_fix")).bitwiseAND(step["q"]) != 0, 1).otherwise(0)

    turned = F.aggregate(steps(1), F.array(*axes), turn) if bits > 1 else F.array(*axes)
    return (
        cells.withColumn("_turned", turned)
        .withColumn("_gray", F.transform("_turned", lambda v, i: xor_all(F.slice("_turned", F.lit(1), i + 1))))
        .withColumn("_last", xor_all(F.col("_turned")))
        .withColumn("_fix", F.aggregate(steps(1), F.lit(0), fix) if bits > 1 else F.lit(0))
        .withColumn(name, F.aggregate(steps(0), F.lit(0).cast("long"), place))
        .drop("_turned", "_gray", "_last", "_fix")
    )


def _text_cuts(docs: DataFrame, name: str, parts: int) -> list[str]:
    """The values of a text column, in code point order, at which another of ``parts`` equal shares of the rows is full."""
    counts = docs.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = checkpointed(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    before = counts.groupBy("part").agg(F.sum("n").alias("own")).select(
        "part", (F.sum("own").over(Window.partitionBy().orderBy("part")) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy()).alias("total"),
    )
    summed = counts.withColumn("upto", F.sum("n").over(Window.partitionBy("part").orderBy("value"))).join(F.broadcast(before), "part")
    full = summed.where(f"(before + upto) * {parts} div total > (before + upto - n) * {parts} div total")
    return [r["value"] for r in full.select("value").collect()]


def _axes(docs: DataFrame, dims: tuple[str, ...], bits: int) -> list[Column]:
    """Each metadata column as an integer below 2**bits that keeps its order.

    The cuts are quantiles over all rows, approximate ones for numbers. Texts are compared whole. A null is 0.
    """
    parts = 1 << bits
    texts = [d for d in dims if dict(docs.dtypes)[d] == "string"]
    numbers = {d: F.col(d).cast("double") for d in dims if d not in texts}
    cuts = {d: _text_cuts(docs, d, parts) for d in texts}
    if numbers:
        shares = [i / parts for i in range(1, parts)]
        cuts |= docs.agg(*[F.percentile_approx(x, shares).alias(d) for d, x in numbers.items()]).first().asDict()
    return [
        reduce(lambda a, b: a + b, [F.when(numbers.get(d, F.col(d)) > cut, 1).otherwise(0) for cut in sorted(set(cuts[d] or []))], F.lit(0))
        for d in dims
    ]


# Columns that sharding adds.
ADDED = ("curve", "shard", "slot")


def hilbert_shards(
    docs: DataFrame, shards: int, dims: tuple[str, ...] = ("lang", "source", "n_chars"), bits: int = 4,
) -> DataFrame:
    """``docs`` with ``curve``, ``shard`` and ``slot``: runs of the curve with row counts at most one apart.

    Every row gets one shard from 0 to ``shards`` - 1 and a slot that counts from
    0 within it. Rows at the same place of the curve follow ``doc_id``; rows that
    repeat an id are ordered by a hash of their values, so only fully equal rows
    may trade slots. Nulls in ``dims`` come first on their axis. Columns of the
    three names in the input are replaced. An empty input gives an empty result.

    Only counts per cell of the grid (at most 2 ** (bits * dims)) and per piece of
    a crowded cell are brought together. No cell is ordered in a single task:
    its rows are spread over pieces of about ``PIECE_ROWS`` by a hash.
    """
    own = {*DOCUMENT_COLUMNS, *dims}
    whole, docs = docs, packed(docs, own)
    cell = [f"_axis_{i}" for i in range(len(dims))]
    placed = docs.withColumns(dict(zip(cell, _axes(docs, dims, bits))))
    cells = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("_rows"))
    cells = cells.select(*cell, F.ceil(F.col("_rows") / PIECE_ROWS).alias("_pieces"))
    # Saved, because Spark would otherwise test the curve for nulls on every document.
    cells = checkpointed(with_hilbert_index(checkpointed(cells), cell, bits))
    values = [f"`{c}`" if c in own else f"others.`{c}`" for c, kind in whole.dtypes if "<" not in kind and kind != "variant" and c not in ADDED]
    pieces = placed.join(F.broadcast(cells), cell).withColumn("_piece", F.pmod(F.xxhash64("doc_id"), F.col("_pieces")))
    in_order = Window.partitionBy().orderBy("curve", "_piece")
    before = pieces.groupBy("curve", "_piece").agg(F.count(F.lit(1)).alias("_rows")).select(
        "curve", "_piece",
        (F.sum("_rows").over(in_order) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_all"),
    )
    within = Window.partitionBy("curve", "_piece").orderBy("doc_id", F.xxhash64(*values))
    rank = F.col("_before") + F.col("_local") - 1
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    dealt = (
        pieces.withColumn("_local", F.row_number().over(within))
        .join(F.broadcast(before), ["curve", "_piece"])
        .withColumn("_rank", rank)
        .withColumn("shard", F.expr(f"cast(_rank * {shards} div _all as int)"))
        .withColumn("slot", F.col("_rank") - first)
    )
    return unpacked(dealt, whole, *ADDED, own=own)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
    )
    return hilbert_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
