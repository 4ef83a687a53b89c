"""How the words of each source differ from those of the other sources in its language.

Each term that is common in a language has a smoothed share in every source. Two
shares p and q are apart by (p - q)^2 / (p + q), a triangular divergence. A share
depends only on how often the term occurs in the source, its count level. So a
block of terms is written as an indicator matrix with a column for each pair of a
source and a count level, and the product of the matrix's transpose with itself
holds every joint table of two sources at once: how many terms have one level here
and another one there. Each cell is priced once and multiplied by its count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, sized, staged

MIN_DOCS = 10
TOP_TERMS = 10
# Shares are whole numbers of parts of this size.
PARTS = 1_000_000_000
# Terms in one indicator matrix, and columns of it that one product takes on each side.
BLOCK_TERMS = 128
BLOCK_COLUMNS = 4_096
# Different terms that a task counts before it passes the counts on.
HELD_TERMS = 500_000

# A-Z become lower case, other ASCII characters but letters become blanks.
_LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, docs) in held.items():
            n = len(found)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                       pa.array(found.values(), pa.int64()), pa.array([docs[t] for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            found, docs = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(_LETTERS).split()
            found.update(terms)
            docs.update(set(terms))
        if sum(len(found) for found, _ in held.values()) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def common_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``term``, its ``total`` and ``counts`` by source, for terms in at least ``min_docs`` documents of ``lang``."""
    rows = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    parts = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # All counts of a term meet in one partition, at most a few rows from each task.
    by_source = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return by_term.where(F.col("docs") >= min_docs).drop("docs")


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def joint_prices(counts: np.ndarray, sizes: list[int], n_terms: int) -> dict[tuple[int, int], int]:
    """The summed divergence of each pair of sources over a block of terms.

    ``counts`` has a row for each term and a column for each source, ``sizes`` the
    occurrences of all terms in each source. Pairs run from the smaller column to the larger.
    """
    n, sources = counts.shape
    owner, shares, level = [], [], np.zeros(counts.shape, np.int64)
    for s in range(sources):
        levels, place = np.unique(counts[:, s], return_inverse=True)
        level[:, s] = place + len(owner)
        owner += [s] * len(levels)
        shares += [1 + PARTS * (int(c) + 2) // (sizes[s] + 2 * n_terms) for c in levels]
    owner, shares = np.array(owner), np.array(shares, np.int64)

    def indicators(begin: int) -> np.ndarray:
        width = min(BLOCK_COLUMNS, len(owner) - begin)
        row, source = np.nonzero((level >= begin) & (level < begin + width))
        out = np.zeros((n, width), np.float32)
        out[row, level[row, source] - begin] = 1
        return out

    total = np.zeros((sources, sources), np.int64)
    for a in range(0, len(owner), BLOCK_COLUMNS):
        left = indicators(a)
        for b in range(a, len(owner), BLOCK_COLUMNS):
            # Sums of at most BLOCK_TERMS ones are exact in this type.
            joint = left.T @ (left if a == b else indicators(b))
            i, j = np.nonzero(joint)
            times = joint[i, j].astype(np.int64)
            i, j = i + a, j + b
            above = owner[i] < owner[j]
            i, j = i[above], j[above]
            np.add.at(total, (owner[i], owner[j]), _price(shares[i], shares[j]) * times[above])
    return {(a, b): int(total[a, b]) for a in range(sources) for b in range(a + 1, sources)}


def _share(count: Column, size: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in parts of ``PARTS``, in exact whole numbers."""
    wide = "decimal(38,0)"
    part = F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)"), (size + 2 * n_terms).cast(wide))
    return part.cast("long") + 1


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from the others, and the terms that set it apart.

    The result has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row for every other
    source of the language, with the divergence summed over its common terms. Part
    ``term`` has the ``top`` terms with the largest divergence between the source and
    the whole language, of those that the source uses more. Larger values come
    first, then smaller items.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. Null
    texts, languages and sources count as empty ones. A source without common terms
    still has its pairs. Repeated rows count as often as they come.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = staged(common_terms(docs, min_docs))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_size"))
    spread = terms.select("lang", "term", "total", F.explode("counts").alias("c")).select("lang", "term", "total", "c.source", "c.n")
    sizes = spread.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = staged(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "n_terms", "lang_size")))
    )

    # The result has a row for every pair of these, so there are few enough for one machine.
    known: dict[str, list] = {}
    for g in groups.orderBy("lang", "source").collect():
        known.setdefault(g["lang"], []).append(g)

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {lang: {g["source"]: i for i, g in enumerate(gs)} for lang, gs in known.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                gs, at = known[lang], places[lang]
                for begin in range(0, len(rows), BLOCK_TERMS):
                    block = rows["counts"].iloc[begin : begin + BLOCK_TERMS]
                    counts = np.zeros((len(block), len(gs)), np.int64)
                    for i, own in enumerate(block):
                        for c in own:
                            counts[i, at[c["source"]]] = c["n"]
                    found = joint_prices(counts, [g["size"] for g in gs], gs[0]["n_terms"])
                    yield pd.DataFrame([(lang, gs[a]["source"], gs[b]["source"], v) for (a, b), v in found.items()],
                                       columns=["lang", "source", "item", "value"])

    # Terms of like frequency share most of their count levels, which keeps the matrices narrow.
    ordered = terms.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total")
    half = ordered.select("lang", "counts").mapInPandas(price, "lang string, source string, item string, value long")
    half = staged(half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = half.union(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    own = groups.select("lang", "source")
    pairs = own.join(own.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p, q = _share(F.col("n"), F.col("size"), F.col("n_terms")), _share(F.col("total"), F.col("lang_size"), F.col("n_terms"))
    shares = spread.join(sized(groups), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    apart = shares.where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div (p + q) as value")
    apart = apart.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"rank": F.row_number().over(by_value), "part": F.lit("pair")})
    return pairs.select(*columns).union(apart.withColumn("part", F.lit("term")).select(*columns))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of the sources of all documents, language by language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
