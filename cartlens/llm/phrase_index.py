"""Benchmark passages in training documents, found through a positional index.

The words of all documents are stored once with their positions. For every
window of a benchmark item the two terms that are rarest in the documents are
looked up; their positions, less their offsets in the item, must meet in one
alignment of document and item. Only these alignments are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.common import packed, read_table, run_begins, run_ends, sized, staged, text_key, unpacked

WINDOW_WORDS = 13

# ASCII characters other than digits and letters part words; A-Z are lower-cased.
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = "".join(chr(c) for c in range(1, 128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for a null."""
    plain = F.translate(F.translate(text, "\x00", " "), _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS))
    return F.coalesce(F.filter(F.split(plain, " "), lambda w: w != ""), F.array().cast("array<string>"))


def word_index(docs: DataFrame) -> DataFrame:
    """The stored positional index: ``doc_id``, ``key`` of the text, ``n_words`` and ``words`` by position."""
    found = docs.select("doc_id", text_key(F.col("text")).alias("key"), words(F.col("text")).alias("words"))
    return staged(found.select("doc_id", "key", F.size("words").alias("n_words"), "words"))


def _anchors(index: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """``item``, ``word`` and ``offset`` of the two rarest terms of every window."""
    terms = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word"))
    wanted = sized(terms.select("word").distinct())
    seen = index.select(F.explode("words").alias("word")).join(wanted, "word", "left_semi")
    counts = seen.groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    ranked = terms.join(counts, "word", "left").withColumn(
        "term", F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "offset", "word")
    )
    ahead = Window.partitionBy("item").orderBy("offset").rowsBetween(0, width - 1)
    rarest = F.slice(F.sort_array(F.collect_list("term").over(ahead)), 1, 2)
    starts = (F.col("offset") == 0) | (F.col("offset") <= F.col("n") - width)
    picked = ranked.withColumn("rarest", rarest).where(starts).select("item", F.explode("rarest").alias("term"))
    return picked.select("item", "term.word", "term.offset").distinct()


def find_passages(index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Where windows of ``width`` consecutive item words occur in the indexed documents.

    ``items`` has ``item_id`` and ``text``; an item of fewer words is one window,
    one without words has none. Returns a row for each run of document words that
    windows cover: ``doc_id``, ``key``, ``item_id``, ``begin``, ``end`` (exclusive)
    and ``kind``, which is ``phrase``. With ``slop`` above 0 there are also rows of
    kind ``near``: the words of a window all lie within its place widened by
    ``slop`` words on both sides, in any order, its two rarest terms in place.

    Repeated item ids with different texts are matched by each text; repeated
    rows count once.
    """
    items = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = staged(items.withColumn("item", F.xxhash64("item_id", "words")))
    anchors = sized(_anchors(index, items, width))
    postings = index.select("doc_id", "key", F.posexplode("words").alias("at", "word")).join(anchors, "word")
    aligned = postings.groupBy("doc_id", "key", "item", (F.col("at") - F.col("offset")).alias("shift")).agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    single = F.size("item_words") == 1
    to_compare = (
        aligned.join(sized(items.select("item", "item_id", F.col("words").alias("item_words"))), "item")
        .where((F.col("lo") < F.col("hi")) | single)
        .select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), "item_id", "item_words", "shift")
    )
    to_compare = sized(staged(to_compare))
    pairs = index.join(to_compare, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key")))

    length = F.least(F.lit(width), F.size("item_words"))
    first = F.greatest(F.lit(0), -F.col("shift"))
    last = F.least(F.size("item_words"), F.col("n_words") - F.col("shift")) - length
    offsets = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))

    def window(offset: Column) -> Column:
        return F.slice("item_words", offset + 1, length)

    def same(offset: Column) -> Column:
        return window(offset) == F.slice("words", offset + F.col("shift") + 1, length)

    def nearby(offset: Column) -> Column:
        begin = F.greatest(F.lit(0), offset + F.col("shift") - slop)
        end = offset + F.col("shift") + length + slop
        return ~same(offset) & (F.size(F.array_except(window(offset), F.slice("words", begin + 1, end - begin))) == 0)

    kinds = {"phrase": same} | ({"near": nearby} if slop else {})
    matched = pairs.select(
        "doc_id", "key", "item_id", length.alias("length"),
        F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.transform(F.filter(offsets, test), lambda o: o + F.col("shift")).alias("starts"))
            for kind, test in kinds.items()
        ])).alias("found"),
    )
    # run_begins takes one width for all rows; a short item has one window, whose run it also gives.
    runs = F.when(
        F.col("length") == width,
        F.arrays_zip(run_begins(F.col("found.starts"), width).alias("begin"), run_ends(F.col("found.starts"), width).alias("end")),
    ).otherwise(F.transform("found.starts", lambda s: F.struct(s.alias("begin"), (s + F.col("length")).alias("end"))))
    return matched.select("doc_id", "key", "item_id", "found.kind", F.explode(runs).alias("run")).select(
        "doc_id", "key", "item_id", "run.begin", "run.end", "kind"
    )


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """How much of each document stems from benchmark items.

    Returns ``doc_id``, ``key`` (a hash of the text), ``n_words``, ``n_hit`` (words
    inside any occurrence of an item's window), ``item_ids`` (those items as sorted
    strings) and ``contaminated``: at least ``percent`` of the words are hit, and
    at least one. A null or empty text has no words and is clean. Null item ids
    count for hits but aren't listed. Rows that repeat both id and text each
    get the same figures. Without items every document is clean.
    """
    index = word_index(docs)
    runs = find_passages(index, items, width).groupBy("doc_id", "key", "begin", "end").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("ids")
    )
    earlier = Window.partitionBy("doc_id", "key").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", reached))
    hits = (
        runs.withColumn("fresh", fresh)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"))
        .agg(F.sum("fresh").alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    )
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    return (
        index.select("doc_id", "key", F.col("n_words").cast("long").alias("n_words"))
        .join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key")), "left")
        .select(
            "doc_id", "key", "n_words", n_hit.alias("n_hit"),
            F.coalesce("ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones.

    Null and empty texts stay. Rows that repeat id and text stay or go together. All columns are
    returned as they are, whatever their names.
    """
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (text_key(F.col("text")) == F.col("_key"))
    return unpacked(packed(docs).join(sized(staged(bad)), same, "left_anti"), docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
