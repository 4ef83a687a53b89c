"""Removal of repeated passages by windows of up to three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import packed, read_table, run_begins, run_ends, text_key, unpacked

WINDOW_LINES = 3
# Fewer lines than a window has are one too if they hold more words than this.
PASSAGE_WORDS = 50


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Each run of ``width`` consecutive lines is a window. So is a shorter run of
    more than ``passage_words`` words, and a whole text of fewer than ``width``
    lines. Of equal windows anywhere in the table, the one with the smallest
    document id and position stays; the lines that the others cover are removed,
    overlaps merged. At least one copy of every line stays: a removed line has an
    equal one earlier on.

    A null text stays null with 0 lines; a text whose lines all go becomes empty.
    Null ids come first. Rows that repeat both id and text count as one document
    and get the same result. Columns named ``n_lines`` and ``n_removed`` are replaced.

    Windows are compared by two 64-bit hashes with different seeds. A window
    that is in a third of all documents is reduced to its first place before the
    shuffle.
    """
    whole, docs = docs, packed(docs).withColumn("_key", text_key(F.col("text")))
    lines = F.split("text", "\n", -1)

    def windows_of(n: int) -> Column:
        """Position, size and hashes of the windows of ``n`` lines."""

        def counts(i: Column) -> Column:
            words = sum((F.get(F.col("_words"), i + k) for k in range(n)), F.lit(0))
            return (F.size("_lines") == n) | (words > passage_words)

        def hashed(i: Column) -> Column:
            window = [F.get(F.col("_lines"), i + k) for k in range(n)]
            return F.struct(
                i.alias("at"), F.lit(n).alias("size"),
                F.xxhash64(F.lit(1), F.lit(n), *window).alias("a"), F.xxhash64(F.lit(2), F.lit(n), *window).alias("b"),
            )

        starts = F.when(F.size("_lines") >= n, F.sequence(F.lit(0), F.size("_lines") - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts if n == width else F.filter(starts, counts), hashed)

    with_lines = docs.where(F.col("text").isNotNull()).select("doc_id", "_key", lines.alias("_lines"))
    with_words = with_lines.withColumn("_words", F.transform("_lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))))
    windows = with_words.select(
        "doc_id", "_key", F.explode(F.concat(*[windows_of(n) for n in range(1, width + 1)])).alias("_window")
    ).select("_window.a", "_window.b", F.struct("doc_id", "_key", "_window.at", "_window.size").alias("_place"))
    repeated = (
        windows.groupBy("a", "b").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    later = windows.join(repeated, ["a", "b"]).where(~F.col("_place").eqNullSafe(F.col("_first")))
    places = F.collect_set(F.struct("_place.at", "_place.size"))
    covered = later.groupBy(F.col("_place.doc_id").alias("_doc"), F.col("_place._key").alias("_doc_key")).agg(
        F.array_sort(F.array_distinct(F.flatten(
            F.transform(places, lambda p: F.sequence(p["at"], p["at"] + p["size"] - 1))
        ))).alias("_covered")
    )
    begins, ends = run_begins(F.col("_covered"), 1), run_ends(F.col("_covered"), 1)
    kept = F.flatten(
        F.zip_with(
            F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(F.size(lines))),
            lambda a, b: F.slice(lines, a + 1, b - a),
        )
    )
    joined = docs.join(covered, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_key") == F.col("_doc_key")), "left")
    changed = F.col("_covered").isNotNull()
    found = joined.select(
        *[F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else c
          for c in docs.columns if c != "_key"],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(changed, F.size("_covered")).otherwise(0).alias("n_removed"),
    )
    return unpacked(found, whole, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document or line already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
