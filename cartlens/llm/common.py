"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cartlens
from cartlens.session import ensure_work_dir

LIBRARY_HOME = os.path.dirname(os.path.dirname(os.path.abspath(cartlens.__file__)))

# A side of a join with at most this many narrow rows is broadcast after it was counted.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` in ``data_dir``.

    Also lets Python workers import the library from where the driver has it, for
    sessions in which it isn't installed on every machine but on a shared path.
    """
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if LIBRARY_HOME not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, LIBRARY_HOME]))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the shared work folder and read back.

    Used where several steps read the same costly rows. The files outlive lost
    executors, and Parquet keeps them close to the size of the input.
    """
    path = f"{ensure_work_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved in the session's checkpoint folder, with its lineage cut."""
    ensure_work_dir(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``limit`` rows, else as it is.

    The rows are counted first, so a side that has grown too large goes through
    a shuffled join instead.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


# The columns of documents that operators read; tables may have any others beside them.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _column(name: str, own: Collection[str]) -> Column:
    return F.col(f"`{name}`" if name in own else f"others.`{name}`").alias(name)


def packed(docs: DataFrame, own: Collection[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """``docs`` with all columns but ``own`` in a struct ``others``, where their names can't clash with those of a step."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in own]
    return docs.select(*[c for c in docs.columns if c in own], (F.struct(*rest) if rest else F.lit(None)).alias("others"))


def unpacked(found: DataFrame, docs: DataFrame, *added: str, own: Collection[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """``found``, which stems from ``packed(docs)``, with the columns of ``docs`` as they were, then the ``added`` ones.

    An added column takes the place of one with the same name.
    """
    return found.select(*[_column(c, own) for c in docs.columns if c not in added], *added)


def text_key(text: Column) -> Column:
    """A number that tells texts under the same document id apart."""
    return F.xxhash64(text)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns labels from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def run_begins(starts: Column, width: int) -> Column:
    """First positions of the runs that windows of ``width`` at sorted ``starts`` cover."""
    return F.filter(starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + width))


def run_ends(starts: Column, width: int) -> Column:
    """Positions just after those runs, in the same order."""
    last = F.size(starts) - 1
    return F.transform(
        F.filter(starts, lambda s, i: (i == last) | (F.get(starts, i + 1) > s + width)), lambda s: s + width
    )
