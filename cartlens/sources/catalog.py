"""Versioned Parquet tables under one folder, with an append-only commit log.

Plain Parquet has no MERGE and no atomic replace, and a job must never overwrite
the folder it is reading. Each write therefore goes to a fresh folder
``<root>/tables/<name>/v=<version>``; only after all data of a step is written
does one small commit file appear in ``<root>/_commits``. Readers consult the
commit log, so a job stopped half way leaves only unreferenced folders behind,
and a rerun can resume from the last committed step.

A table is either *replaced* (the commit names the new version) or *appended*
(its rows are the union of the appended versions since its last replacement),
so a growing fact table is never rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class Catalog:
    """Tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, folders: Mapping[str, tuple[str, ...]] | None = None):
        self.spark = spark
        # Tables whose rows are stored in a folder for each value of some columns.
        self.folders = folders or {}
        self.root = root.rstrip("/")
        self._rows: list | None = None
        self._staged = 0

    # -- commit log ---------------------------------------------------------
    def commits(self) -> DataFrame:
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/_commits")
            )
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _commit_rows(self) -> list:
        # The log has a handful of rows per load step; it changes only through commit().
        if self._rows is None:
            self._rows = self.commits().collect()
        return self._rows

    def last_step(self) -> int:
        rows = self._commit_rows()
        return max((r.step for r in rows), default=-1)

    def committed_labels(self) -> set[str]:
        return {r.label for r in self._commit_rows()}

    def labels_since(self, label: str) -> set[str] | None:
        """Labels committed after the latest commit labelled ``label``; None if there is none."""
        rows = self._commit_rows()
        marks = [r.version for r in rows if r.label == label]
        if not marks:
            return None
        since = max(marks)
        return {r.label for r in rows if r.version > since}

    def _next_version(self) -> int:
        rows = self._commit_rows()
        return max((r.version for r in rows), default=0) + 1

    # -- data ---------------------------------------------------------------
    def table_path(self, name: str, version: int) -> str:
        return f"{self.root}/tables/{name}/v={version}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of ``name``."""
        return self._read_paths(name, schema, *[self.table_path(name, r.version) for r in self._live(name)])

    def read_labelled(self, name: str, schema: T.StructType) -> DataFrame:
        """The committed rows of ``name``, each with the ``label`` of the commit that brought it."""
        live = self._live(name)
        rows = self.spark.read.option("basePath", f"{self.root}/tables/{name}").schema(schema)
        # One row for each version of the table.
        labels = self.spark.createDataFrame([(r.version, r.label) for r in live], "v long, label string")
        found = rows.parquet(*[self.table_path(name, r.version) for r in live]).withColumn("v", F.col("v").cast("long"))
        return found.join(F.broadcast(labels), "v").select(*schema.fieldNames(), "label")

    def _live(self, name: str) -> list:
        """The commits whose versions make up ``name`` now."""
        rows = [r for r in self._commit_rows() if r.table_name == name]
        if not rows:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        rows.sort(key=lambda r: r.version)
        last_replace = max((i for i, r in enumerate(rows) if r.mode == "replace"), default=-1)
        return rows[max(last_replace, 0):]

    def parts(self, name: str) -> int:
        """How many versions make up ``name``."""
        return len(self._live(name))

    def _read_paths(self, name: str, schema: T.StructType | None, *paths: str) -> DataFrame:
        reader = self.spark.read
        if name in self.folders:
            reader = reader.option("basePath", f"{self.root}/tables/{name}")
        if schema is None:
            return reader.parquet(*paths)
        return reader.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def stage(self, name: str, frame: DataFrame, schema: T.StructType | None = None) -> tuple[str, int, DataFrame]:
        """Write ``frame`` as a new, not yet visible version of ``name``; return it read back.

        The returned frame scans the written files, so later work starts from a
        short plan and does not recompute ``frame``.
        """
        version = self._next_version() + self._staged
        self._staged += 1
        path = self.table_path(name, version)
        if folder := self.folders.get(name):
            # Adaptive execution splits a value with many rows over several files and joins small ones in a task.
            frame.hint("rebalance", *folder).write.mode("overwrite").partitionBy(*folder).parquet(path)
        else:
            frame.write.mode("overwrite").parquet(path)
        return name, version, self._read_paths(name, schema or frame.schema, path)

    def commit_staged(self, step: int, label: str, staged: list[tuple[str, int, str]]) -> None:
        """Make staged versions ``(name, version, mode)`` visible in one commit file."""
        now = dt.datetime.now().replace(microsecond=0)
        entries = [(step, label, name, v, mode, now) for name, v, mode in staged]
        first = min(v for _, v, _ in staged)
        log = self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1)
        log.write.mode("overwrite").parquet(f"{self.root}/_commits/{step:06d}-{first:08d}")
        self._rows = None
        self._staged = 0

    def commit(self, step: int, label: str, writes: Mapping[str, tuple[DataFrame, str]]) -> None:
        """Write each ``name -> (frame, mode)`` to a fresh version, then log one commit.

        ``mode`` is ``replace`` or ``append``. The commit file is written last, so
        the step becomes visible all at once.
        """
        staged = []
        for name, (frame, mode) in writes.items():
            _, version, _ = self.stage(name, frame)
            staged.append((name, version, mode))
        self.commit_staged(step, label, staged)

    def tables(self) -> list[str]:
        return sorted({r.table_name for r in self._commit_rows()})

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.read(name, schema)
        except LookupError:
            return self.spark.createDataFrame([], schema)


def with_columns_cast(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
