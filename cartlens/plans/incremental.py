"""Add newly arrived feed batches to a loaded warehouse, without touching the old ones.

The warehouse keeps two records beside its tables. One holds, for each feed file, its
size and time of change and what it delivers: rows and a digest per batch. A file
that is still the same is not opened again. The other holds what each batch was
loaded from and what it added. It is written in the same commit as the batch, so
a stopped run leaves no batch half recorded. Digests add up, so it makes no difference
over how many files a batch is spread, or in which order its lines are stored.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.plans.etl import load_batch
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, Feeds, data_files, extract
from cartlens.sources.warehouse import MONEY, Warehouse, reset_tables

SCHEMAS = {"customers": CUSTOMER_FEED, "transactions": TRANSACTION_FEED, "deals": DEAL_FEED}


def _record(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_CONTENT = {"n_rows": T.LongType(), "digest": T.DecimalType(38, 0)}
_ADDED = {"added_rows": T.LongType(), "added_revenue": MONEY}
_BATCH = {"feed": T.StringType(), "batch_no": T.IntegerType()}
FEED_FILES, FILE_RECORD = "feed_files", _record(**_BATCH, file=T.StringType(), state=T.StringType(), **_CONTENT)
FEED_BATCHES, BATCH_RECORD = "feed_batches", _record(**_BATCH, **_CONTENT, **_ADDED)
REPORT = _record(**_BATCH, status=T.StringType(), **_ADDED)


def _raw(spark: SparkSession, feed: str, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[feed])
    return reader.parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[feed])


def file_contents(spark: SparkSession, feed: str, paths: list[str]) -> DataFrame:
    """Rows and digest of each batch in each of the files at ``paths``.

    The digest sums a hash of every cell of a row, and of which cells are missing.
    """
    names = [f.name for f in SCHEMAS[feed].fields]
    line = F.xxhash64(*names, *[F.col(c).isNull() for c in names])
    rows = _raw(spark, feed, paths).where("batch_no is not null").select("batch_no", F.col("_metadata.file_path").alias("file"), line.alias("line"))
    # Both halves of the hashes are summed as plain integers; decimals would take most of the time.
    upper, lower = F.sum(F.shiftright("line", 32)), F.sum(F.col("line").bitwiseAND(F.lit(2**32 - 1)))
    digest = upper.cast("decimal(20,0)") * F.lit(2**32).cast("decimal(10,0)") + lower.cast("decimal(20,0)")
    return rows.groupBy("file", "batch_no").agg(F.count(F.lit(1)).alias("n_rows"), digest.cast("decimal(38,0)").alias("digest"))


def _files_now(wh: Warehouse, paths: dict[str, str]) -> list[tuple]:
    """A ``FILE_RECORD`` row for each batch in each feed file as it is now. Only new and changed files are read."""
    spark, found, opened = wh.spark, [], False
    # One row for each file and batch.
    known = defaultdict(list)
    for r in wh.catalog.read_or_empty(FEED_FILES, FILE_RECORD).collect():
        known[r["feed"], r["file"], r["state"]].append(tuple(r))
    for feed, path in paths.items():
        files = data_files(spark, path)
        fresh = {f.uri: f for f in files if not known[feed, f.path, f.state]}
        found += [row for f in files for row in known[feed, f.path, f.state]]
        if fresh:
            opened = True
            for r in file_contents(spark, feed, [f.path for f in fresh.values()]).collect():
                f = fresh[r["file"].replace(":///", ":/")]
                found.append((feed, r["batch_no"], f.path, f.state, r["n_rows"], r["digest"]))
    if opened:
        wh.catalog.commit(wh.catalog.last_step() + 1, "feed-files", {FEED_FILES: (spark.createDataFrame(found, FILE_RECORD).coalesce(1), "replace")})
    return found


def _added(wh: Warehouse, facts: DataFrame, dims: dict[str, DataFrame]) -> dict[str, tuple]:
    """How many rows a load adds to the facts and to the dimensions of customers and deals, and the revenue of those facts."""
    def size(feed: str, rows: DataFrame, sign: int) -> DataFrame:
        return rows.agg(F.lit(feed).alias("feed"), (F.count(F.lit(1)) * sign).alias("n"), F.lit(None).cast(MONEY).alias("revenue"))

    parts = [facts.agg(F.lit("transactions").alias("feed"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("revenue"))]
    for feed, table in (("customers", "dim_customers"), ("deals", "dim_deals")):
        parts += [size(feed, dims[table], 1), size(feed, wh.table(table), -1)]
    rows = reduce(DataFrame.union, parts).groupBy("feed").agg(F.sum("n").alias("n"), F.max("revenue").alias("revenue")).collect()
    return {r["feed"]: (r["n"], r["revenue"]) for r in rows}


def load_new_batches(
    spark: SparkSession, paths: dict[str, str], root: str, preload_products: DataFrame, preload_deals: DataFrame, run_ts: dt.datetime,
) -> DataFrame:
    """Load the batches that the warehouse at ``root`` has never loaded, and report on all batches in the feeds.

    ``paths`` names the file or folder of ``customers``, ``transactions`` and ``deals``. A folder
    without a warehouse is reset first. Batches are loaded in ascending order, each from its own files. Stored rows of old batches stay
    as they are, also when the feed holds something else for them now.

    The report has a row for each feed and batch: ``status`` (``new`` if this run loaded it,
    ``changed`` if any cell or row differs from what was loaded, else ``unchanged``), ``added_rows`` (ids
    that the batch added to the customers, facts or deals when it was loaded) and, for transactions,
    ``added_revenue``. A batch that was loaded without a record counts as changed.
    """
    wh = Warehouse(spark, root)
    if wh.catalog.labels_since("reset") is None:
        wh = reset_tables(spark, root, preload_products, preload_deals, run_ts)
    content, sources = defaultdict(lambda: (0, 0)), defaultdict(list)
    for feed, batch_no, file, _, n, digest in _files_now(wh, paths):
        rows, total = content[feed, batch_no]
        content[feed, batch_no] = rows + n, total + digest
        sources[feed, batch_no].append(file)

    done = wh.catalog.labels_since("reset")
    new = sorted({b for _, b in content if f"batch-{b}" not in done})
    for batch_no in new:
        feeds = Feeds(*(extract(_raw(spark, feed, sources[feed, batch_no]), schema) for feed, schema in SCHEMAS.items()))

        def recorded(wh: Warehouse, facts: DataFrame, dims: dict[str, DataFrame], batch_no: int = batch_no) -> dict:
            added = _added(wh, facts, dims)
            rows = [(feed, batch_no, *content[feed, batch_no], *added[feed]) for feed in SCHEMAS if (feed, batch_no) in content]
            return {FEED_BATCHES: (spark.createDataFrame(rows, BATCH_RECORD).coalesce(1), "append")}

        load_batch(wh, feeds, batch_no, wh.catalog.last_step() + 1, run_ts, derived=recorded)

    loaded = {(r["feed"], r["batch_no"]): r for r in wh.catalog.read_or_empty(FEED_BATCHES, BATCH_RECORD).collect()}
    report = []
    for feed, batch_no in sorted(content):
        then = loaded.get((feed, batch_no))
        same = then is not None and (then["n_rows"], then["digest"]) == content[feed, batch_no]
        status = "new" if batch_no in new else "unchanged" if same else "changed"
        report.append((feed, batch_no, status, *((then["added_rows"], then["added_revenue"]) if then else (0, Decimal(0) if feed == "transactions" else None))))
    return spark.createDataFrame(report, REPORT)


def follows_feeds(wh: Warehouse, report: DataFrame) -> bool:
    """Whether the warehouse holds just the batches of ``report``, none of which has changed since it was loaded."""
    # One row for each feed and batch.
    now = {(r["feed"], r["batch_no"]) for r in report.collect() if r["status"] != "changed"}
    return now == {(r["feed"], r["batch_no"]) for r in wh.catalog.read_or_empty(FEED_BATCHES, BATCH_RECORD).collect()} and report.count() == len(now)
