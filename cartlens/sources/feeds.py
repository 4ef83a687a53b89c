"""Raw feeds: customers, transactions and deals, read as text.

Every feed column except the position columns is read as a string, with an
explicit schema and no type guessing, and null-like tokens become NULL. The
order of a feed is ``(batch_no, feed_line)``; all keep-first rules use it.

Feeds can be Parquet tables (the default) or headed CSV exports.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.parsing import null_if_token
from cartlens.session import ensure_work_dir

_POSITION = [
    T.StructField("feed_line", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
]


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType(_POSITION + [T.StructField(n, T.StringType()) for n in names])


CUSTOMER_FEED = _text_schema(
    ["customer_id", "first_name", "last_name", "email", "phone", "city", "state", "country", "signup_date", "segment"]
)
TRANSACTION_FEED = _text_schema(
    [
        "transaction_id",
        "customer_id",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "discount",
        "transaction_date",
        "deal_id",
        "return_flag",
    ]
)
DEAL_FEED = _text_schema(
    ["deal_id", "deal_name", "discount_percent", "start_date", "end_date", "category", "min_purchase"]
)


def extract(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``raw`` onto ``schema`` and turn null-like tokens into NULL."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = null_if_token(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def spread(df: DataFrame, key: str = "feed_line") -> DataFrame:
    """Hash-distribute ``df`` over the session's parallelism when its scan has far fewer splits.

    A feed written as one large file or row group is read by a single task;
    parsing then runs on one core. Hashing the unique feed position spreads the
    rows evenly and deterministically. Inputs with splits for at least half of the cores
    are left alone, so a large feed is not shuffled for nothing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)


# Columns that an export may leave out.
OPTIONAL = ("phone", "deal_id")


def read_export(spark: SparkSession, path: str, schema: T.StructType, batch_no: int = 1) -> DataFrame:
    """Read one feed from headed comma-separated files, matching columns by name.

    Cells may be quoted, with quotes doubled and line breaks inside; backslashes are
    plain text, and every cell is read as text. Columns that ``schema`` doesn't know are ignored; a
    missing one is an error, but for those in ``OPTIONAL``, which read as NULL (the deal feed needs its ``deal_id``).
    Without position columns of its own, an export is batch ``batch_no`` and its
    lines count from 1 in the order of the records, files by name.
    """
    raw = (
        spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .option("enforceSchema", False)
        .csv(path)
    )
    wanted = [f.name for f in schema.fields if f not in _POSITION]
    may_lack = OPTIONAL if "transaction_id" in wanted or "customer_id" in wanted else ()
    lacking = [c for c in wanted if c not in raw.columns]
    if required := [c for c in lacking if c not in may_lack]:
        raise ValueError(f"{path} has no column {', '.join(required)}")
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in lacking})
    if "feed_line" not in raw.columns:
        at = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
        # Which task reads a file may change from one scan to the next, so the numbers are saved.
        ensure_work_dir(spark)
        at = at.checkpoint()
        # One row for each file.
        files = at.groupBy("_file").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("rows")).orderBy("_file").collect()
        starts, before = [], 0
        for f in files:
            starts.append((f["_file"], before - f["first"] + 1))
            before += f["rows"]
        shift = spark.createDataFrame(starts, "_file string, _shift long")
        raw = at.join(F.broadcast(shift), "_file").withColumn("feed_line", F.col("_at") + F.col("_shift"))
    if "batch_no" not in raw.columns:
        raw = raw.withColumn("batch_no", F.lit(batch_no))
    return extract(raw, schema)


def read_feed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one feed with the all-text ``schema``, from a table or from comma-separated exports (``csv``)."""
    if fmt == "csv":
        return read_export(spark, path, schema)
    return extract(spark.read.schema(schema).format(fmt).load(path), schema)


def import_exports(spark: SparkSession, paths: dict[tuple[str, int], str]) -> DataFrame:
    """The records of several exports, given by feed (``customers``, ``transactions`` or ``deals``) and batch.

    Returns ``feed``, ``batch_no``, ``record_no`` and ``fields``, the cells in the feed's own column order.
    """
    schemas = {"customers": CUSTOMER_FEED, "transactions": TRANSACTION_FEED, "deals": DEAL_FEED}
    found = []
    for (feed, batch_no), path in paths.items():
        rows = read_export(spark, path, schemas[feed], batch_no)
        cells = F.array(*[f.name for f in schemas[feed].fields if f not in _POSITION])
        found.append(rows.select(F.lit(feed).alias("feed"), "batch_no", F.col("feed_line").alias("record_no"), cells.alias("fields")))
    return reduce(DataFrame.unionByName, found)


@dataclass(frozen=True)
class DataFile:
    """A file as it is now: path, the same as a URI (without the slashes of an empty host), and size and time of change."""

    path: str
    uri: str
    state: str


def data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Every data file at ``path``, a file or folder in any file system that Spark reads.

    Like Spark's own readers, leaves out files and folders whose names begin with ``_`` or ``.``.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top, listed, files = system.makeQualified(where).toString(), system.listFiles(where, True), []
    while listed.hasNext():
        f = listed.next()
        name = f.getPath().toString()
        if not any(part[:1] in ("_", ".") for part in name.removeprefix(top).split("/")):
            files.append(DataFile(name, f.getPath().toUri().toString().replace(":///", ":/"), f"{f.getLen()} {f.getModificationTime()}"))
    return sorted(files, key=lambda f: f.path)


@dataclass(frozen=True)
class Feeds:
    """The three feeds of one extract, already passed through ``extract``."""

    customers: DataFrame
    transactions: DataFrame
    deals: DataFrame

    def batch(self, batch_no: int) -> "Feeds":
        """Only the rows delivered by load batch ``batch_no``."""
        only = F.col("batch_no") == F.lit(batch_no)
        return Feeds(self.customers.filter(only), self.transactions.filter(only), self.deals.filter(only))

    def batch_numbers(self) -> list[int]:
        """The load batches present in any feed, ascending (a handful of values)."""
        nums = (
            self.customers.select("batch_no")
            .union(self.transactions.select("batch_no"))
            .union(self.deals.select("batch_no"))
            .distinct()
            .collect()
        )
        return sorted(r[0] for r in nums if r[0] is not None)


def read_feeds(
    spark: SparkSession,
    customers_path: str,
    transactions_path: str,
    deals_path: str,
    fmt: str = "parquet",
) -> Feeds:
    """Read the three feeds of an extract."""
    return Feeds(
        read_feed(spark, customers_path, CUSTOMER_FEED, fmt),
        read_feed(spark, transactions_path, TRANSACTION_FEED, fmt),
        read_feed(spark, deals_path, DEAL_FEED, fmt),
    )
