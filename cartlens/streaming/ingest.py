"""Structured Streaming loads: facts, customer upserts and running totals.

A feed is read with ``readStream``, and every micro-batch is handled with
``foreachBatch``. A feed batch may arrive in any number of files: these are
noted as they come, and the batch is loaded from them whole, with the operators of the batch
load. So a file has to stay in its place until its batches are loaded. A stream that goes on loads a batch once a later one has begun. One that stops when it has
read everything there is loads the batches after that, so files may then come in any order.
It is cleaned against the customer and deal rows of the same batch, which serve
as static reference data.

Exactly-once: every change lands in one commit of the stream's own folder. Files
are committed under the epoch that brought them, a load under its feed batch.
When Spark replays an epoch after a stop, the label is already committed and the
files are skipped; Spark's own checkpoint keeps the source offsets.

Running totals (monthly revenue, per-buyer recency/frequency/spend) are merged
from each load's new facts into the previous totals and written in the
same commit as those facts, so a total never counts a fact twice or misses one.
Late lines dated in earlier months simply add to those months' totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators import cleaning, dimensions, kpis, rfm
from cartlens.plans import etl
from cartlens.sources.feeds import CUSTOMER_FEED, TRANSACTION_FEED, Feeds, extract
from cartlens.sources.warehouse import DIM_CUSTOMERS, Warehouse, reset_tables

ARRIVED = "arrived_files"
MONTHLY_STATE = "monthly_totals"
BUYER_STATE = "buyer_totals"

# One row for each file and the feed batches in it.
ARRIVED_FILES = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("batch_no", T.IntegerType()), T.StructField("epoch", T.IntegerType())]
)
MONTHLY_STATE_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
     T.StructField("cents", T.LongType()), T.StructField("orders", T.LongType())]
)
BUYER_STATE_SCHEMA = T.StructType(
    [T.StructField("customer_key", T.LongType()), T.StructField("last_purchase_date", T.DateType()),
     T.StructField("frequency", T.LongType()), T.StructField("cents", T.LongType())]
)


def _file() -> Column:
    """The file that holds a row, as a URI without the slashes of an empty host, which only some readers write."""
    return F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))


def _read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    return raw.select("batch_no", _file().alias("file"))


def _merge_monthly(wh: Warehouse, facts: DataFrame, dims: dict) -> dict:
    dates = dims["dim_dates"].select("date_key", "year", "month")
    delta = (
        facts.filter(~F.col("return_flag"))
        .join(dates, "date_key", "inner")
        .groupBy("year", "month")
        .agg(F.sum(kpis.cents(F.col("net_amount"))).alias("d_cents"), F.count(F.lit(1)).alias("d_orders"))
    )
    prev = wh.catalog.read_or_empty(MONTHLY_STATE, MONTHLY_STATE_SCHEMA)
    merged = prev.join(delta, ["year", "month"], "full_outer").select(
        "year", "month",
        (F.coalesce(F.col("cents"), F.lit(0)) + F.coalesce(F.col("d_cents"), F.lit(0))).cast("long").alias("cents"),
        (F.coalesce(F.col("orders"), F.lit(0)) + F.coalesce(F.col("d_orders"), F.lit(0))).cast("long").alias("orders"),
    )
    return {MONTHLY_STATE: (merged, "replace")}


def _merge_buyers(wh: Warehouse, facts: DataFrame, dims: dict) -> dict:
    dates = dims["dim_dates"].select("date_key", F.col("full_date").alias("sale_date"))
    delta = (
        facts.filter(~F.col("return_flag"))
        .join(dates, "date_key", "inner")
        .groupBy("customer_key")
        .agg(
            F.max("sale_date").alias("d_last"),
            F.count(F.lit(1)).alias("d_freq"),
            F.sum(kpis.cents(F.col("net_amount"))).alias("d_cents"),
        )
    )
    prev = wh.catalog.read_or_empty(BUYER_STATE, BUYER_STATE_SCHEMA)
    merged = prev.join(delta, "customer_key", "full_outer").select(
        "customer_key",
        F.greatest(F.col("last_purchase_date"), F.col("d_last")).alias("last_purchase_date"),
        (F.coalesce(F.col("frequency"), F.lit(0)) + F.coalesce(F.col("d_freq"), F.lit(0))).cast("long").alias("frequency"),
        (F.coalesce(F.col("cents"), F.lit(0)) + F.coalesce(F.col("d_cents"), F.lit(0))).cast("long").alias("cents"),
    )
    return {BUYER_STATE: (merged, "replace")}


def _both_totals(wh: Warehouse, facts: DataFrame, dims: dict) -> dict:
    out = _merge_monthly(wh, facts, dims)
    out.update(_merge_buyers(wh, facts, dims))
    return out


class FeedStream:
    """Streams a feed whose lines come in batch order, and loads each batch once, whole.

    ``source`` is a folder or glob of Parquet files. Lines that come after their
    batch was loaded are a load of their own, as a resent line would be.
    ``fail_after`` stops the process after that many loads, to exercise restarts.
    """

    schema: T.StructType

    def __init__(self, spark: SparkSession, source: str, checkpoint_dir: str, run_ts: dt.datetime,
                 files_per_trigger: int = 1_000, fail_after: int | None = None):
        self.spark = spark
        self.source = source
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.run_ts = run_ts
        self.files_per_trigger = files_per_trigger
        self.fail_after = fail_after
        self._done = 0

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.checkpoint_dir}/state")

    def _load(self, wh: Warehouse, lines: DataFrame, earlier: DataFrame, batch_no: int, label: str) -> None:
        """Apply ``lines`` of a feed batch in one commit named ``label``; ``earlier`` ones of it are loaded already."""
        raise NotImplementedError

    def _epochs(self, wh: Warehouse, kind: str) -> dict[int, int]:
        """The last epoch of which lines of each feed batch have ``arrived`` or been ``loaded``."""
        last: dict[int, int] = {}
        for label in wh.catalog.committed_labels():
            name, *numbers = label.split("-")
            if name == kind:
                epoch, *batches = map(int, numbers)
                last |= {b: max(epoch, last.get(b, -1)) for b in batches}
        return last

    def _keep(self, arrived: DataFrame, epoch: int) -> None:
        """Note the files that an epoch brought, unless an earlier run has done so."""
        cat = self.warehouse().catalog
        if not any(label.startswith(f"arrived-{epoch}-") for label in cat.committed_labels()):
            found = arrived.where("batch_no is not null").distinct().select("file", "batch_no", F.lit(epoch).alias("epoch"))
            name, version, kept = cat.stage(ARRIVED, found.coalesce(1), ARRIVED_FILES)
            # A micro-batch carries a handful of feed batches.
            batches = sorted(r[0] for r in kept.select("batch_no").distinct().collect())
            cat.commit_staged(cat.last_step() + 1, "-".join(map(str, ["arrived", epoch, *batches])), [(name, version, "append")])

    def _receive(self, arrived: DataFrame, epoch: int) -> None:
        self._keep(arrived, epoch)
        self._load_complete()

    def _lines(self, files: list[str], batch_no: int) -> DataFrame:
        """The lines of a feed batch in ``files`` of the source. No other file is read; a missing one is an error."""
        if not files:
            return self.spark.createDataFrame([], self.schema)
        raw = self.spark.read.schema(self.schema).parquet(self.source)
        if gone := set(files) - {f.replace(":///", ":/") for f in raw.inputFiles()}:
            raise FileNotFoundError(f"removed before batch {batch_no} was loaded: {', '.join(sorted(gone))}")
        return extract(raw.where(_file().isin(files) & (F.col("batch_no") == batch_no)), self.schema)

    def _load_complete(self, ended: bool = False) -> None:
        """Load the batches after which another one has begun, and with ``ended`` the last one too."""
        wh = self.warehouse()
        arrived, loaded = self._epochs(wh, "arrived"), self._epochs(wh, "loaded")
        for b in sorted(arrived):
            since = loaded.get(b, -1)
            if since >= arrived[b] or (b == max(arrived) and not ended):
                continue
            files = wh.catalog.read(ARRIVED, ARRIVED_FILES).where(F.col("batch_no") == b).collect()
            lines, earlier = (self._lines([f["file"] for f in files if (f["epoch"] > since) == new], b) for new in (True, False))
            self._load(wh, lines, earlier, b, f"loaded-{arrived[b]}-{b}")
            self._done += 1
            if self._done == self.fail_after:
                raise RuntimeError("stopped on request after a committed load")

    def start(self, available_now: bool = True) -> StreamingQuery:
        return self._start(self._receive, available_now)

    def _start(self, receive: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
        stream = _read_stream(self.spark, self.source, self.schema, self.files_per_trigger)
        writer = stream.writeStream.foreachBatch(receive).option("checkpointLocation", f"{self.checkpoint_dir}/offsets")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def run(self) -> None:
        """Process everything available, then stop. Each batch is loaded once, in whatever order its files are read."""
        self._start(self._keep, available_now=True).awaitTermination()
        self._load_complete(ended=True)


class TransactionStream(FeedStream):
    """Streams the transaction feed into a warehouse kept under ``checkpoint_dir``.

    ``reference`` holds the customer and deal feed rows (extracted); those of a
    line's batch are the reference data for that line.
    """

    schema = TRANSACTION_FEED

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        reference: Feeds,
        preload_products: DataFrame,
        preload_deals: DataFrame,
        checkpoint_dir: str,
        run_ts: dt.datetime,
        files_per_trigger: int = 1_000,
        fail_after: int | None = None,
    ):
        super().__init__(spark, source, checkpoint_dir, run_ts, files_per_trigger, fail_after)
        self.reference = reference
        self.preload_products = preload_products
        self.preload_deals = preload_deals

    def _keep(self, arrived: DataFrame, epoch: int) -> None:
        wh = self.warehouse()
        if wh.catalog.labels_since("reset") is None:
            reset_tables(self.spark, wh.catalog.root, self.preload_products, self.preload_deals, self.run_ts)
        super()._keep(arrived, epoch)

    def _load(self, wh: Warehouse, lines: DataFrame, earlier: DataFrame, batch_no: int, label: str) -> None:
        feeds = Feeds(self.reference.customers, lines, self.reference.deals)
        etl.load_batch(wh, feeds, batch_no, wh.catalog.last_step() + 1, self.run_ts, label=label, derived=_both_totals)

    # -- results ------------------------------------------------------------
    def facts(self) -> DataFrame:
        return etl.fact_rows(self.warehouse())

    def monthly_revenue(self) -> DataFrame:
        state = self.warehouse().catalog.read(MONTHLY_STATE, MONTHLY_STATE_SCHEMA).filter(F.col("orders") > 0)
        month_name = F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), kpis.MONTH_NAME_FORMAT)
        return state.select(
            "year", "month", month_name.alias("month_name"),
            F.concat(month_name, F.lit(" "), F.col("year").cast("string")).alias("label"),
            kpis.from_cents(F.col("cents")).alias("revenue"), F.col("orders").cast("long"),
        ).orderBy("year", "month")

    def rfm_base(self, as_of: dt.date | str = rfm.AS_OF) -> DataFrame:
        wh = self.warehouse()
        state = wh.catalog.read(BUYER_STATE, BUYER_STATE_SCHEMA).filter(F.col("frequency") > 0)
        customers = wh.dim_customers.select(
            "customer_key", "customer_id",
            rfm.full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"), "segment",
        )
        return state.join(customers, "customer_key", "inner").select(
            "customer_id", "customer_name", "segment", "last_purchase_date",
            rfm.days_before(as_of, F.col("last_purchase_date")).alias("recency_days"),
            "frequency", kpis.from_cents(F.col("cents")).alias("monetary"),
        )


class CustomerStream(FeedStream):
    """Streams the customer feed as upserts into a customer dimension under ``checkpoint_dir``."""

    schema = CUSTOMER_FEED

    def _load(self, wh: Warehouse, lines: DataFrame, earlier: DataFrame, batch_no: int, label: str) -> None:
        current = wh.catalog.read_or_empty("dim_customers", DIM_CUSTOMERS)
        # A batch keeps the first record of each id, also when a stop has split it.
        loaded = cleaning.clean_customers(earlier).select("customer_id")
        fresh = cleaning.clean_customers(lines).join(loaded, "customer_id", "left_anti").checkpoint()
        updated = dimensions.upsert_customers(current, fresh, self.run_ts)
        wh.catalog.commit(wh.catalog.last_step() + 1, label, {"dim_customers": (updated, "replace")})

    def dimension(self) -> DataFrame:
        return self.warehouse().catalog.read("dim_customers", DIM_CUSTOMERS).drop("created_at")
