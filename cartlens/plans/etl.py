"""The warehouse load: reset, then one step per feed batch.

Each step cleans its batch alone (transactions are checked against that
batch's customers and deals), writes the five staging files, upserts the deal,
customer and product dimensions, appends new dates and appends facts whose
transaction id was not loaded before. All tables of a step become visible in
one commit, so a run stopped mid-way resumes at the first uncommitted batch,
and loading a batch again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.ranking import arrival_key
from cartlens.operators import cleaning, dimensions
from cartlens.operators.loaded_ids import ID_FILTERS, repeated_ids, with_new_ids
from cartlens.session import saved
from cartlens.sources.feeds import Feeds, spread
from cartlens.sources.staging import write_staging
from cartlens.sources.warehouse import (
    DAILY_SALES, ETL_COUNTS, ETL_ROW_COUNTS, FACT_ID_FILTERS, MERGE_AFTER, TABLES, Warehouse, reset_tables, slice_bits,
)


class BatchLoad:
    """The cleaned frames of one batch, computed once and reused by every table."""

    def __init__(self, feeds: Feeds):
        # Every later query of the load starts from these files and reads only the columns it needs.
        self.customers = saved(cleaning.clean_customers(feeds.customers))
        self.deals = saved(cleaning.clean_deals(feeds.deals))
        self.transactions = saved(cleaning.clean_transactions(spread(feeds.transactions), self.customers, self.deals))
        self.dates = dimensions.date_dimension(self.transactions)
        self.products = saved(dimensions.product_dimension(self.transactions))

    def bounds(self) -> dict[str, tuple]:
        """Lowest and highest arrival key and the number of rows of each cleaned frame, and the range of ``days``, in one job."""
        arrival = arrival_key(F.col("batch_no"), F.col("feed_line"))
        rows = F.count(F.lit(1)).alias("rows")
        parts = [
            frame.agg(F.lit(name).alias("frame"), F.min(arrival).alias("lo"), F.max(arrival).alias("hi"), rows)
            for name, frame in (("customers", self.customers), ("deals", self.deals),
                                ("products", self.products), ("transactions", self.transactions))
        ]
        day = F.unix_date(F.col("transaction_date")).cast("long")
        parts.append(self.transactions.agg(F.lit("days").alias("frame"), F.min(day).alias("lo"), F.max(day).alias("hi"), rows))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return {r["frame"]: (r["lo"], r["hi"], r["rows"]) for r in out.collect()}


KEYS = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_dates": "date_key",
    "dim_deals": "deal_key",
    "fact_transactions": "transaction_key",
}


def current_max_keys(wh: Warehouse) -> dict[str, int]:
    """The largest surrogate key of each keyed table, in one job."""
    parts = [wh.table(t).agg(F.lit(t).alias("t"), F.max(k).cast("long").alias("k")) for t, k in KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["t"]: int(r["k"] or 0) for r in out.collect()}


def load_batch(
    wh: Warehouse,
    feeds: Feeds,
    batch_no: int,
    step: int,
    run_ts: dt.datetime,
    staging_dir: str | None = None,
    label: str | None = None,
    derived=None,
) -> None:
    """Apply one feed batch to the warehouse as commit ``step`` (labelled ``label``).

    ``derived(wh, facts, dims)`` may return more tables, as ``name -> (frame, mode)``,
    computed from the new facts and the new dimensions; they are written in the
    same commit, so they change exactly when the facts do.
    """
    label = label or f"batch-{batch_no}"
    batch_feeds = feeds.batch(batch_no)
    cleaned = BatchLoad(batch_feeds)
    if staging_dir is not None:
        write_staging(cleaned, f"{staging_dir}/batch={batch_no}")
    found = cleaned.bounds()
    bounds = {name: (lo, hi) for name, (lo, hi, _) in found.items()}
    kept = {feed: found[feed][2] for feed in ("customers", "deals", "transactions")}
    start = current_max_keys(wh)
    cat = wh.catalog
    staged = []

    def stage(name, frame, mode, schema=None):
        staged_name, version, back = cat.stage(name, frame, schema)
        staged.append((staged_name, version, mode))
        return back

    dim_deals = stage("dim_deals", dimensions.upsert_deals(
        wh.dim_deals, cleaned.deals, run_ts, start=start["dim_deals"], bounds=bounds["deals"]
    ), "replace", TABLES["dim_deals"])
    dim_customers = stage("dim_customers", dimensions.upsert_customers(
        wh.dim_customers, cleaned.customers, run_ts, start=start["dim_customers"], bounds=bounds["customers"]
    ), "replace", TABLES["dim_customers"])
    dim_products = stage("dim_products", dimensions.upsert_products(
        wh.dim_products, cleaned.products, run_ts, start=start["dim_products"], bounds=bounds["products"]
    ), "replace", TABLES["dim_products"])
    dim_dates = stage("dim_dates", dimensions.append_dates(
        wh.dim_dates, cleaned.dates, start=start["dim_dates"], bounds=bounds["days"]
    ), "replace", TABLES["dim_dates"])
    with_product = cleaned.transactions.filter(F.col("product_id").isNotNull())
    keyed = dimensions.resolve_fact_keys(
        with_product, dim_customers, dim_products, dim_dates, dim_deals
    )
    loaded = wh.fact_transactions.select("transaction_id")
    filters = cat.read_or_empty(FACT_ID_FILTERS, ID_FILTERS)
    repeated = repeated_ids(with_product.select("transaction_id"), loaded, filters)
    first_day, last_day = bounds["days"]
    bits = slice_bits(kept["transactions"], ((last_day or 0) - (first_day or 0)) // 30 + 1)
    facts = stage("fact_transactions", dimensions.append_facts(
        wh.fact_transactions, keyed, run_ts, start=start["fact_transactions"], bounds=bounds["transactions"], repeated=repeated, bits=bits
    ), "append", TABLES["fact_transactions"])
    if cat.parts(DAILY_SALES) < MERGE_AFTER:
        stage(DAILY_SALES, dimensions.daily_sums(facts), "append")
    else:
        stage(DAILY_SALES, dimensions.daily_sums(facts, wh.daily_sales), "replace")
    stage(FACT_ID_FILTERS, with_new_ids(filters, facts.select("transaction_id"), loaded), "replace", ID_FILTERS)
    # Loading a batch again replaces its counts.
    earlier = cat.read_or_empty(ETL_COUNTS, ETL_ROW_COUNTS).where(F.col("batch_no") != batch_no)
    stage(ETL_COUNTS, earlier.unionByName(cleaning.etl_row_counts(batch_feeds, kept=kept)), "replace", ETL_ROW_COUNTS)
    if derived is not None:
        dims = {"dim_customers": dim_customers, "dim_products": dim_products, "dim_dates": dim_dates,
                "dim_deals": dim_deals}
        for name, (frame, mode) in derived(wh, facts, dims).items():
            stage(name, frame, mode)
    cat.commit_staged(step, label, staged)


def run_etl(
    spark: SparkSession,
    feeds: Feeds,
    root: str,
    preload_products: DataFrame,
    preload_deals: DataFrame,
    run_ts: dt.datetime,
    staging_dir: str | None = None,
    batches: list[int] | None = None,
) -> Warehouse:
    """Load ``feeds`` batch by batch into the warehouse at ``root``.

    A folder without a committed reset is reset first (seed products and deals
    preloaded). Batches already committed since the last reset are skipped, so
    rerunning after a stop completes the load without duplicates.
    """
    wh = Warehouse(spark, root)
    done = wh.catalog.labels_since("reset")
    if done is None:
        wh = reset_tables(spark, root, preload_products, preload_deals, run_ts)
        done = set()
    if batches is None:
        batches = feeds.batch_numbers()
    for step, batch_no in enumerate(sorted(batches), start=1):
        if f"batch-{batch_no}" in done:
            continue
        load_batch(wh, feeds, batch_no, step, run_ts, staging_dir)
    return wh


def fact_rows(wh: Warehouse) -> DataFrame:
    """The loaded facts with natural ids, as the warehouse load reports them."""
    view = dimensions.fact_view(wh)
    return view.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_date",
        "deal_id",
        "quantity",
        "unit_price",
        "discount",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "return_flag",
    )


__all__ = ["BatchLoad", "ETL_COUNTS", "TABLES", "fact_rows", "load_batch", "run_etl"]
