"""Runnable jobs: one function per report or load, each taking (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``: the
three feeds (customer_feed, transaction_feed, deal_feed), the seed tables
(preload_products, preload_deals), the stored snapshots (segment_snapshot,
prediction_snapshot) and what-if requests (whatif_requests).

Reports over the warehouse read a warehouse loaded from ``data_dir`` once per
session work folder (``spark.checkpoint.dir``): the first report that needs it
runs the batch load, later ones read the committed tables. ``warehouse_etl_run``
always loads into a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.parsing import timestamp_literal
from cartlens.operators import accounts, cleaning, constraints, dimensions, kpis, listings, loyalty, products, rfm
from cartlens.plans import etl
from cartlens.plans.incremental import follows_feeds, load_new_batches
from cartlens.session import ensure_work_dir, saved
from cartlens.sources.feeds import Feeds, data_files, read_feeds
from cartlens.sources.catalog import with_columns_cast
from cartlens.sources.warehouse import (
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_DEALS,
    DIM_PRODUCTS,
    Warehouse,
    reset_tables,
    seed_keys,
    table_shapes,
)

AS_OF = rfm.AS_OF
# Default run timestamp stamped on loaded and computed rows.
RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return read_feeds(
        spark,
        table_path(data_dir, "customer_feed"),
        table_path(data_dir, "transaction_feed"),
        table_path(data_dir, "deal_feed"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the session's work folder for one run."""
    return f"{ensure_work_dir(spark)}/cartlens/{name}-{uuid.uuid4().hex[:12]}"


def _code_digest() -> str:
    """A digest of the library's source, so a changed load never reuses an older warehouse."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                h.update(name.encode() + fh.read())
    return h.hexdigest()[:12]


CODE_DIGEST = _code_digest()


FEED_TABLES = {"customers": "customer_feed", "transactions": "transaction_feed", "deals": "deal_feed"}
SEED_TABLES = ("preload_products", "preload_deals")


def _digest(spark: SparkSession, data_dir: str, tables) -> str:
    """Stands for the library and the files of ``tables`` as they are now."""
    files = [(f.path, f.state) for t in tables for f in data_files(spark, table_path(data_dir, t))]
    return hashlib.sha1(f"{data_dir.rstrip('/')}|{files}|{CODE_DIGEST}".encode()).hexdigest()[:16]


def input_digest(spark: SparkSession, data_dir: str) -> str:
    """Stands for the library and the input files as they are now; new or changed files lead to another one."""
    return _digest(spark, data_dir, (*FEED_TABLES.values(), *SEED_TABLES))


def _results_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of what is derived from the input files as they are now."""
    return f"{ensure_work_dir(spark)}/cartlens/results-{input_digest(spark, data_dir)}"


def load_warehouse(spark: SparkSession, data_dir: str, root: str, staging_dir: str | None = None) -> Warehouse:
    return etl.run_etl(
        spark,
        feeds(spark, data_dir),
        root,
        read_table(spark, data_dir, "preload_products"),
        read_table(spark, data_dir, "preload_deals"),
        RUN_TS,
        staging_dir=staging_dir,
    )


_LOADED: dict[str, Warehouse] = {}


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse loaded from ``data_dir``, loading (or finishing the load) when needed.

    Batches that have arrived since the last report are added to it. If an old batch
    has changed or is gone, all of them are loaded into a new warehouse.
    """
    state = input_digest(spark, data_dir)
    if state not in _LOADED:
        paths = {feed: table_path(data_dir, table) for feed, table in FEED_TABLES.items()}
        seeds = [read_table(spark, data_dir, t) for t in SEED_TABLES]
        root = f"{ensure_work_dir(spark)}/cartlens/warehouse-{_digest(spark, data_dir, SEED_TABLES)}"
        report = load_new_batches(spark, paths, root, *seeds, RUN_TS)
        if not follows_feeds(Warehouse(spark, root), report):
            root = f"{root}-{state}"
            load_new_batches(spark, paths, root, *seeds, RUN_TS)
        _LOADED[state] = Warehouse(spark, root)
    return _LOADED[state]


# -- extract and cleaning ------------------------------------------------------

def extract_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feed as text, null-like tokens as NULL, every line kept."""
    return feeds(spark, data_dir).customers


def extract_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction feed as text, null-like tokens as NULL, every line kept."""
    return feeds(spark, data_dir).transactions


def extract_deal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal feed as text, null-like tokens as NULL, every line kept."""
    return feeds(spark, data_dir).deals


def _batch(f: Feeds, batch: int | None) -> Feeds:
    return f if batch is None else f.batch(batch)


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines with tidied names, places, tier and email, and parsed signup dates."""
    return cleaning.normalize_customers(feeds(spark, data_dir).customers)


def clean_customers(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """One validated record per customer id (first complete line in feed order); optionally one batch."""
    return cleaning.clean_customers(_batch(feeds(spark, data_dir), batch).customers).select(*cleaning.CUSTOMER_COLUMNS)


def clean_deals(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """One typed deal per deal id (first line in feed order); optionally one batch."""
    return cleaning.clean_deals(_batch(feeds(spark, data_dir), batch).deals).drop("batch_no", "feed_line")


def coerce_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines typed leniently, with defaults; no line dropped."""
    return cleaning.coerce_transactions(feeds(spark, data_dir).transactions)


def transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, discount and net amounts of every transaction line."""
    return cleaning.transaction_amounts(cleaning.coerce_transactions(feeds(spark, data_dir).transactions))


def _clean_tx(f: Feeds) -> DataFrame:
    return cleaning.clean_transactions(
        f.transactions, cleaning.clean_customers(f.customers), cleaning.clean_deals(f.deals)
    )


def clean_transactions(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Validated transactions with amounts, one per transaction id; optionally one batch."""
    return _clean_tx(_batch(feeds(spark, data_dir), batch))


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and batch: lines extracted, dropped for missing keys, dropped otherwise, kept."""
    return cleaning.etl_row_counts(feeds(spark, data_dir)).orderBy("feed", "batch_no")


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that the warehouse load discards, with the reason, to be corrected at their source."""
    return cleaning.rejected_lines(feeds(spark, data_dir))


def replaced_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed values that cleaning replaces by a default or drops, so that wrong revenue can be traced to its source."""
    return cleaning.replaced_values(feeds(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """One calendar row per day between the first and last cleaned transaction date."""
    return dimensions.date_dimension(clean_transactions(spark, data_dir, batch))


def product_dimension(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """One product row per id, described by its first cleaned transaction."""
    tx = clean_transactions(spark, data_dir, batch).select("product_id", "product_name", "category", "unit_price", "batch_no", "feed_line")
    return dimensions.product_dimension(saved(tx)).drop("batch_no", "feed_line")


# -- warehouse ------------------------------------------------------------------

def warehouse_schema_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the seven warehouse tables in a fresh folder, preload the seeds, report each table's shape."""
    root = scratch_dir(spark, "warehouse")
    wh = reset_tables(
        spark, root, read_table(spark, data_dir, "preload_products"), read_table(spark, data_dir, "preload_deals"),
        RUN_TS,
    )
    return table_shapes(wh)


def staging_csv_export(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Write the five staging CSV files of a cleaned extract; report the rows per file."""
    from cartlens.sources.staging import write_staging

    folder = scratch_dir(spark, "staging")
    cleaned = etl.BatchLoad(_batch(feeds(spark, data_dir), batch))
    frames = write_staging(cleaned, folder)
    rows = [(name, frame.count()) for name, frame in frames.items()]
    return spark.createDataFrame(rows, "file string, rows bigint")


def _dimension_after_batches(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return warehouse(spark, data_dir).table(table)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension after loading batches 1 to 3."""
    return _dimension_after_batches(spark, data_dir, "dim_customers").drop("created_at")


def upsert_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal dimension after the seeds and batches 1 to 3."""
    return _dimension_after_batches(spark, data_dir, "dim_deals").drop("created_at")


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension after the seeds and batches 1 to 3."""
    return _dimension_after_batches(spark, data_dir, "dim_products").drop("created_at")


def append_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension after batches 1 to 3, gaps between batches kept."""
    return _dimension_after_batches(spark, data_dir, "dim_dates")


def _seeded(spark: SparkSession, data_dir: str, table: str, id_column: str, key_column: str, schema) -> DataFrame:
    seeds = seed_keys(read_table(spark, data_dir, table), id_column, key_column)
    return with_columns_cast(seeds.withColumn("created_at", timestamp_literal(RUN_TS)), schema)


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the whole extract, with every dimension built from that same extract."""
    f = feeds(spark, data_dir)
    customers = cleaning.clean_customers(f.customers)
    deals = cleaning.clean_deals(f.deals)
    tx = saved(cleaning.clean_transactions(f.transactions, customers, deals))
    products0 = _seeded(spark, data_dir, "preload_products", "product_id", "product_key", DIM_PRODUCTS)
    deals0 = _seeded(spark, data_dir, "preload_deals", "deal_id", "deal_key", DIM_DEALS)
    dim_c = dimensions.upsert_customers(spark.createDataFrame([], DIM_CUSTOMERS), customers, RUN_TS)
    dim_p = dimensions.upsert_products(products0, dimensions.product_dimension(tx), RUN_TS)
    dim_d = dimensions.append_dates(spark.createDataFrame([], DIM_DATES), dimensions.date_dimension(tx))
    dim_k = dimensions.upsert_deals(deals0, deals, RUN_TS)
    keyed = dimensions.resolve_fact_keys(tx, dim_c, dim_p, dim_d, dim_k)
    return keyed.select(
        "transaction_id", "customer_id", "product_id", F.col("transaction_date").alias("full_date"), "deal_id",
        "customer_key", "product_key", "date_key", "deal_key",
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse schema rules, per table, column and rule."""
    return constraints.check_constraints(warehouse(spark, data_dir))


def warehouse_jdbc_export(spark: SparkSession, data_dir: str, url: str | None = None, properties=None) -> DataFrame:
    """Export the loaded warehouse, with a fresh segment snapshot, over JDBC.

    The prediction snapshot is exported as stored (empty until a scoring run).
    Without ``url``, an in-process Derby database (no server) private to this
    run is used. That needs a local session, as on a cluster each executor would
    write to a database of its own.
    """
    from cartlens.sources.jdbc import export_tables

    wh = warehouse(spark, data_dir)
    rfm_segmentation_run(spark, data_dir)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("an export from a cluster needs the url of a database that every machine can reach")
        url = f"jdbc:derby:memory:cartlens{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return export_tables(wh, url, properties or {})


def warehouse_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds batch by batch into a fresh warehouse and return its facts with natural ids."""
    root = scratch_dir(spark, "warehouse")
    wh = load_warehouse(spark, data_dir, root, staging_dir=f"{root}/staging")
    return etl.fact_rows(wh)


# -- RFM and churn features ------------------------------------------------------

def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: name, tier, last purchase, sale count, net spend and recency."""
    return rfm.rfm_base(warehouse(spark, data_dir), AS_OF)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: RFM base measures, r/f/m quintile scores and their sum."""
    return rfm.rfm_scores(warehouse(spark, data_dir), AS_OF)


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: recency quintile score, most recent highest, ties shared."""
    return rfm.recency_score(rfm_base(spark, data_dir)).select("customer_id", "recency_days", "r_score")


def frequency_monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: frequency and monetary quintile scores from row ranks."""
    return rfm.frequency_monetary_scores(rfm_base(spark, data_dir)).select(
        "customer_id", "frequency", "monetary", "f_score", "m_score"
    )


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: the RFM segment label by the ordered rules."""
    return rfm.segment_labels(rfm_scores(spark, data_dir))


def churn_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: rule-based churn risk from recency and total score."""
    return rfm.churn_risk_rules(rfm_scores(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: churn training features and the 90-day churn label."""
    return rfm.churn_labels(warehouse(spark, data_dir), AS_OF)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features for every customer, buyers or not."""
    return rfm.scoring_features(warehouse(spark, data_dir), AS_OF)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, churned and retained counts of the training set."""
    return rfm.class_balance(churn_labels(spark, data_dir))


def approx_rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 20/40/60/80% quantiles of recency, frequency and spend."""
    return rfm.approx_rfm_quintiles(rfm_base(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per calendar month."""
    return rfm.approx_active_customers(warehouse(spark, data_dir))


def rfm_segmentation_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Score and label every buyer, replace the stored segment snapshot, return the stored rows."""
    from cartlens.plans.runs import replace_segment_snapshot

    wh = warehouse(spark, data_dir)
    return replace_segment_snapshot(wh, rfm.rfm_scores(wh, AS_OF), run_ts)


# -- KPIs and reports ------------------------------------------------------------

def kpis_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of lifetime KPIs (all fact rows, returns included)."""
    return kpis.kpis_lifetime(warehouse(spark, data_dir), AS_OF)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of dashboard KPIs (sales only, 90-day activity, 30-day signups)."""
    return kpis.dashboard_kpis(warehouse(spark, data_dir), AS_OF)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue and orders per calendar month, oldest first."""
    return kpis.monthly_revenue(warehouse(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue and orders per product category, highest first."""
    return kpis.category_revenue(warehouse(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best-selling (product name, category) groups by revenue."""
    return kpis.top_products(warehouse(spark, data_dir), n)


def deal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and discount given per deal name, returns included."""
    return kpis.deal_usage(warehouse(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per label in the stored segment snapshot."""
    return kpis.segment_distribution(read_table(spark, data_dir, "segment_snapshot"))


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean spend, recency and frequency per stored label and risk."""
    return kpis.segment_risk_summary(read_table(spark, data_dir, "segment_snapshot"))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean churn percent per stored risk tier."""
    return kpis.churn_summary(read_table(spark, data_dir, "prediction_snapshot"))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per stored risk tier High, Medium and Low, zeros included."""
    return kpis.risk_distribution(read_table(spark, data_dir, "prediction_snapshot"))


# -- listings ---------------------------------------------------------------------

def customers_by_city(
    spark: SparkSession, data_dir: str, city: str | None = None, limit: int = 50, offset: int = 0
) -> DataFrame:
    """One page of customers of a city (any case), newest signups first."""
    return listings.customers_by_city(warehouse(spark, data_dir), city, limit, offset)


def customers_by_segment(
    spark: SparkSession, data_dir: str, segment: str | None = None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """One page of customers of a feed tier, in key order."""
    return listings.customers_by_segment(warehouse(spark, data_dir), segment, limit, offset)


def _feed_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer id the customer feed mentions, as written (unknown and dirty ids included)."""
    return feeds(spark, data_dir).customers.select("customer_id").filter(F.col("customer_id").isNotNull())


def customer_profile(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Contact fields and stored segment row for the given customer ids (by default every id the feed mentions)."""
    ids = ids if ids is not None else _feed_customer_ids(spark, data_dir)
    return listings.customer_profile(
        warehouse(spark, data_dir), read_table(spark, data_dir, "segment_snapshot"), ids
    )


def customer_history(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Every fact row of the given customers (by default every id the feed mentions), newest first."""
    ids = ids if ids is not None else _feed_customer_ids(spark, data_dir)
    return listings.customer_history(warehouse(spark, data_dir), ids)


def transaction_ledger(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    start=None,
    end=None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of the ledger with names, optionally filtered by customer and dates."""
    return listings.transaction_ledger(warehouse(spark, data_dir), customer_id, start, end, limit, offset)


def sales_by_category(
    spark: SparkSession, data_dir: str, category: str | None = None, start=None, end=None, limit: int = 200
) -> DataFrame:
    """The latest sales of one category within optional dates."""
    return listings.sales_by_category(warehouse(spark, data_dir), category, start, end, limit)


def rfm_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment snapshot with customer names."""
    return listings.rfm_listing(warehouse(spark, data_dir), read_table(spark, data_dir, "segment_snapshot"))


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored segment rows with names, highest score first."""
    return listings.segment_members(warehouse(spark, data_dir), read_table(spark, data_dir, "segment_snapshot"))


def prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions with names, highest probability first."""
    return listings.prediction_listing(
        warehouse(spark, data_dir), read_table(spark, data_dir, "prediction_snapshot")
    )


def top_at_risk(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n stored predictions with the highest probability."""
    return listings.top_at_risk(warehouse(spark, data_dir), read_table(spark, data_dir, "prediction_snapshot"), n)


def customers_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with the stored RFM label and measures, NULL when absent."""
    return listings.customers_with_rfm(warehouse(spark, data_dir), read_table(spark, data_dir, "segment_snapshot"))


def search_customers(spark: SparkSession, data_dir: str, text: str | None = "an") -> DataFrame:
    """Customers whose name, email or city contains the text, ignoring case."""
    return listings.search_customers(warehouse(spark, data_dir), text)


def search_transactions(spark: SparkSession, data_dir: str, text: str | None = "desk") -> DataFrame:
    """Ledger rows whose customer, product or category contains the text, ignoring case."""
    return listings.search_transactions(warehouse(spark, data_dir), text)


# -- churn model --------------------------------------------------------------------

def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.churn_labels(warehouse(spark, data_dir), AS_OF)


def _training_file(spark: SparkSession, data_dir: str) -> str:
    return f"{_results_dir(spark, data_dir)}/training_set"


def _model_path(spark: SparkSession, data_dir: str) -> str:
    return f"{_results_dir(spark, data_dir)}/churn_model"


def churn_training_set_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every buyer, write the training file (with last purchase date), read it back typed."""
    from cartlens.plans.runs import read_training_set, write_training_set

    path = _training_file(spark, data_dir)
    write_training_set(_labels(spark, data_dir), path)
    return read_training_set(spark, path)


_TRAINED: dict[str, tuple] = {}


def trained(spark: SparkSession, data_dir: str) -> tuple:
    """(model, metrics, split, folds) of the churn model trained on the training file, once per session."""
    from cartlens.plans.runs import train_model

    key = _results_dir(spark, data_dir)
    if key not in _TRAINED:
        labels = churn_training_set_run(spark, data_dir)
        _TRAINED[key] = train_model(labels, _model_path(spark, data_dir))
    return _TRAINED[key]


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: the label and the four model features in fixed order."""
    from cartlens.operators import churn

    return churn.feature_matrix(_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: the 80/20 train or test part, class shares preserved."""
    from cartlens.operators import churn

    return churn.stratified_split(_labels(spark, data_dir)).select("customer_id", "churn_label", "part")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: z-scores of the features with training-part statistics."""
    from cartlens.operators import churn

    return churn.standardize_features(churn.stratified_split(_labels(spark, data_dir)))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row: the class-balancing weight."""
    from cartlens.operators import churn

    train = churn.stratified_split(_labels(spark, data_dir)).filter(F.col("part") == "train")
    return churn.balanced_class_weights(train).select("customer_id", "churn_label", "weight")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and ROC AUC of deterministic stand-in scores."""
    from cartlens.operators import churn

    return churn.holdout_metrics(churn.stand_in_scores(_labels(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of deterministic stand-in scores."""
    from cartlens.operators import churn

    return churn.classification_report(churn.stand_in_scores(_labels(spark, data_dir)))


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy, ROC AUC and cross-validated AUC of the trained churn forest."""
    return trained(spark, data_dir)[1]


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and ROC AUC of each of the five stratified folds."""
    return trained(spark, data_dir)[3].drop("f1")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the trained forest."""
    from cartlens.operators import churn

    return churn.feature_importance(trained(spark, data_dir)[0], spark)


def score_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the what-if feature rows, invalid rows flagged."""
    from cartlens.operators import churn

    trained(spark, data_dir)
    model = churn.load_model(_model_path(spark, data_dir))
    return churn.score_whatif(model, read_table(spark, data_dir, "whatif_requests"))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-row and bulk risk tiers of the stored probabilities."""
    from cartlens.operators import churn

    return churn.risk_tiers(read_table(spark, data_dir, "prediction_snapshot"))


def select_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression against the forest by five-fold F1; the better one is chosen."""
    from cartlens.operators import churn

    _, _, split, folds = trained(spark, data_dir)
    return churn.select_churn_model(split.filter(F.col("part") == "train"), folds)


def churn_forecast_backtest(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Forecast which buyers stay away for ``days``, learned one period earlier, next to what they did."""
    from cartlens.operators import forecast

    return forecast.backtest(warehouse(spark, data_dir), as_of, days)


def churn_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the in-memory model next to those of the model saved and loaded back."""
    from cartlens.operators import churn

    model = trained(spark, data_dir)[0]
    path = f"{_model_path(spark, data_dir)}-reload"
    churn.save_model(model, path)
    reloaded = churn.load_model(path)
    rows = rfm.scoring_features(warehouse(spark, data_dir), AS_OF)
    before = churn.score(model, rows).select("customer_id", F.col("p").alias("p_before"))
    after = churn.score(reloaded, rows).select("customer_id", F.col("p").alias("p_after"))
    return before.join(after, "customer_id", "inner")


def churn_scoring_run(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Score every customer with the saved model and replace the stored prediction snapshot."""
    from cartlens.operators import churn
    from cartlens.plans.runs import replace_predictions

    trained(spark, data_dir)
    model = churn.load_model(_model_path(spark, data_dir))
    wh = warehouse(spark, data_dir)
    scored = churn.score_customers(model, rfm.scoring_features(wh, AS_OF), run_ts)
    replace_predictions(wh, scored)
    stored = wh.churn_predictions
    return stored.select(
        "customer_id",
        F.col("recency").cast("double"),
        F.col("frequency").cast("double"),
        F.col("monetary").cast("double"),
        F.col("churn_probability").cast("double"),
        "churn_label",
        "risk_category",
        "predicted_at",
    )


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per RFM segment label, computed from the loaded warehouse, largest first."""
    scores = rfm.rfm_scores(warehouse(spark, data_dir), AS_OF)
    return kpis.segment_distribution(rfm.segments(scores))


# -- customers and deals over time -------------------------------------------------

def customer_lifetime_value(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Net spend per month since signup of every buyer, with the buyer's rank."""
    return loyalty.customer_lifetime_value(warehouse(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much."""
    return loyalty.cohort_retention(warehouse(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Which customers rose, fell, joined or left since the stored segmentation."""
    fresh = rfm.segments(rfm.rfm_scores(warehouse(spark, data_dir), as_of))
    return loyalty.segment_migration(read_table(spark, data_dir, "segment_snapshot"), fresh)


def deal_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and discount of each deal inside and outside its dates, and sales that miss its terms."""
    return loyalty.deal_effectiveness(warehouse(spark, data_dir))


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record, with the sales loaded while it held."""
    records = cleaning.clean_customers(feeds(spark, data_dir).customers.where("batch_no is not null"), ["batch_no", "customer_id"])
    return accounts.customer_versions(warehouse(spark, data_dir), records)


# -- products ------------------------------------------------------------------------

def products_bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n products most often bought by the same customers, for every product."""
    return products.bought_together(warehouse(spark, data_dir), n)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cut_off: dt.date = dt.date(2026, 6, 3), weeks: int = 4
) -> DataFrame:
    """Units of every product forecast for each of the weeks from the cut-off, next to what was sold."""
    return products.demand_forecast(warehouse(spark, data_dir), cut_off, weeks)
