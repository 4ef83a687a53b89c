"""The star schema: four dimensions, one fact table and two snapshots.

Column lists and types follow the warehouse DDL; surrogate keys are ``bigint``
and money is ``decimal(18,2)`` so that large totals fit (the declared
``numeric(10,2)`` limits are checked by ``check_constraints`` instead).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.parsing import timestamp_literal
from cartlens.functions.ranking import global_row_number
from cartlens.operators.loaded_ids import ID_FILTERS
from cartlens.session import ensure_work_dir
from cartlens.sources.catalog import Catalog, with_columns_cast


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

DIM_CUSTOMERS = _schema(
    ("customer_key", L), ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("city", S), ("state", S), ("country", S), ("segment", S), ("signup_date", D), ("created_at", TS),
)
DIM_PRODUCTS = _schema(
    ("product_key", L), ("product_id", S), ("product_name", S), ("category", S), ("unit_price", MONEY),
    ("created_at", TS),
)
DIM_DATES = _schema(
    ("date_key", L), ("full_date", D), ("day", I), ("month", I), ("month_name", S), ("quarter", I), ("year", I),
    ("day_of_week", I), ("day_name", S), ("is_weekend", B),
)
DIM_DEALS = _schema(
    ("deal_key", L), ("deal_id", S), ("deal_name", S), ("discount_percent", T.DecimalType(5, 2)),
    ("start_date", D), ("end_date", D), ("category", S), ("min_purchase", MONEY), ("created_at", TS),
)
FACT_TRANSACTIONS = _schema(
    ("transaction_key", L), ("transaction_id", S), ("customer_key", L), ("product_key", L), ("date_key", L),
    ("deal_key", L), ("quantity", I), ("unit_price", MONEY), ("discount", T.DecimalType(5, 4)),
    ("gross_amount", MONEY), ("discount_amount", MONEY), ("net_amount", MONEY), ("return_flag", B),
    ("created_at", TS),
)
# Facts are stored in a folder for each month of sale, such as 202403, and in it for each slice of the customers.
SALE_MONTH, CUSTOMER_SLICE = "sale_month", "customer_slice"
STORED_FACTS = _schema(*[(f.name, f.dataType) for f in FACT_TRANSACTIONS.fields], (SALE_MONTH, I), (CUSTOMER_SLICE, S))
# A month of a batch is cut into 2, 4, ... slices until they hold about this many rows.
SLICE_ROWS = 2_000_000
SLICE_BITS = 12
CUSTOMER_SEGMENTS = _schema(
    ("id", L), ("customer_id", S), ("recency_days", I), ("frequency", I), ("monetary", MONEY),
    ("rfm_score", T.DecimalType(5, 2)), ("segment_label", S), ("churn_risk", S), ("computed_at", TS),
)
CHURN_PREDICTIONS = _schema(
    ("id", L), ("customer_id", S), ("recency", T.DecimalType(10, 2)), ("frequency", T.DecimalType(10, 2)),
    ("monetary", MONEY), ("churn_probability", T.DecimalType(5, 4)), ("churn_label", I),
    ("risk_category", S), ("predicted_at", TS),
)

# Rows per feed and batch, kept beside the seven tables.
ETL_COUNTS = "etl_row_counts"
ETL_ROW_COUNTS = _schema(
    ("feed", S), ("batch_no", I), ("extracted", L), ("dropped_missing_keys", L), ("dropped_other", L), ("kept", L),
)

# Bloom filters of the loaded transaction ids.
FACT_ID_FILTERS = "fact_id_filters"

# Sums of the facts per day, product and deal. Each load adds its own; after this many they are merged.
DAILY_SALES = "daily_sales"
DAILY_SUMS = _schema(
    ("date_key", L), ("net_amount", MONEY), ("discount_amount", MONEY), ("orders", L), ("quantity", L),
    ("product_key", L), ("deal_key", L), ("return_flag", B),
)
MERGE_AFTER = 16

# The seven tables in creation order.
TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_dates": DIM_DATES,
    "dim_deals": DIM_DEALS,
    "fact_transactions": FACT_TRANSACTIONS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "churn_predictions": CHURN_PREDICTIONS,
}


def month_number(date: Column) -> Column:
    """The month of a date as a number, such as 202403."""
    return F.year(date) * 100 + F.month(date)


def customer_slice(customer_key: Column, bits: int = SLICE_BITS) -> Column:
    """The slice that holds a customer's facts: ``s`` and the first ``bits`` binary digits of the key's hash."""
    if not bits:
        return F.lit("s")
    digits = F.lpad(F.bin(F.pmod(F.xxhash64(customer_key), F.lit(2**SLICE_BITS))), SLICE_BITS, "0")
    return F.concat(F.lit("s"), F.substring(digits, 1, bits))


def slice_bits(rows: int, months: int) -> int:
    """How many binary digits name the slices of a load of ``rows`` facts over ``months`` months."""
    return min(SLICE_BITS, max(0, (rows // max(months, 1) // SLICE_ROWS).bit_length()))


class Warehouse:
    """Typed access to the seven tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.catalog = Catalog(spark, root, folders={"fact_transactions": (SALE_MONTH, CUSTOMER_SLICE)})

    @property
    def root(self) -> str:
        return self.catalog.root

    def table(self, name: str) -> DataFrame:
        return self.catalog.read(name, TABLES[name])

    def sales(
        self, start: dt.date | str | None = None, end: dt.date | str | None = None, slices: Iterable[str] | None = None
    ) -> DataFrame:
        """Facts of all months that the days from ``start`` to ``end`` touch. Files of other months aren't read.

        ``slices`` holds the ``customer_slice`` of each wanted customer; files without any of them aren't read either.
        """
        rows = self.catalog.read("fact_transactions", STORED_FACTS)
        if start is not None:
            rows = rows.where(F.col(SALE_MONTH) >= month_number(F.lit(start).cast("date")))
        if end is not None:
            rows = rows.where(F.col(SALE_MONTH) <= month_number(F.lit(end).cast("date")))
        if slices is not None:
            # A load with fewer slices names them by the first digits alone.
            rows = rows.where(F.col(CUSTOMER_SLICE).isin(sorted({s[:n] for s in slices for n in range(1, len(s) + 1)})))
        return rows.drop(SALE_MONTH, CUSTOMER_SLICE)

    def facts_by_batch(self) -> DataFrame:
        """Facts with the number of the feed batch that brought them."""
        rows = self.catalog.read_labelled("fact_transactions", FACT_TRANSACTIONS).where(F.col("label").startswith("batch-"))
        return rows.withColumn("batch_no", F.substring_index("label", "-", -1).cast("int")).drop("label")

    @property
    def daily_sales(self) -> DataFrame:
        """Sums of the facts; a day, product and deal may have several rows, which add up."""
        return self.catalog.read(DAILY_SALES, DAILY_SUMS)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)


def seed_keys(rows: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Keys 1, 2, ... in id order; ids are unique."""
    ensure_work_dir(rows.sparkSession)
    return global_row_number(rows, [F.col(id_column)], name=key_column)


def reset_tables(
    spark: SparkSession,
    root: str,
    preload_products: DataFrame,
    preload_deals: DataFrame,
    run_ts: dt.datetime,
) -> Warehouse:
    """Create or reset the seven tables empty, then preload seed products and deals.

    Seeds take keys 1, 2, ... in id order. The reset is one commit of step 0,
    replacing every table, so running it twice gives the same state.
    """
    ts = timestamp_literal(run_ts)
    products = with_columns_cast(
        seed_keys(preload_products, "product_id", "product_key").withColumn("created_at", ts), DIM_PRODUCTS
    )
    deals = with_columns_cast(seed_keys(preload_deals, "deal_id", "deal_key").withColumn("created_at", ts), DIM_DEALS)
    writes = {}
    for name, schema in TABLES.items():
        empty = spark.createDataFrame([], STORED_FACTS if name == "fact_transactions" else schema)
        frame = {"dim_products": products, "dim_deals": deals}.get(name, empty)
        writes[name] = (frame.coalesce(1), "replace")
    writes[ETL_COUNTS] = (spark.createDataFrame([], ETL_ROW_COUNTS).coalesce(1), "replace")
    writes[DAILY_SALES] = (spark.createDataFrame([], DAILY_SUMS).coalesce(1), "replace")
    writes[FACT_ID_FILTERS] = (spark.createDataFrame([], ID_FILTERS).coalesce(1), "replace")
    wh = Warehouse(spark, root)
    wh.catalog.commit(0, "reset", writes)
    return wh


def table_shapes(wh: Warehouse) -> DataFrame:
    """One row per table: name, column count and row count."""
    rows = []
    for name, schema in TABLES.items():
        rows.append((name, len(schema.fields), wh.table(name).count()))
    return wh.spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")
