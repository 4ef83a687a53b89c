"""Dimension derivation, incremental upserts and fact key resolution.

The warehouse is loaded one batch at a time. Each upsert takes the stored
dimension and one cleaned batch and returns the next version of the dimension:

* rows with a new natural id are inserted, and get surrogate keys that continue
  after the current maximum in order of arrival (a distributed rank, never a
  single-partition window);
* rows with a known id update only the columns the load is allowed to change,
  taking the incoming value even when it is NULL (a presence flag, not
  ``coalesce``, decides).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.joins import first_by_order
from cartlens.functions.parsing import timestamp_literal
from cartlens.functions.ranking import arrival_key, dense_row_number, ordinal_row_number
from cartlens.sources.catalog import with_columns_cast
from cartlens.sources.warehouse import (
    CUSTOMER_SLICE, DAILY_SUMS, DIM_CUSTOMERS, DIM_DATES, DIM_DEALS, DIM_PRODUCTS, SALE_MONTH, STORED_FACTS, customer_slice, month_number,
)

FEED_ORDER = ("batch_no", "feed_line")


def _max_key(dim: DataFrame, key: str) -> int:
    value = dim.agg(F.max(key)).first()[0]
    return int(value or 0)


def assign_surrogate_keys(
    existing: DataFrame,
    new_rows: DataFrame,
    key: str,
    order: Column,
    start: int | None = None,
    bounds: tuple[int, int] | None = None,
    number=ordinal_row_number,
) -> DataFrame:
    """Give ``new_rows`` keys after the largest key of ``existing``, following the unique integral ``order``.

    ``start`` (the current largest key) and ``bounds`` (of ``order``) may be
    passed when the caller already knows them. ``number`` ranks the rows; ``dense_row_number``
    suits a large part of all positions.
    """
    if start is None:
        start = _max_key(existing, key)
    ranked = number(new_rows, order, name="_new_rank", bounds=bounds)
    return ranked.withColumn(key, (F.col("_new_rank") + F.lit(start)).cast("long")).drop("_new_rank")


def upsert(
    dim: DataFrame,
    batch: DataFrame,
    id_column: str,
    key_column: str,
    updatable: Sequence[str],
    schema,
    run_ts: dt.datetime,
    order: Sequence[str] = FEED_ORDER,
    start: int | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    # ``order`` names the arrival columns: batch number, then feed line.
    """Merge one cleaned batch (one row per id) into a dimension.

    Known ids take ``updatable`` columns from the batch (NULLs included) and keep
    everything else; new ids are inserted with all columns and fresh keys in
    ``order``. Applying the same batch twice gives the same dimension.
    """
    batch = batch.filter(F.col(id_column).isNotNull())
    data_cols = [f.name for f in schema.fields if f.name not in (key_column, id_column, "created_at")]
    incoming = batch.select(
        id_column, *[F.col(c).alias(f"_new_{c}") for c in data_cols], *[F.col(c).alias(f"_ord_{c}") for c in order]
    ).withColumn("_in_batch", F.lit(True))
    stored = dim.withColumn("_in_dim", F.lit(True))
    merged = stored.join(incoming, id_column, "full_outer")

    in_batch = F.col("_in_batch").isNotNull()
    known = merged.filter(F.col("_in_dim").isNotNull()).select(
        key_column,
        id_column,
        *[
            (F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)) if c in updatable else F.col(c)).alias(c)
            for c in data_cols
        ],
        "created_at",
    )
    fresh = merged.filter(F.col("_in_dim").isNull()).select(
        id_column,
        *[F.col(f"_new_{c}").alias(c) for c in data_cols],
        *[F.col(f"_ord_{c}") for c in order],
    )
    fresh = assign_surrogate_keys(
        dim, fresh, key_column, arrival_key(F.col("_ord_batch_no"), F.col("_ord_feed_line")), start, bounds
    )
    fresh = fresh.withColumn("created_at", timestamp_literal(run_ts))
    return with_columns_cast(known, schema).unionByName(with_columns_cast(fresh, schema))


def upsert_customers(dim: DataFrame, customers: DataFrame, run_ts: dt.datetime, **known) -> DataFrame:
    """Customer dimension after one batch; known ids change names, email and tier only."""
    return upsert(
        dim, customers, "customer_id", "customer_key", ["first_name", "last_name", "email", "segment"],
        DIM_CUSTOMERS, run_ts, **known,
    )


def upsert_deals(dim: DataFrame, deals: DataFrame, run_ts: dt.datetime, **known) -> DataFrame:
    """Deal dimension after one batch; known ids change name and rate only."""
    return upsert(dim, deals, "deal_id", "deal_key", ["deal_name", "discount_percent"], DIM_DEALS, run_ts, **known)


def upsert_products(dim: DataFrame, products: DataFrame, run_ts: dt.datetime, **known) -> DataFrame:
    """Product dimension after one batch; known ids change name, category and price."""
    return upsert(
        dim, products, "product_id", "product_key", ["product_name", "category", "unit_price"], DIM_PRODUCTS, run_ts,
        **known,
    )


# Calendar columns of one date.
def calendar_columns(d: Column) -> dict[str, Column]:
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "day_of_week": F.weekday(d),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= F.lit(5),
    }


def date_dimension(tx: DataFrame) -> DataFrame:
    """Every day from the first to the last transaction date, with calendar fields.

    Only the two bounds come from the transactions (one global aggregate); the
    days are generated by ``sequence`` and stay one row per day.
    """
    bounds = tx.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.withColumns(calendar_columns(F.col("full_date"))).select(
        "full_date", "day", "month", "month_name", "quarter", "year", "day_of_week", "day_name", "is_weekend"
    )


def append_dates(dim: DataFrame, dates: DataFrame, start: int | None = None, bounds=None) -> DataFrame:
    """Calendar after one batch: only absent dates are added, with the next keys by date."""
    fresh = dates.join(dim.select("full_date"), "full_date", "left_anti")
    fresh = assign_surrogate_keys(dim, fresh, "date_key", F.unix_date(F.col("full_date")), start, bounds)
    return with_columns_cast(dim, DIM_DATES).unionByName(with_columns_cast(fresh, DIM_DATES))


def product_dimension(tx: DataFrame) -> DataFrame:
    """One row per product id: name, category and price of its first cleaned row.

    The first line of each product is found by its numbers alone, so few lines are sorted. ``tx`` is read twice.
    """
    rows = tx.filter(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category",
        F.round(F.col("unit_price").try_cast("decimal(38,12)"), 2).try_cast("decimal(18,2)").alias("unit_price"),
        "batch_no", "feed_line",
    )
    # A missing position comes first, as in any sort.
    arrival = arrival_key(F.coalesce("batch_no", F.lit(-1)), F.coalesce("feed_line", F.lit(-1)))
    first = rows.groupBy("product_id").agg(F.min(arrival).alias("_first")).withColumnRenamed("product_id", "_id")
    found = rows.join(first, (F.col("product_id") == F.col("_id")) & (arrival == F.col("_first")), "left_semi")
    return first_by_order(found, ["product_id"], FEED_ORDER)


def resolve_fact_keys(
    tx: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
    deals: DataFrame,
) -> DataFrame:
    """Map natural ids to surrogate keys; rows with no customer, product or date are dropped.

    The lines pass through each join once. One customer or product may carry a
    large share of them; adaptive execution splits such a partition.
    """
    c = customers.select("customer_id", "customer_key")
    p = products.select("product_id", "product_key")
    d = dates.select(F.col("full_date").alias("transaction_date"), "date_key")
    k = deals.select("deal_id", "deal_key").filter(F.col("deal_id").isNotNull())
    out = tx.join(c, "customer_id", "inner")
    out = out.join(p, "product_id", "inner")
    out = out.join(d, "transaction_date", "inner")
    out = out.join(k, "deal_id", "left")
    return out


def append_facts(
    facts: DataFrame, keyed: DataFrame, run_ts: dt.datetime, start: int | None = None, bounds=None,
    repeated: DataFrame | None = None, bits: int = 0,
) -> DataFrame:
    """New fact rows: transaction ids not loaded before, keyed after the current maximum.

    A resent id is ignored even when its values changed, so reloading a batch
    adds nothing. ``repeated`` may name the ids of ``keyed`` that were loaded before; otherwise
    all loaded ones are compared. The month of the sale and the customer's slice (``bits`` long) are
    added, by which facts are stored.
    """
    known = facts if repeated is None else repeated
    fresh = keyed.join(known.select("transaction_id"), "transaction_id", "left_anti")
    fresh = fresh.withColumns(
        {
            "unit_price": F.round(F.col("unit_price").try_cast("decimal(38,12)"), 2).try_cast("decimal(18,2)"),
            "discount": F.round(F.col("discount").try_cast("decimal(38,12)"), 4).try_cast("decimal(5,4)"),
            "created_at": timestamp_literal(run_ts),
            SALE_MONTH: month_number(F.col("transaction_date")),
            CUSTOMER_SLICE: customer_slice(F.col("customer_key"), bits),
        }
    )
    fresh = assign_surrogate_keys(
        facts, fresh, "transaction_key", arrival_key(F.col("batch_no"), F.col("feed_line")), start, bounds, dense_row_number
    )
    return with_columns_cast(fresh, STORED_FACTS)


def daily_sums(facts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Orders, units and amounts of ``facts`` per day, product, deal and return flag, added to ``earlier`` sums."""
    keys = ["date_key", "product_key", "deal_key", "return_flag"]
    sums = facts.select(*keys, F.lit(1).alias("orders"), "quantity", "net_amount", "discount_amount")
    if earlier is not None:
        sums = sums.union(earlier.select(sums.columns))
    return with_columns_cast(sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys]), DAILY_SUMS)


def fact_view(wh) -> DataFrame:
    """Fact rows with their natural ids, sale date and deal id: the flat view reports use."""
    f = wh.fact_transactions
    c = wh.dim_customers.select("customer_key", "customer_id")
    p = wh.dim_products.select("product_key", "product_id")
    d = wh.dim_dates.select("date_key", F.col("full_date").alias("transaction_date"))
    k = wh.dim_deals.select("deal_key", "deal_id")
    out = f.join(c, "customer_key", "left")
    out = out.join(p, "product_key", "left")
    return out.join(d, "date_key", "left").join(k, "deal_key", "left")
