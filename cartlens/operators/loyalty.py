"""How customers and deals develop over time: lifetime value, retention, segment moves, deal effects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.parsing import strip
from cartlens.functions.ranking import global_row_number
from cartlens.operators.kpis import cents, from_cents, round_ratio


def _months(later: Column, earlier: Column) -> Column:
    """Calendar months between two dates, days ignored."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def _sales(wh) -> DataFrame:
    return wh.fact_transactions.where(~F.col("return_flag"))


def customer_lifetime_value(wh, as_of: dt.date) -> DataFrame:
    """Net spend per month since signup of every buyer, and the buyers' rank by it.

    Tenure counts calendar months and is at least 1. Without a signup date there is no monthly value
    and no rank. Equal values share a rank.
    """
    spend = _sales(wh).groupBy("customer_key").agg(F.sum("net_amount").cast("decimal(18,2)").alias("net_spend"))
    buyers = spend.join(wh.dim_customers.select("customer_key", "customer_id", "signup_date"), "customer_key")
    tenure = F.greatest(F.lit(1), _months(F.lit(as_of).cast("date"), F.col("signup_date")))
    buyers = buyers.withColumn("tenure_months", F.when(F.col("signup_date").isNotNull(), tenure).cast("int"))
    buyers = buyers.withColumn("monthly_value", from_cents(round_ratio(cents(F.col("net_spend")), F.col("tenure_months"))))
    ranked = buyers.where(F.col("monthly_value").isNotNull()).select("customer_id", "monthly_value")
    ranks = global_row_number(ranked, [F.desc("monthly_value"), F.asc("customer_id")]).groupBy("monthly_value").agg(
        F.min("row_number").cast("long").alias("value_rank")
    )
    return buyers.join(ranks, "monthly_value", "left").select(
        "customer_id", "signup_date", "tenure_months", "net_spend", "monthly_value", "value_rank"
    )


def cohort_retention(wh) -> DataFrame:
    """Per month of first purchase and month of sale: how many of the cohort buy, and for how much."""
    dates = wh.dim_dates.select("date_key", F.trunc("full_date", "month").alias("month"))
    active = _sales(wh).join(dates, "date_key").groupBy("customer_key", "month").agg(F.sum("net_amount").alias("revenue"))
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = active.join(first, "customer_key").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )
    share = from_cents(round_ratio(F.col("buyers") * 10_000, F.col("cohort_size"))).cast("decimal(5,2)")
    return months.join(sizes, "cohort_month").select(
        "cohort_month", _months(F.col("month"), F.col("cohort_month")).cast("int").alias("months_since"), "cohort_size", "buyers",
        share.alias("retention_pct"), "revenue",
    )


def segment_migration(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Old and new segment and score of every customer in either segmentation, and the direction moved.

    Of several stored rows for a customer the latest counts, then the one with the highest id.
    """
    last = F.max_by(F.struct("segment_label", "rfm_score"), F.struct("computed_at", "id")).alias("last")
    old = stored.groupBy("customer_id").agg(last).select(
        "customer_id", F.col("last.segment_label").alias("old_segment"), F.col("last.rfm_score").cast("decimal(5,2)").alias("old_score"),
        F.lit(True).alias("_old"),
    )
    new = fresh.select(
        "customer_id", F.col("segment_label").alias("new_segment"), F.col("rfm_score").cast("int").alias("new_score"), F.lit(True).alias("_new")
    )
    movement = (
        F.when(F.col("_old").isNull(), "joined").when(F.col("_new").isNull(), "left")
        .when(F.col("new_score") > F.col("old_score"), "up").when(F.col("new_score") < F.col("old_score"), "down").otherwise("same")
    )
    return old.join(new, "customer_id", "full").select(
        "customer_id", "old_segment", "new_segment", "old_score", "new_score", movement.alias("movement")
    )


def deal_effectiveness(wh) -> DataFrame:
    """Per deal: sales, revenue and discount inside and outside its dates, and sales that miss its terms."""
    deals = wh.dim_deals.select("deal_key", "deal_id", "deal_name", "start_date", "end_date", F.lower(strip(F.col("category"))).alias("_wanted"), "min_purchase")
    products = wh.dim_products.select("product_key", F.lower(strip(F.col("category"))).alias("_category"))
    dates = wh.dim_dates.select("date_key", F.col("full_date").alias("_day"))
    # Sums per deal, product and day first, so that the joins see few rows.
    amounts = _sales(wh).where(F.col("deal_key").isNotNull()).join(deals.select("deal_key", "min_purchase"), "deal_key")
    sums = amounts.groupBy("deal_key", "product_key", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("revenue"), F.sum("discount_amount").alias("discount"),
        F.count_if(F.col("gross_amount") < F.col("min_purchase")).alias("below"),
    )
    sums = sums.join(products, "product_key", "left").join(dates, "date_key", "left")
    rows = deals.join(sums, "deal_key", "left")
    day = F.col("_day")
    inside = F.coalesce(day >= F.col("start_date"), F.lit(True)) & F.coalesce(day <= F.col("end_date"), F.lit(True))
    fits = F.col("_wanted").isNull() | (F.col("_wanted") == "all") | F.coalesce(F.col("_wanted") == F.col("_category"), F.lit(False))

    def total(value: Column, kind: str, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    sides = {"inside": inside, "outside": ~inside}
    return rows.groupBy("deal_id", "deal_name").agg(
        *[
            total(F.when(side, F.col(value)), kind, f"{name}_{where}")
            for name, value, kind in (("sales", "n", "long"), ("revenue", "revenue", "decimal(18,2)"), ("discount", "discount", "decimal(18,2)"))
            for where, side in sides.items()
        ],
        total(F.when(~fits, F.col("n")), "long", "wrong_category"),
        total(F.col("below"), "long", "below_minimum"),
    )
