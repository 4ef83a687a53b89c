"""Revenue, order, customer and churn KPIs, and grouped reports.

Revenue by month, category, product and deal comes from sums that each load keeps up
to date, without reading the facts. Every report aggregates by a surrogate key first and joins the
small aggregate to its dimension afterwards, so a skewed product or customer
never concentrates fact rows in one task, and the join touches one row per key.

Rounded money and rates are computed exactly from integers (cents and counts),
half away from zero, so they agree with any SQL engine's decimal rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.rfm import AS_OF, CHURN_DAYS, dated_facts

MONTH_NAME_FORMAT = "MMMM"


def cents(x: Column) -> Column:
    """A decimal(18,2) amount as a whole number of cents."""
    return (x * F.lit(100)).cast("long")


def from_cents(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of a >= 0 by b > 0."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def round_ratio(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, for den > 0."""
    num, den = num.cast("long"), den.cast("long")
    mag = floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -mag).otherwise(mag)


def rate(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, as a double."""
    return (round_ratio(part * F.lit(10_000), whole) / F.lit(100.0)).cast("double")


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row frames with distinct columns into one row, without a join."""
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in union.columns])


def _days(as_of, n: int) -> Column:
    return F.date_sub(F.lit(as_of).cast("date"), n)


def kpis_lifetime(wh, as_of: dt.date | str = AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Ten lifetime metrics; revenue, orders, mean and discounts are over all rows, returns included."""
    f = dated_facts(wh)
    # Totals need no calendar; only the last sale per customer does.
    totals = wh.fact_transactions.agg(
        F.sum(cents(F.col("net_amount"))).alias("_net"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(cents(F.col("discount_amount"))).alias("_disc"),
        F.count_if(F.col("return_flag")).cast("long").alias("total_returns"),
    )
    last_sale = f.filter(~F.col("return_flag")).groupBy("customer_key").agg(F.max("sale_date").alias("last_sale"))
    activity = last_sale.agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("last_sale") < _days(as_of, days)).cast("long").alias("churned_customers"),
    )
    customers = wh.dim_customers.agg(F.count(F.lit(1)).alias("total_customers"))
    row = one_row(totals, activity, customers)
    active = F.col("active_customers")
    churn = F.when(active > 0, rate(F.col("churned_customers"), active)).otherwise(F.lit(0.0))
    orders = F.col("total_orders")
    return row.select(
        from_cents(F.coalesce(F.col("_net"), F.lit(0))).alias("total_revenue"),
        orders.cast("long").alias("total_orders"),
        F.when(orders > 0, from_cents(round_ratio(F.col("_net"), orders)))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("avg_order_value"),
        from_cents(F.coalesce(F.col("_disc"), F.lit(0))).alias("total_discounts"),
        F.coalesce(F.col("total_returns"), F.lit(0)).cast("long").alias("total_returns"),
        F.col("total_customers").cast("long"),
        F.col("active_customers").cast("long"),
        F.col("churned_customers").cast("long"),
        churn.alias("churn_rate"),
        F.when(active > 0, F.lit(100.0) - churn).otherwise(F.lit(0.0)).alias("retention_rate"),
    )


def dashboard_kpis(wh, as_of: dt.date | str = AS_OF, days: int = CHURN_DAYS, new_days: int = 30) -> DataFrame:
    """Twelve dashboard metrics; revenue, orders, mean and discounts are over sales only."""
    f = dated_facts(wh)
    sale = ~F.col("return_flag")
    totals = wh.fact_transactions.agg(
        F.sum(F.when(sale, cents(F.col("net_amount")))).alias("_net"),
        F.count_if(sale).cast("long").alias("total_orders"),
        F.sum(F.when(sale, cents(F.col("discount_amount")))).alias("_disc"),
        F.count_if(F.col("return_flag")).cast("long").alias("total_returns"),
        F.count_if(sale & F.col("deal_key").isNotNull()).cast("long").alias("_with_deal"),
    )
    last_sale = f.filter(sale).groupBy("customer_key").agg(F.max("sale_date").alias("last_sale"))
    activity = last_sale.agg(
        F.count_if(F.col("last_sale") >= _days(as_of, days)).cast("long").alias("active_customers"),
        F.count_if(F.col("last_sale") < _days(as_of, days)).cast("long").alias("churned_customers"),
    )
    customers = wh.dim_customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("signup_date") >= _days(as_of, new_days)).cast("long").alias("new_customers_30d"),
    )
    row = one_row(totals, activity, customers)
    orders = F.coalesce(F.col("total_orders"), F.lit(0))
    churn = rate(F.coalesce(F.col("churned_customers"), F.lit(0)), F.greatest(F.col("total_customers"), F.lit(1)))
    return row.select(
        from_cents(F.coalesce(F.col("_net"), F.lit(0))).alias("total_revenue"),
        orders.cast("long").alias("total_orders"),
        F.when(orders > 0, from_cents(round_ratio(F.col("_net"), orders)))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("avg_order_value"),
        from_cents(F.coalesce(F.col("_disc"), F.lit(0))).alias("total_discounts"),
        F.coalesce(F.col("total_returns"), F.lit(0)).cast("long").alias("total_returns"),
        F.col("total_customers").cast("long"),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce(F.col("churned_customers"), F.lit(0)).cast("long").alias("churned_customers"),
        churn.alias("churn_rate"),
        (F.lit(100.0) - churn).alias("retention_rate"),
        F.when(orders > 0, rate(F.col("_with_deal"), orders)).otherwise(F.lit(0.0)).alias("deal_participation"),
        F.coalesce(F.col("new_customers_30d"), F.lit(0)).cast("long").alias("new_customers_30d"),
    )


def _sales_by(wh, key: str) -> DataFrame:
    """Sales revenue (in cents) and sale rows per surrogate key, from the daily sums."""
    f = wh.daily_sales.filter(~F.col("return_flag"))
    return f.groupBy(key).agg(F.sum(cents(F.col("net_amount"))).alias("_cents"), F.sum("orders").alias("orders"))


def monthly_revenue(wh) -> DataFrame:
    """Sales revenue and orders per calendar month, oldest first; empty months are absent."""
    per_day = _sales_by(wh, "date_key")
    dates = wh.dim_dates.select("date_key", "year", "month")
    per_month = per_day.join(dates, "date_key", "inner").groupBy("year", "month").agg(
        F.sum("_cents").alias("_cents"), F.sum("orders").alias("orders")
    )
    month_name = F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), MONTH_NAME_FORMAT)
    return per_month.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        month_name.alias("month_name"),
        F.concat(month_name, F.lit(" "), F.col("year").cast("string")).alias("label"),
        from_cents(F.col("_cents")).alias("revenue"),
        F.col("orders").cast("long"),
    ).orderBy("year", "month")


def category_revenue(wh) -> DataFrame:
    """Sales revenue and orders per product-dimension category, highest revenue first."""
    per_product = _sales_by(wh, "product_key")
    products = wh.dim_products.select("product_key", "category")
    per_cat = per_product.join(products, "product_key", "inner").groupBy("category").agg(
        F.sum("_cents").alias("_cents"), F.sum("orders").alias("orders")
    )
    return per_cat.select(
        "category", from_cents(F.col("_cents")).alias("revenue"), F.col("orders").cast("long")
    ).orderBy(F.desc("revenue"), F.asc_nulls_first("category"))


def top_products(wh, n: int = 10) -> DataFrame:
    """The n (product_name, category) groups with the highest sales revenue."""
    if not 1 <= int(n) <= 50:
        raise ValueError("n must be between 1 and 50")
    per_product = _sales_by(wh, "product_key")
    products = wh.dim_products.select("product_key", "product_name", "category")
    grouped = per_product.join(products, "product_key", "inner").groupBy("product_name", "category").agg(
        F.sum("orders").alias("orders"), F.sum("_cents").alias("_cents")
    )
    return (
        grouped.select(
            "product_name", "category", F.col("orders").cast("long"), from_cents(F.col("_cents")).alias("revenue")
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_first("product_name"), F.asc_nulls_first("category"))
        .limit(int(n))
    )


def deal_usage(wh) -> DataFrame:
    """Fact rows and discount given per deal name, returns included, most used first."""
    f = wh.daily_sales.filter(F.col("deal_key").isNotNull())
    per_deal = f.groupBy("deal_key").agg(
        F.sum("orders").alias("usage_count"), F.sum(cents(F.col("discount_amount"))).alias("_cents")
    )
    deals = wh.dim_deals.select("deal_key", "deal_name")
    grouped = per_deal.join(deals, "deal_key", "inner").groupBy("deal_name").agg(
        F.sum("usage_count").alias("usage_count"), F.sum("_cents").alias("_cents")
    )
    return grouped.select(
        "deal_name", F.col("usage_count").cast("long"), from_cents(F.col("_cents")).alias("discount_given")
    ).orderBy(F.desc("usage_count"), F.asc_nulls_first("deal_name"))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per stored segment label, largest first."""
    return (
        segments.groupBy("segment_label")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"), F.asc_nulls_first("segment_label"))
    )


def segment_risk_summary(segments: DataFrame) -> DataFrame:
    """Per (segment label, churn risk): rows and unrounded mean spend, recency and frequency."""
    return (
        segments.groupBy("segment_label", "churn_risk")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
            F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
            F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        )
        .orderBy(F.desc("customer_count"), F.asc_nulls_first("segment_label"), F.asc_nulls_first("churn_risk"))
    )


def tier_order(c: Column) -> Column:
    return F.when(c == "High", F.lit(0)).when(c == "Medium", F.lit(1)).otherwise(F.lit(2))


def churn_summary(predictions: DataFrame) -> DataFrame:
    """Per stored risk tier: rows and mean churn probability in percent; High, Medium, then the rest."""
    return (
        predictions.groupBy("risk_category")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            (F.avg(F.col("churn_probability").cast("double")) * F.lit(100.0)).alias("avg_churn_pct"),
        )
        .orderBy(tier_order(F.col("risk_category")), F.asc_nulls_first("risk_category"))
    )


RISK_TIERS = ("High", "Medium", "Low")


def risk_distribution(predictions: DataFrame) -> DataFrame:
    """Rows per tier High, Medium and Low, in that order, 0 for an empty tier."""
    counts = predictions.groupBy("risk_category").agg(F.count(F.lit(1)).alias("customer_count"))
    tiers = predictions.sparkSession.createDataFrame(
        [(t, i) for i, t in enumerate(RISK_TIERS)], "risk_category string, _pos int"
    )
    return (
        tiers.join(counts, "risk_category", "left")
        .select("risk_category", F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )
