"""Which products sell together, and how many units of each will sell next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bought_together(wh, n: int = 10) -> DataFrame:
    """The ``n`` companions of each product with the most similar buyers.

    The similarity is the share of customers with both products among those with either. Repeated
    sales are reduced to one row per customer and product first. Each pair is counted once,
    in key order, and adds up before it is shuffled; both directions come from the same count.
    """
    bought = wh.fact_transactions.where(~F.col("return_flag")).groupBy("customer_key", "product_key").agg(F.lit(1).alias("one"))
    buyers = bought.groupBy("product_key").agg(F.count(F.lit(1)).alias("buyers"))
    products = wh.dim_products.select("product_key", "product_id").join(buyers, "product_key")
    left = bought.select("customer_key", F.col("product_key").alias("a"))
    right = bought.select("customer_key", F.col("product_key").alias("b"))
    pairs = left.join(right, "customer_key").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers"))
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_key").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("product_id", "buyers"))), side)
    similarity = F.col("common_buyers") / (F.col("a_buyers") + F.col("b_buyers") - F.col("common_buyers"))
    both = F.explode(F.array(*(
        F.struct(F.col(f"{x}_product_id").alias("product_id"), F.col(f"{y}_product_id").alias("companion_id")) for x, y in ("ab", "ba")
    )))
    found = pairs.select(both.alias("pair"), "common_buyers", similarity.alias("similarity")).select("pair.*", "common_buyers", "similarity")
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "companion_id")
    ranked = found.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= n)
    return ranked.select("product_id", "companion_id", "companion_rank", "common_buyers", "similarity")


# The share of its weight that a week's demand keeps with each further week of age. At 1, all weeks count alike.
FADING = (1.0, 0.98, 0.95, 0.9)
SEASON = 52


def _mean_before(week: int, fading: float) -> Column:
    """Mean units a week over the ``SEASON`` weeks before ``week``, recent ones weighing more; at least 0."""
    age = F.lit(week - 1) - F.col("week")
    weight = F.when(age.between(0, SEASON - 1), F.pow(F.lit(fading), age)).otherwise(0.0)
    return F.greatest(F.lit(0.0), F.sum(F.col("units") * weight) / sum(fading**k for k in range(SEASON)))


def demand_forecast(wh, cut_off: dt.date, weeks: int = 4) -> DataFrame:
    """Forecast units of every product for each of the ``weeks`` from ``cut_off``, next to what was sold.

    The forecast is a weighted mean of the product's last 52 weeks. How fast weeks fade is chosen by
    forecasting the last ``weeks`` before the cut-off from those before them. No sale from the cut-off on plays a part.
    Reads only the daily sums that the load keeps.
    """
    dates = wh.dim_dates.select("date_key", F.floor(F.datediff("full_date", F.lit(cut_off).cast("date")) / 7).cast("int").alias("week"))
    sold = wh.daily_sales.where(~F.col("return_flag")).join(dates, "date_key").where(F.col("week") < weeks)
    sold = sold.groupBy("product_key", "week").agg(F.sum("quantity").alias("units"))

    recent = F.when(F.col("week").between(-weeks, -1), F.col("units"))
    trials = sold.groupBy("product_key").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("seen"), *(_mean_before(-weeks, f).alias(f"f{i}") for i, f in enumerate(FADING)))
    # Squared errors but for the squares of the units themselves, which are the same for every forecast.
    errors = trials.agg(*(F.sum(weeks * F.col(f"f{i}") ** 2 - 2 * F.col(f"f{i}") * F.col("seen")) for i in range(len(FADING)))).first()
    fading = min(zip((e or 0.0 for e in errors), range(len(FADING))))[1]

    after = F.when(F.col("week") >= 0, F.struct("week", "units"))
    rows = sold.groupBy("product_key").agg(
        F.min("week").alias("first"), F.map_from_entries(F.collect_list(after)).alias("after"), _mean_before(0, FADING[fading]).alias("forecast_units")
    ).where(F.col("first") < 0)
    rows = rows.join(wh.dim_products.select("product_key", "product_id"), "product_key")
    rows = rows.withColumn("week_no", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return rows.select(
        "product_id", "week_no", F.date_add(F.lit(cut_off).cast("date"), 7 * (F.col("week_no") - 1)).alias("week_start"),
        F.coalesce(F.try_element_at("after", F.col("week_no") - 1), F.lit(0)).cast("long").alias("units"), "forecast_units",
    )
