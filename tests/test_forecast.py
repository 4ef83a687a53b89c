"""Forecasts of buyers who stay away: measures at a cut-off, no look ahead, and a useful ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartlens.operators import churn, forecast
from cartlens.plans import jobs

# Sales made up for the test.
SALES = [
    (1, "2026-01-01", 5.00, 7), (1, "2026-01-10", 2.50, None), (1, "2026-02-01", 9.00, 8),
    (2, "2026-01-05", 1.00, 7), (2, "2026-03-02", 1.00, 7), (3, "2026-02-02", 4.00, None),
]


def _sold(spark):
    rows = spark.createDataFrame(SALES, "customer_key long, day string, net double, deal_key long")
    return rows.select("customer_key", F.to_date("day").alias("sale_date"), F.col("net").cast("decimal(18,2)").alias("net_amount"), "deal_key")


def test_measures_stop_at_the_cutoff(spark):
    rows = forecast.buyers_at(_sold(spark), dt.date(2026, 2, 1), 29).orderBy("customer_key").collect()
    assert [(r.customer_key, r.recency, r.frequency, float(r.monetary), r.deal_count, r.churned) for r in rows] == [
        (1, 22, 2, 7.5, 1, 0),  # buys on the cut-off date
        (2, 27, 1, 1.0, 1, 1),  # buys again on the first day after the period
    ]


def test_one_outcome_gives_its_share(spark):
    rows = forecast.buyers_at(_sold(spark), dt.date(2026, 2, 1), 29)
    assert {r[0] for r in forecast.with_forecast(rows.where("churned = 1"), rows).select("churn_probability").collect()} == {1.0}
    assert {r[0] for r in forecast.with_forecast(rows.limit(0), rows).select("churn_probability").collect()} == {0.5}


def test_forecast_ranks_as_well_as_recency(spark, sf001):
    found = jobs.churn_forecast_backtest(spark, sf001).withColumn("days", F.col("recency").cast("double")).cache()
    assert found.count() == found.select("customer_id").distinct().count() > 0
    assert found.where("churn_probability is null or churn_probability not between 0 and 1").isEmpty()
    assert churn.auc(found, "churn_probability", "churned") >= churn.auc(found, "days", "churned") - 0.05
