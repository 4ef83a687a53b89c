"""Demand forecasts: the right weeks, no look ahead, and errors near those of a yearly mean."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlens.operators import products
from cartlens.plans import jobs

CUT = dt.date(2026, 3, 2)


def _wh(spark, sales):
    """A warehouse of made-up sales: product, days after the cut-off, units, returned."""
    days = sorted({d for _, d, _, _ in sales})
    return SimpleNamespace(
        dim_dates=spark.createDataFrame([(d, CUT + dt.timedelta(days=d)) for d in days], "date_key long, full_date date"),
        dim_products=spark.createDataFrame([(i, f"P{i}") for i in range(9)], "product_key long, product_id string"),
        daily_sales=spark.createDataFrame(
            [(p, d, n, r) for p, d, n, r in sales], "product_key long, date_key long, quantity long, return_flag boolean"
        ),
    )


def test_weeks_count_from_the_cutoff_and_later_sales_change_no_forecast(spark):
    past = [(1, -7 * w - 1, 3, False) for w in range(60)] + [(2, -400, 5, False), (2, -3, 50, True)]
    future = [(1, 0, 1, False), (1, 6, 2, False), (1, 7, 4, False), (1, 14, 9, False), (1, 3, 99, True), (3, 1, 7, False)]
    rows = products.demand_forecast(_wh(spark, past + future), CUT, 2).orderBy("product_id", "week_no").collect()
    assert [(r.product_id, r.week_no, r.week_start, r.units) for r in rows] == [
        ("P1", 1, CUT, 3), ("P1", 2, CUT + dt.timedelta(days=7), 4), ("P2", 1, CUT, 0), ("P2", 2, CUT + dt.timedelta(days=7), 0),
    ]
    assert [r.forecast_units for r in rows] == pytest.approx([3, 3, 0, 0])
    before = products.demand_forecast(_wh(spark, past), CUT, 2).orderBy("product_id", "week_no").collect()
    assert [r.forecast_units for r in before] == [r.forecast_units for r in rows]


def test_recent_weeks_weigh_more_when_that_forecasts_better(spark):
    rising = [(1, -7 * w - 1, 1000 - 15 * w, False) for w in range(60)]
    row = products.demand_forecast(_wh(spark, rising), CUT, 1).first()
    mean = sum(1000 - 15 * w for w in range(52)) / 52
    assert mean + 100 < row.forecast_units < 1000


@pytest.mark.parametrize("cut_off", [dt.date(2026, 6, 3), dt.date(2025, 9, 1)])
def test_errors_stay_near_those_of_a_yearly_mean(spark, sf001, cut_off):
    rows = jobs.product_demand_forecast(spark, sf001, cut_off)
    wh = jobs.warehouse(spark, sf001)
    year = wh.fact_transactions.where("not return_flag").join(wh.dim_dates, "date_key").where(
        F.col("full_date").between(cut_off - dt.timedelta(weeks=52), cut_off - dt.timedelta(days=1))
    ).join(wh.dim_products, "product_key").groupBy("product_id").agg((F.sum("quantity") / 52).alias("mean"))
    errors = rows.join(year, "product_id", "left").na.fill(0.0, ["mean"]).agg(
        F.avg((F.col("forecast_units") - F.col("units")) ** 2).alias("ours"), F.avg((F.col("mean") - F.col("units")) ** 2).alias("plain"),
        F.min("forecast_units").alias("least"), F.count_if(F.col("forecast_units").isNull()).alias("missing"),
    ).first()
    assert errors.ours <= 1.1 * errors.plain and errors.least >= 0 and errors.missing == 0
