"""Deal reports on a hand-written star schema."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from cartlens.operators.loyalty import deal_effectiveness


def test_categories_match_whatever_their_case_and_white_space(spark):
    day = dt.date(2024, 5, 1)
    facts = [(1, p, 1, "10.00", "1.00", "9.00", False) for p in (1, 2, 3)]
    wh = SimpleNamespace(
        dim_deals=spark.createDataFrame(
            [(1, "D001", "Spring", day, day, "\u00a0Home\t", None)],
            "deal_key long, deal_id string, deal_name string, start_date date, end_date date, category string, min_purchase decimal(18,2)",
        ),
        dim_products=spark.createDataFrame([(1, "home\t"), (2, " HOME\n"), (3, "Garden")], "product_key long, category string"),
        dim_dates=spark.createDataFrame([(1, day)], "date_key long, full_date date"),
        fact_transactions=spark.createDataFrame(
            facts, "deal_key long, product_key long, date_key long, gross_amount string, discount_amount string, net_amount string, return_flag boolean"
        ).selectExpr("* except (gross_amount, discount_amount, net_amount)", *(f"cast({c} as decimal(18,2)) {c}" for c in ("gross_amount", "discount_amount", "net_amount"))),
    )
    row = deal_effectiveness(wh).first()
    assert (row["sales_inside"], row["sales_outside"], row["wrong_category"], float(row["revenue_inside"])) == (3, 0, 1, 27.0)
