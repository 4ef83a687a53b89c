"""Plan properties: built-in expressions only, pruned scans, aggregation before joins."""

from __future__ import annotations

import pytest

from cartlens.plans import jobs

REPORTS = [
    "clean_transactions", "rfm_base", "kpis_lifetime", "dashboard_kpis", "monthly_revenue", "category_revenue",
    "top_products", "deal_usage", "transaction_ledger", "search_transactions", "churn_labels", "scoring_features",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.monthly_revenue(spark, sf001))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    fact = [s for s in schemas if "net_amount" in s]
    assert fact and all(s.startswith("struct<date_key:bigint,net_amount") and "customer_key" not in s for s in fact)


def test_reports_aggregate_facts_before_joining_dimensions(spark, sf001):
    lines = _plan(jobs.category_revenue(spark, sf001)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert any("HashAggregate(keys=[product_key" in line for line in lines[join:])


def test_calendar_moves_only_what_it_needs_of_the_lines(spark, sf001):
    plan = _plan(jobs.date_dimension(spark, sf001))
    lines = [line for line in plan.splitlines() if "ReadSchema: " in line and "transaction_id" in line]
    assert lines and all("product_name" not in line and "unit_price" not in line for line in lines)
    assert "transaction_id#" in plan and not any("SortAggregate(key=[transaction_id" in line for line in plan.splitlines())
