"""Every deterministic job equals its reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from cartlens.plans import jobs
from cartlens.plans import reference_sql as ref
from oracle import assert_same, duck

# (job, reference SQL, result is ordered)
CASES = {
    "extract_customer_feed": (jobs.extract_customer_feed, ref.EXTRACT_CUSTOMER_FEED_SQL, False),
    "extract_transaction_feed": (jobs.extract_transaction_feed, ref.EXTRACT_TRANSACTION_FEED_SQL, False),
    "extract_deal_feed": (jobs.extract_deal_feed, ref.EXTRACT_DEAL_FEED_SQL, False),
    "normalize_customers": (jobs.normalize_customers, ref.NORMALIZE_CUSTOMERS_SQL, False),
    "clean_customers": (jobs.clean_customers, ref.CLEAN_CUSTOMERS_SQL, False),
    "clean_deals": (jobs.clean_deals, ref.CLEAN_DEALS_SQL, False),
    "coerce_transactions": (jobs.coerce_transactions, ref.COERCE_TRANSACTIONS_SQL, False),
    "transaction_amounts": (jobs.transaction_amounts, ref.TRANSACTION_AMOUNTS_SQL, False),
    "clean_transactions": (jobs.clean_transactions, ref.CLEAN_TRANSACTIONS_SQL, False),
    "etl_row_counts": (jobs.etl_row_counts, ref.ETL_ROW_COUNTS_SQL, False),
    "date_dimension": (jobs.date_dimension, ref.DATE_DIMENSION_SQL, False),
    "product_dimension": (jobs.product_dimension, ref.PRODUCT_DIMENSION_SQL, False),
    "warehouse_etl_run": (jobs.warehouse_etl_run, ref.WAREHOUSE_ETL_RUN_SQL, False),
    "upsert_customers": (jobs.upsert_customers, ref.UPSERT_CUSTOMERS_SQL, False),
    "upsert_deals": (jobs.upsert_deals, ref.UPSERT_DEALS_SQL, False),
    "upsert_products": (jobs.upsert_products, ref.UPSERT_PRODUCTS_SQL, False),
    "append_dates": (jobs.append_dates, ref.APPEND_DATES_SQL, False),
    "rfm_base": (jobs.rfm_base, ref.RFM_BASE_SQL, False),
    "recency_score": (jobs.recency_score, ref.RECENCY_SCORE_SQL, False),
    "frequency_monetary_scores": (jobs.frequency_monetary_scores, ref.FREQUENCY_MONETARY_SCORES_SQL, False),
    "rfm_scores": (jobs.rfm_scores, ref.RFM_SCORES_SQL, False),
    "segment_labels": (jobs.segment_labels, ref.SEGMENT_LABELS_SQL, False),
    "churn_risk_rules": (jobs.churn_risk_rules, ref.CHURN_RISK_RULES_SQL, False),
    "rfm_segment_counts": (jobs.rfm_segment_counts, ref.RFM_SEGMENT_COUNTS_SQL, True),
    "rfm_segmentation_run": (jobs.rfm_segmentation_run, ref.RFM_SEGMENTATION_RUN_SQL, False),
    "churn_labels": (jobs.churn_labels, ref.CHURN_LABELS_SQL, False),
    "churn_training_set_run": (jobs.churn_training_set_run, ref.CHURN_TRAINING_SET_RUN_SQL, False),
    "class_balance": (jobs.class_balance, ref.CLASS_BALANCE_SQL, False),
    "feature_matrix": (jobs.feature_matrix, ref.FEATURE_MATRIX_SQL, False),
    "holdout_metrics": (jobs.holdout_metrics, ref.HOLDOUT_METRICS_SQL, False),
    "scoring_features": (jobs.scoring_features, ref.SCORING_FEATURES_SQL, False),
    "kpis_lifetime": (jobs.kpis_lifetime, ref.KPIS_LIFETIME_SQL, False),
    "dashboard_kpis": (jobs.dashboard_kpis, ref.DASHBOARD_KPIS_SQL, False),
    "monthly_revenue": (jobs.monthly_revenue, ref.MONTHLY_REVENUE_SQL, True),
    "category_revenue": (jobs.category_revenue, ref.CATEGORY_REVENUE_SQL, True),
    "top_products": (jobs.top_products, ref.TOP_PRODUCTS_SQL, True),
    "deal_usage": (jobs.deal_usage, ref.DEAL_USAGE_SQL, True),
    "segment_distribution": (jobs.segment_distribution, ref.SEGMENT_DISTRIBUTION_SQL, True),
    "segment_risk_summary": (jobs.segment_risk_summary, ref.SEGMENT_RISK_SUMMARY_SQL, True),
    "churn_summary": (jobs.churn_summary, ref.CHURN_SUMMARY_SQL, True),
    "risk_distribution": (jobs.risk_distribution, ref.RISK_DISTRIBUTION_SQL, True),
    "risk_tiers": (jobs.risk_tiers, ref.RISK_TIERS_SQL, False),
    "customers_by_city": (jobs.customers_by_city, ref.CUSTOMERS_BY_CITY_SQL, True),
    "customers_by_segment": (jobs.customers_by_segment, ref.CUSTOMERS_BY_SEGMENT_SQL, True),
    "customer_profile": (jobs.customer_profile, ref.CUSTOMER_PROFILE_SQL, False),
    "customer_history": (jobs.customer_history, ref.CUSTOMER_HISTORY_SQL, True),
    "transaction_ledger": (jobs.transaction_ledger, ref.TRANSACTION_LEDGER_SQL, True),
    "search_transactions": (jobs.search_transactions, ref.SEARCH_TRANSACTIONS_SQL, False),
    "search_customers": (jobs.search_customers, ref.SEARCH_CUSTOMERS_SQL, False),
    "sales_by_category": (jobs.sales_by_category, ref.SALES_BY_CATEGORY_SQL, True),
    "rfm_listing": (jobs.rfm_listing, ref.RFM_LISTING_SQL, False),
    "segment_members": (jobs.segment_members, ref.SEGMENT_MEMBERS_SQL, True),
    "prediction_listing": (jobs.prediction_listing, ref.PREDICTION_LISTING_SQL, True),
    "top_at_risk": (jobs.top_at_risk, ref.TOP_AT_RISK_SQL, True),
    "replaced_feed_values": (jobs.replaced_feed_values, ref.REPLACED_FEED_VALUES_SQL, False),
    "customer_lifetime_value": (jobs.customer_lifetime_value, ref.CUSTOMER_LIFETIME_VALUE_SQL, False),
    "cohort_retention": (jobs.cohort_retention, ref.COHORT_RETENTION_SQL, False),
    "segment_migration": (jobs.segment_migration, ref.SEGMENT_MIGRATION_SQL, False),
    "deal_effectiveness": (jobs.deal_effectiveness, ref.DEAL_EFFECTIVENESS_SQL, False),
    "customer_versions": (jobs.customer_versions, ref.CUSTOMER_VERSIONS_SQL, False),
    "products_bought_together": (jobs.products_bought_together, ref.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "customers_with_rfm": (jobs.customers_with_rfm, ref.CUSTOMERS_WITH_RFM_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, path), duck(path), sql, ordered=ordered)
