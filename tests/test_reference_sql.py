"""Each query against its DuckDB reference SQL over the same source tables."""

import os

import pytest
from oracle import compare, duckdb_rows

from atelier import jobs
from atelier.plans import audits, histories, report, tracing, warehouse
from atelier.sources import staging

CASES = {
    "stage_sources": (jobs.stage_sources, staging.STAGED_ORDERS_SQL),
    "conform_wide": (jobs.conform_wide, staging.CONFORM_WIDE_SQL),
    "conform_catalog": (jobs.conform_catalog, staging.CONFORM_CATALOG_SQL),
    "conform_shop": (jobs.conform_shop, staging.CONFORM_SHOP_SQL),
    "conform_feed": (jobs.conform_feed, staging.CONFORM_FEED_SQL),
    "latest_extraction": (jobs.latest_extraction, staging.LATEST_EXTRACTION_SQL),
    "normalize_status": (jobs.normalize_status, staging.NORMALIZE_STATUS_SQL),
    "quarantine_rejects": (jobs.quarantine_rejects, staging.QUARANTINE_REJECTS_SQL),
    "resolve_duplicate_keys": (jobs.resolve_duplicate_keys, warehouse.RESOLVE_DUPLICATE_KEYS_SQL),
    "lookup_surrogate_keys": (jobs.lookup_surrogate_keys, warehouse.LOOKUP_SURROGATE_KEYS_SQL),
    "load_warehouse": (jobs.load_warehouse, warehouse.LOAD_WAREHOUSE_SQL),
    "customer_report": (jobs.customer_report, report.CUSTOMER_REPORT_SQL),
    "customer_report_all_ties": (jobs.customer_report_all_ties, report.CUSTOMER_REPORT_ALL_TIES_SQL),
    "top_category_per_month": (jobs.top_category_per_month, report.TOP_CATEGORY_PER_MONTH_SQL),
    "top_craftsman_per_customer": (jobs.top_craftsman_per_customer, report.TOP_CRAFTSMAN_PER_CUSTOMER_SQL),
    "median_completion_days": (jobs.median_completion_days, report.MEDIAN_COMPLETION_DAYS_SQL),
    "check_constraints": (jobs.check_constraints, report.CHECK_CONSTRAINTS_SQL),
    "monthly_platform_revenue": (jobs.monthly_platform_revenue, report.MONTHLY_PLATFORM_REVENUE_SQL),
    "category_monthly_trend": (jobs.category_monthly_trend, report.CATEGORY_MONTHLY_TREND_SQL),
    "completion_time_by_category": (jobs.completion_time_by_category, report.COMPLETION_TIME_BY_CATEGORY_SQL),
    "customer_retention_cohorts": (jobs.customer_retention_cohorts, report.CUSTOMER_RETENTION_COHORTS_SQL),
    "top_craftsmen_by_revenue": (jobs.top_craftsmen_by_revenue, report.TOP_CRAFTSMEN_BY_REVENUE_SQL),
    "status_counts_per_month": (jobs.status_counts_per_month, report.STATUS_COUNTS_PER_MONTH_SQL),
    "monthly_spend_and_fee": (jobs.monthly_spend_and_fee, report.MONTHLY_SPEND_AND_FEE_SQL),
    "related_craftsmen": (jobs.related_craftsmen, report.RELATED_CRAFTSMEN_SQL),
    "trace_orders": (jobs.trace_orders, tracing.TRACE_ORDERS_SQL),
    "order_status_history": (jobs.order_status_history, histories.ORDER_STATUS_HISTORY_SQL),
    "address_history": (jobs.address_history, histories.ADDRESS_HISTORY_SQL),
    "audit_nulls": (jobs.audit_nulls, audits.AUDIT_NULLS_SQL),
    "audit_duplicate_order_ids": (jobs.audit_duplicate_order_ids, audits.AUDIT_DUPLICATE_ORDER_IDS_SQL),
    "audit_duplicate_customer_product": (
        jobs.audit_duplicate_customer_product,
        audits.AUDIT_DUPLICATE_CUSTOMER_PRODUCT_SQL,
    ),
    "audit_repeat_customers": (jobs.audit_repeat_customers, audits.AUDIT_REPEAT_CUSTOMERS_SQL),
    "audit_cross_source_ids": (jobs.audit_cross_source_ids, audits.AUDIT_CROSS_SOURCE_IDS_SQL),
    "profile_status_values": (jobs.profile_status_values, audits.PROFILE_STATUS_VALUES_SQL),
    "audit_orphan_orders": (jobs.audit_orphan_orders, audits.AUDIT_ORPHAN_ORDERS_SQL),
    "audit_duplicate_entity_ids": (jobs.audit_duplicate_entity_ids, audits.AUDIT_DUPLICATE_ENTITY_IDS_SQL),
    "audit_natural_key_conflicts": (jobs.audit_natural_key_conflicts, audits.AUDIT_NATURAL_KEY_CONFLICTS_SQL),
    "audit_late_rows": (jobs.audit_late_rows, audits.AUDIT_LATE_ROWS_SQL),
    "audit_price_restatements": (jobs.audit_price_restatements, audits.AUDIT_PRICE_RESTATEMENTS_SQL),
    "source_overlap_report": (jobs.source_overlap_report, audits.SOURCE_OVERLAP_REPORT_SQL),
    "audit_exact_duplicates": (jobs.audit_exact_duplicates, audits.AUDIT_EXACT_DUPLICATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tiny_dir, name):
    query, sql = CASES[name]
    only_spark, only_sql = compare(query(spark, tiny_dir), duckdb_rows(tiny_dir, sql))
    assert only_spark == [] and only_sql == []


@pytest.mark.parametrize("name", ["customer_report", "stage_sources", "audit_nulls", "audit_orphan_orders", "trace_orders", "order_status_history", "address_history"])
def test_matches_reference_sql_on_dirty_tables(spark, name):
    """The small copy of the tables with extra NULLs, repeated rows and repeated keys."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no dirty copy of the tables")
    query, sql = CASES[name]
    only_spark, only_sql = compare(query(spark, path), duckdb_rows(path, sql))
    assert only_spark == [] and only_sql == []
