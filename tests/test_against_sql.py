"""Every job with equivalent SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from feeledger.operators import access, balances, collections, dashboard, entry, quality, reports
from feeledger.plans import catalogue, jobs, streams
from tests.sqlcheck import difference

CASES = {
    "user_scopes": (catalogue.user_scopes, access.USER_SCOPES_SQL),
    "visible_sales": (catalogue.visible_sales, access.VISIBLE_SALES_SQL),
    "sales_in_period": (catalogue.sales_in_period, dashboard.SALES_IN_PERIOD_SQL),
    "resolve_branch_ids": (catalogue.resolve_branch_ids, entry.RESOLVE_BRANCH_IDS_SQL),
    "branch_balances": (catalogue.branch_balances, collections.BRANCH_BALANCES_SQL),
    "product_balances": (catalogue.product_balances, collections.PRODUCT_BALANCES_SQL),
    "dashboard_by_user": (catalogue.dashboard_by_user, dashboard.DASHBOARD_BY_USER_SQL),
    "dashboard_filter_grid": (catalogue.dashboard_filter_grid, dashboard.DASHBOARD_FILTER_GRID_SQL),
    "overpaid_sales": (catalogue.overpaid_sales, collections.OVERPAID_SALES_SQL),
    "fully_paid_open_sales": (catalogue.fully_paid_open_sales, collections.FULLY_PAID_OPEN_SALES_SQL),
    "unpaid_sales": (catalogue.unpaid_sales, collections.UNPAID_SALES_SQL),
    "backdated_payments": (catalogue.backdated_payments, collections.BACKDATED_PAYMENTS_SQL),
    "monthly_collections": (catalogue.monthly_collections, collections.MONTHLY_COLLECTIONS_SQL),
    "monthly_enrolments": (catalogue.monthly_enrolments, collections.MONTHLY_ENROLMENTS_SQL),
    "build_ledger": (jobs.build_ledger, balances.LEDGER_SQL),
    "dashboard_listing": (catalogue.dashboard_listing, dashboard.DASHBOARD_LISTING_SQL),
    "dashboard_summary": (catalogue.dashboard_summary, dashboard.DASHBOARD_SUMMARY_SQL),
    "dashboard_summary_text": (catalogue.dashboard_summary_text, dashboard.DASHBOARD_SUMMARY_TEXT_SQL),
    "stream_balances": (streams.stream_balances, balances.LEDGER_WITH_FEED_SQL),
    "refresh_balances": (jobs.refresh_balances, balances.LEDGER_WITH_FEED_SQL),
    "ingest_sales": (jobs.ingest_sales, jobs.INGEST_SALES_SQL),
    "ingest_payments": (jobs.ingest_payments, jobs.INGEST_PAYMENTS_SQL),
    "load_branches": (jobs.load_branches, reports.ALL_BRANCHES_SQL),
    "reload_users": (jobs.reload_users, jobs.RELOAD_USERS_SQL),
    "payment_entry_choices": (catalogue.payment_entry_choices, entry.PAYMENT_ENTRY_CHOICES_SQL),
    "validate_sales": (catalogue.validate_sales, entry.VALIDATE_SALES_SQL),
    "validate_payments": (catalogue.validate_payments, entry.VALIDATE_PAYMENTS_SQL),
    "orphan_references": (catalogue.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "duplicate_keys": (catalogue.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "column_violations": (catalogue.column_violations, quality.COLUMN_VIOLATIONS_SQL),
    "normalize_enums": (catalogue.normalize_enums, quality.NORMALIZE_ENUMS_SQL),
    "double_entry_payments": (catalogue.double_entry_payments, quality.DOUBLE_ENTRY_PAYMENTS_SQL),
    "report_all_sales": (catalogue.report_all_sales, reports.ALL_SALES_SQL),
    "report_all_branches": (catalogue.report_all_branches, reports.ALL_BRANCHES_SQL),
    "report_all_payments": (catalogue.report_all_payments, reports.ALL_PAYMENTS_SQL),
    "report_open_sales": (catalogue.report_open_sales, reports.OPEN_SALES_SQL),
    "report_total_gross": (catalogue.report_total_gross, reports.TOTAL_GROSS_SQL),
    "report_total_received": (catalogue.report_total_received, reports.TOTAL_RECEIVED_SQL),
    "report_total_pending": (catalogue.report_total_pending, reports.TOTAL_PENDING_SQL),
    "report_average_gross": (catalogue.report_average_gross, reports.AVERAGE_GROSS_SQL),
    "report_high_pending": (catalogue.report_high_pending, reports.HIGH_PENDING_SQL),
    "report_top_sales": (catalogue.report_top_sales, reports.TOP_SALES_SQL),
    "report_top_branch": (catalogue.report_top_branch, reports.TOP_BRANCH_SQL),
    "branch_method_mix": (catalogue.branch_method_mix, collections.BRANCH_METHOD_MIX_SQL),
    "payment_running_balance": (catalogue.payment_running_balance, collections.PAYMENT_RUNNING_BALANCE_SQL),
    "top_pending_by_branch": (catalogue.top_pending_by_branch, collections.TOP_PENDING_BY_BRANCH_SQL),
    "balances_as_of": (catalogue.balances_as_of, balances.BALANCES_AS_OF_SQL),
    "stream_branch_collections": (streams.stream_branch_collections, streams.STREAM_BRANCH_COLLECTIONS_SQL),
    "feed_daily_totals": (streams.feed_daily_totals, streams.FEED_DAILY_TOTALS_SQL),
    "late_feed_payments": (catalogue.late_feed_payments, catalogue.LATE_FEED_PAYMENTS_SQL),
    "unmatched_feed_payments": (catalogue.unmatched_feed_payments, catalogue.UNMATCHED_FEED_PAYMENTS_SQL),
    "namesake_branches": (catalogue.namesake_branches, quality.NAMESAKE_BRANCHES_SQL),
    "receivables_ageing": (catalogue.receivables_ageing, collections.RECEIVABLES_AGEING_SQL),
    "collection_rate_by_cohort": (catalogue.collection_rate_by_cohort, collections.COLLECTION_RATE_BY_COHORT_SQL),
    "stalled_collections": (catalogue.stalled_collections, collections.STALLED_COLLECTIONS_SQL),
    "access_gaps": (catalogue.access_gaps, quality.ACCESS_GAPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    assert difference(job(spark, root), sql, root) is None


def test_branch_names_keep_repeats(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert difference(catalogue.branch_names(spark, root), "SELECT branch_name FROM branches", root) is None


def test_running_balance_of_hot_sales_matches_sql(spark, data_dir):
    # Short runs spread the hot sale over many of them.
    from feeledger.sources.tables import Tables

    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    df = collections.payment_running_balance(t.payments, t.sales, run_length=64)
    assert difference(df, collections.PAYMENT_RUNNING_BALANCE_SQL, root) is None


JOIN_HEAVY = [
    "build_ledger",
    "visible_sales",
    "dashboard_listing",
    "dashboard_by_user",
    "dashboard_filter_grid",
    "payment_running_balance",
    "double_entry_payments",
    "orphan_references",
    "backdated_payments",
    "validate_sales",
    "refresh_balances",
    "branch_method_mix",
]


@pytest.mark.parametrize("name", JOIN_HEAVY)
def test_sort_merge_plans_match_sql(spark, data_dir, name):
    # With broadcasts off every join takes the sort-merge form it has on large tables.
    job, sql = CASES[name]
    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert difference(job(spark, root), sql, root) is None
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
