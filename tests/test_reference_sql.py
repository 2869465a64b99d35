"""Every query with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

import pytest

from orderlake.plans import baskets, buyers, catalogue, customers, documents, load, orders, payments, quality, rejects, report, sales, similar_names
from orderlake.streaming import jobs as streaming, overdue
from tests.helpers import assert_same_rows, sql_rows

CASES = [
    (report.run_order_line_report, report.ORDER_LINE_REPORT_SQL),
    (report.run_report_summary, report.REPORT_SUMMARY_SQL),
    (report.run_paid_per_order, report.PAID_PER_ORDER_SQL),
    (report.run_completed_payments, report.COMPLETED_PAYMENTS_SQL),
    (sales.run_subtotal_per_order, sales.SUBTOTAL_PER_ORDER_SQL),
    (sales.run_monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.run_sales_by_shipping_country, sales.SALES_BY_SHIPPING_COUNTRY_SQL),
    (sales.run_order_size_distribution, sales.ORDER_SIZE_DISTRIBUTION_SQL),
    (sales.run_revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (sales.run_category_margin, sales.CATEGORY_MARGIN_SQL),
    (sales.run_top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    (sales.run_rank_products_in_category, sales.RANK_PRODUCTS_IN_CATEGORY_SQL),
    (sales.run_discount_impact, sales.DISCOUNT_IMPACT_SQL),
    (sales.run_inactive_product_sales, sales.INACTIVE_PRODUCT_SALES_SQL),
    (sales.run_stock_shortfall, sales.STOCK_SHORTFALL_SQL),
    (sales.run_line_pricing_check, sales.LINE_PRICING_CHECK_SQL),
    (sales.run_order_total_check, sales.ORDER_TOTAL_CHECK_SQL),
    (orders.run_order_status_breakdown, orders.ORDER_STATUS_BREAKDOWN_SQL),
    (orders.run_cancel_return_rate_by_month, orders.CANCEL_RETURN_RATE_BY_MONTH_SQL),
    (orders.run_avg_order_value_by_month, orders.AVG_ORDER_VALUE_BY_MONTH_SQL),
    (orders.run_shipping_tax_by_state, orders.SHIPPING_TAX_BY_STATE_SQL),
    (orders.run_order_balance, orders.ORDER_BALANCE_SQL),
    (orders.run_payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
    (orders.run_category_month_rollup, orders.CATEGORY_MONTH_ROLLUP_SQL),
    (payments.run_daily_paid_totals, payments.DAILY_PAID_TOTALS_SQL),
    (payments.run_running_revenue_by_day, payments.RUNNING_REVENUE_BY_DAY_SQL),
    (payments.run_payment_method_mix, payments.PAYMENT_METHOD_MIX_SQL),
    (payments.run_split_payment_share, payments.SPLIT_PAYMENT_SHARE_SQL),
    (payments.run_payment_arrival_lag, payments.PAYMENT_ARRIVAL_LAG_SQL),
    (payments.run_payment_timeliness, payments.PAYMENT_TIMELINESS_SQL),
    (payments.run_refund_rate_by_category, payments.REFUND_RATE_BY_CATEGORY_SQL),
    (payments.run_top_customers_by_paid, payments.TOP_CUSTOMERS_BY_PAID_SQL),
    (customers.run_namesake_customers, customers.NAMESAKE_CUSTOMERS_SQL),
    (customers.run_shared_email_accounts, customers.SHARED_EMAIL_ACCOUNTS_SQL),
    (customers.run_customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (customers.run_repeat_customers, customers.REPEAT_CUSTOMERS_SQL),
    (customers.run_customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.run_customer_rfm, customers.CUSTOMER_RFM_SQL),
    (customers.run_days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL),
    (customers.run_customer_order_sessions, customers.CUSTOMER_ORDER_SESSIONS_SQL),
    (customers.run_orders_before_registration, customers.ORDERS_BEFORE_REGISTRATION_SQL),
    (quality.run_check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    (quality.run_check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.run_check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.run_check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.run_orphan_audit, quality.ORPHAN_AUDIT_SQL),
    (quality.run_orphan_orders, quality.ORPHAN_ORDERS_SQL),
    (quality.run_table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (quality.run_exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (quality.run_status_value_audit, quality.STATUS_VALUE_AUDIT_SQL),
    (quality.run_quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL),
    (baskets.run_dense_item_ids, baskets.DENSE_ITEM_IDS_SQL),
    (baskets.run_heavy_hitter_products, baskets.HEAVY_HITTER_PRODUCTS_SQL),
    (baskets.run_product_pair_affinity, baskets.PRODUCT_PAIR_AFFINITY_SQL),
    (load.run_load_dataset, load.LOAD_DATASET_SQL),
    (load.run_table_rebuild, load.TABLE_REBUILD_SQL),
    (load.run_export_tables_csv, load.EXPORT_TABLES_CSV_SQL),
    (streaming.run_payment_stream_dedup, streaming.PAYMENT_STREAM_DEDUP_SQL),
    (streaming.run_paid_per_order_stream, streaming.PAID_PER_ORDER_STREAM_SQL),
    (streaming.run_late_payment_alerts, streaming.LATE_PAYMENT_ALERTS_SQL),
    (streaming.run_hourly_order_intake_stream, streaming.HOURLY_ORDER_INTAKE_STREAM_SQL),
    (streaming.run_line_stream_enrichment, streaming.LINE_STREAM_ENRICHMENT_SQL),
    (catalogue.run_product_price_history, catalogue.PRODUCT_PRICE_HISTORY_SQL),
    (catalogue.run_order_line_margin, catalogue.ORDER_LINE_MARGIN_SQL),
    (documents.run_order_documents, documents.ORDER_DOCUMENTS_SQL),
    (rejects.run_load_with_rejects, rejects.LOAD_WITH_REJECTS_SQL),
    (buyers.run_period_buyers, buyers.PERIOD_BUYERS_SQL),
    (similar_names.run_similar_customer_names, similar_names.SIMILAR_CUSTOMER_NAMES_SQL),
    (overdue.run_overdue_order_alerts, overdue.OVERDUE_ORDER_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    data_dir = f"{data_root}/{folder}"
    df = run(spark, data_dir)
    columns, expected = sql_rows(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def test_report_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = [(r.order_date, r.order_id) for r in report.run_order_line_report(spark, data_dir).collect()]
    assert got == sorted(got, key=lambda x: (-x[0].timestamp(), x[1]))
    preview = report.run_report_preview(spark, data_dir).collect()
    _, expected = sql_rows(data_dir, report.REPORT_PREVIEW_SQL)
    assert [(r.order_date, r.order_id) for r in preview] == [(e[3], e[2]) for e in expected]
