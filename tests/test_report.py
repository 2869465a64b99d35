"""The report and its summary on hand-checked rows."""

from decimal import Decimal

from orderlake.plans.report import order_line_report, report_lines, report_preview, report_summary
from tests.fixtures import small_tables


def test_report_rows_and_order(spark):
    rows = order_line_report(small_tables(spark)).collect()
    # Order 5 has no lines, order 6's buyer has a NULL last name (kept, with a NULL name).
    assert [(r.order_id, r.product_name, r.total_amount_paid) for r in rows] == [
        (6, "Rug", Decimal("0.00")),
        (4, "Lamp", Decimal("0.00")),
        (2, "Lamp", Decimal("9.05")),
        (3, "Desk", Decimal("0.00")),
        (1, "Lamp", Decimal("100.00")),
        (1, "Desk", Decimal("100.00")),
    ]
    assert rows[0].customer_name is None
    assert rows[2].customer_name == "Ada Lin"
    assert rows[4].price == Decimal("9.05")


def test_summary_counts_names_and_weights_revenue(spark):
    row = report_summary(report_lines(small_tables(spark))).collect()[0]
    assert row.total_records == 6
    assert row.unique_customers == 2  # "Ada Lin" twice merges; NULL name not counted
    assert row.unique_orders == 5
    assert row.unique_products == 3
    assert row.total_quantity == 9
    assert row.revenue_line_weighted == Decimal("209.05")
    assert row.revenue_paid == Decimal("109.05")
    assert row.avg_order_value == Decimal("21.81")


def test_summary_of_empty_report(spark):
    tables = small_tables(spark)
    empty = {k: v.limit(0) for k, v in tables.items()}
    row = report_summary(report_lines(empty)).collect()[0]
    assert (row.total_records, row.unique_orders, row.total_quantity) == (0, 0, 0)
    assert row.revenue_line_weighted == Decimal("0.00") and row.revenue_paid == Decimal("0.00")
    assert row.avg_order_value is None


def test_preview_is_a_top_k(spark):
    df = report_preview(small_tables(spark), n=2)
    assert [r.order_id for r in df.collect()] == [6, 4]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
