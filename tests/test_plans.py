"""Plan shape: no Python UDFs, filters and columns reach the scan, no Cartesian product of tables."""

from orderlake.plans import customers, orders, report, sales
from orderlake.sources.tables import read_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pruned(spark, data_root):
    tables = read_tables(spark, f"{data_root}/sf0.01")
    plan = _plan(report.order_line_report(tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)" in plan
    assert "ReadSchema: struct<payment_id:bigint,order_id:bigint,amount:double,status:string>" in plan


def test_totals_per_order_shuffle_once(spark, data_root):
    tables = read_tables(spark, f"{data_root}/sf0.01")
    for df in (report.paid_per_order(tables["payments"]), sales.subtotal_per_order(tables["order_items"])):
        assert _plan(df).count("Exchange hashpartitioning") == 1


def test_skew_sensitive_queries_avoid_single_partition_windows(spark, data_root):
    tables = read_tables(spark, f"{data_root}/sf0.01")
    for df in (
        customers.days_between_orders(tables["order_headers"]),
        sales.rank_products_in_category(tables["order_items"], tables["products"]),
        orders.category_month_rollup(tables["order_headers"], tables["order_items"], tables["products"]),
    ):
        plan = _plan(df)
        assert "SinglePartition" not in plan, plan
