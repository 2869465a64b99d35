"""Generate, export as CSV, load behind the checks, report and summarise: the whole chain."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.plans.generate import GENERATED_NAMES, GenerationConfig, generate_dataset
from orderlake.plans.load import load_dataset, read_csv_tables
from orderlake.plans.report import ORDER_LINE_REPORT_SQL, order_line_report, report_lines, report_summary
from orderlake.sources.stored import read_stored
from orderlake.sources.tables import run_sql
from tests.helpers import assert_same_rows


def test_generated_csv_loads_and_reports(spark, scratch):
    cfg = GenerationConfig(customers=120, products=30, orders=200)
    counts = {r.table_name: r.row_count for r in generate_dataset(spark, cfg, f"{scratch}/csv").collect()}
    assert counts["customers"] == 120 and counts["orders"] == 200
    tables = read_csv_tables(spark, f"{scratch}/csv", GENERATED_NAMES)
    audit, accepted = load_dataset(spark, tables, f"{scratch}/stored")
    assert accepted, [r for r in audit.collect() if r.n and r.check_name != "row_count"]
    stored = {t: read_stored(spark, f"{scratch}/stored", t) for t in tables}
    report = order_line_report(tables)
    assert report.count() == counts["order_items"]
    summary = report_summary(report_lines(tables)).collect()[0]
    completed = stored["payments"].where(F.col("status") == "Completed").agg(F.sum("amount")).first()[0] or Decimal("0")
    paid_orders_with_lines = (
        stored["payments"].where(F.col("status") == "Completed").join(stored["order_items"].select("order_id").distinct(), "order_id")
    )
    assert summary.revenue_paid == (paid_orders_with_lines.agg(F.sum("amount")).first()[0] or Decimal("0.00"))
    assert summary.revenue_paid <= completed
    assert summary.unique_orders == stored["order_items"].select("order_id").distinct().count()


def test_report_through_spark_sql_matches_the_dataframe_job(spark, data_root):
    from orderlake.sources.tables import read_tables

    tables = read_tables(spark, f"{data_root}/odd")
    via_sql = run_sql(spark, tables, ORDER_LINE_REPORT_SQL)
    assert_same_rows(via_sql.collect(), order_line_report(tables).collect())
