"""The order-line report, its preview and its summary statistics.

The report lists one row per order line with the buyer, the product and the
order's completed-payment total, newest orders first.  Payments are reduced to
one row per order before the join, so an order's lines are not multiplied by
its payments.  The two joins on ``order_id`` sit next to each other and share
one hash partitioning; the product and customer joins follow, the widest
columns (names and emails) last, so that they aren't shuffled again, and Spark
broadcasts a side only when its measured size is under the session's broadcast
threshold, with adaptive execution splitting partitions of hot keys (the guest
account, the best-selling product) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import cents, cents_sum, full_name, mean_cents
from orderlake.plans.sqltext import avg_cents
from orderlake.schemas import MONEY_SUM
from orderlake.session import ensure_checkpoint_dir, new_work_dir
from orderlake.sources.tables import unique_rows

REPORT_COLUMNS = [
    "customer_name",
    "email",
    "order_id",
    "order_date",
    "product_name",
    "quantity",
    "price",
    "total_amount_paid",
]


def completed_payments(payments: DataFrame) -> DataFrame:
    """Payment rows whose status is exactly ``Completed``; other spellings and NULL are dropped."""
    out = unique_rows(payments, "payments").where(F.col("status") == F.lit("Completed"))
    return out.withColumn("amount", cents("amount"))


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Completed-payment total and count per order; refunds are ignored, not subtracted."""
    done = unique_rows(payments.where(F.col("status") == F.lit("Completed")), "payments", ["payment_id", "order_id", "amount"], by="order_id")
    return done.groupBy("order_id").agg(
        cents_sum("amount").alias("total_amount_paid"),
        F.count(F.lit(1)).alias("completed_payments"),
    )


def report_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Report rows with ``item_id`` still attached, unsorted."""
    lines = unique_rows(tables["order_items"], "order_items", ["item_id", "order_id", "product_id", "quantity", "unit_price"], by="order_id")
    orders = unique_rows(tables["order_headers"], "order_headers", ["order_id", "customer_id", "order_date"], by="order_id")
    customers = unique_rows(tables["customers"], "customers").select(
        "customer_id", full_name().alias("customer_name"), "email"
    )
    products = tables["products"].select("product_id", "product_name")
    paid = paid_per_order(tables["payments"]).select("order_id", "total_amount_paid")
    joined = (
        lines.join(orders, "order_id")
        .join(paid, "order_id", "left")
        .join(products, "product_id")
        .join(customers, "customer_id")
    )
    return joined.select(
        "item_id",
        "customer_name",
        "email",
        "order_id",
        "order_date",
        "product_name",
        "quantity",
        cents("unit_price").alias("price"),
        F.coalesce(F.col("total_amount_paid"), F.lit(0).cast(MONEY_SUM)).alias("total_amount_paid"),
    )


def order_line_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The report in its order: newest order first, then order id and line id ascending."""
    return (
        report_lines(tables)
        .orderBy(F.col("order_date").desc(), F.col("order_id").asc(), F.col("item_id").asc())
        .select(*REPORT_COLUMNS)
    )


def report_preview(tables: dict[str, DataFrame], n: int = 20) -> DataFrame:
    """The first ``n`` report rows; the cut is taken before ``item_id`` is dropped (a top-k, not a full sort)."""
    return (
        report_lines(tables)
        .orderBy(F.col("order_date").desc(), F.col("order_id").asc(), F.col("item_id").asc())
        .limit(n)
        .select(*REPORT_COLUMNS)
    )


def report_summary(report: DataFrame) -> DataFrame:
    """One row of statistics over report rows.

    Names are counted, not ids, so namesakes merge.  ``revenue_line_weighted``
    adds an order's paid total once per line, which is how the report statistic is defined;
    ``revenue_paid`` counts it once per order.  The per-order figure is taken
    with a grouped aggregate (the value is constant within an order) and
    attached to the line statistics as scalar subqueries.  The needed columns are
    checkpointed once, so the report's joins do not run for each of them.
    """
    ensure_checkpoint_dir(report.sparkSession)
    report = report.select("customer_name", "order_id", "product_name", "quantity", "total_amount_paid").checkpoint()
    line_stats = report.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("customer_name").alias("unique_customers"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_distinct("product_name").alias("unique_products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        cents_sum("total_amount_paid").alias("revenue_line_weighted"),
    )
    per_order = report.groupBy("order_id").agg(F.max("total_amount_paid").alias("paid"))
    revenue_paid = per_order.agg(cents_sum("paid")).scalar()
    orders = per_order.agg(F.count(F.lit(1))).scalar()
    return line_stats.select(
        "total_records",
        "unique_customers",
        "unique_orders",
        "unique_products",
        "total_quantity",
        "revenue_line_weighted",
        revenue_paid.alias("revenue_paid"),
        mean_cents(revenue_paid, orders).alias("avg_order_value"),
    )


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write the whole report as CSV with a header, replacing earlier output at ``path``."""
    from orderlake.sources.csv import write_csv

    write_csv(report, path)


# Reference SQL (DuckDB) for the report, over the raw tables registered as views.
ORDER_LINE_REPORT_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items),
     orders AS (SELECT DISTINCT * FROM order_headers),
     custs AS (SELECT DISTINCT * FROM customers),
     paid AS (
        SELECT order_id, SUM(CAST(amount AS DECIMAL(18,2))) AS total_amount_paid
        FROM (SELECT DISTINCT * FROM payments) p
        WHERE status = 'Completed'
        GROUP BY order_id)
SELECT c.first_name || ' ' || c.last_name AS customer_name,
       c.email, o.order_id, o.order_date, p.product_name, i.quantity,
       CAST(i.unit_price AS DECIMAL(18,2)) AS price,
       CAST(COALESCE(paid.total_amount_paid, 0) AS DECIMAL(28,2)) AS total_amount_paid
FROM items i
JOIN orders o ON i.order_id = o.order_id
JOIN custs c ON o.customer_id = c.customer_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN paid ON o.order_id = paid.order_id
ORDER BY o.order_date DESC, o.order_id, i.item_id
"""

REPORT_PREVIEW_SQL = ORDER_LINE_REPORT_SQL + "LIMIT 20\n"

REPORT_SUMMARY_SQL = """
WITH report AS (""" + ORDER_LINE_REPORT_SQL + """),
per_order AS (SELECT order_id, MAX(total_amount_paid) AS paid FROM report GROUP BY order_id)
SELECT COUNT(*) AS total_records,
       COUNT(DISTINCT customer_name) AS unique_customers,
       COUNT(DISTINCT order_id) AS unique_orders,
       COUNT(DISTINCT product_name) AS unique_products,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(total_amount_paid), 0) AS DECIMAL(28,2)) AS revenue_line_weighted,
       (SELECT CAST(COALESCE(SUM(paid), 0) AS DECIMAL(28,2)) FROM per_order) AS revenue_paid,
       (SELECT """ + avg_cents("SUM(paid)", "COUNT(*)") + """ FROM per_order) AS avg_order_value
FROM report
"""

PAID_PER_ORDER_SQL = """
SELECT order_id,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount_paid,
       COUNT(*) AS completed_payments
FROM (SELECT DISTINCT * FROM payments) p
WHERE status = 'Completed'
GROUP BY order_id
"""

COMPLETED_PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_date, payment_method,
       CAST(amount AS DECIMAL(18,2)) AS amount, status, transaction_id, recorded_at
FROM (SELECT DISTINCT * FROM payments) p
WHERE status = 'Completed'
"""


def run_order_line_report(spark, data_dir: str):
    """Report over the tables in ``data_dir``, also exported as CSV below the shared folder."""
    from orderlake.sources.tables import read_tables

    ensure_checkpoint_dir(spark)
    report = order_line_report(read_tables(spark, data_dir)).checkpoint()  # for the export and for the caller
    export_report_csv(report, f"{new_work_dir(spark, 'order_line_report')}/report_csv")
    return report


def run_report_preview(spark, data_dir: str):
    from orderlake.sources.tables import read_tables

    return report_preview(read_tables(spark, data_dir))


def run_report_summary(spark, data_dir: str):
    from orderlake.sources.tables import read_tables

    return report_summary(report_lines(read_tables(spark, data_dir)))


def run_paid_per_order(spark, data_dir: str):
    from orderlake.sources.tables import read_table

    return paid_per_order(read_table(spark, data_dir, "payments"))


def run_completed_payments(spark, data_dir: str):
    from orderlake.sources.tables import read_table

    return completed_payments(read_table(spark, data_dir, "payments"))
