"""Order-level figures: status mix, monthly rates and averages, shipping and tax, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents, cents_sum, mean_cents, month_start
from orderlake.operators.sampling import stratified_sample
from orderlake.plans.report import paid_per_order
from orderlake.plans.sqltext import avg_cents
from orderlake.schemas import MONEY_SUM
from orderlake.sources.tables import read_table, read_tables, unique_rows


def _orders(orders: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(orders, "order_headers", ["order_id", *cols])


def _share(count_col: str, *partition: str):
    """A group's count over the total of its partition, computed on the (small) grouped result."""
    return F.col(count_col).cast("double") / F.sum(count_col).over(Window.partitionBy(*partition))


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders, order value and share per status exactly as stored (spelling variants kept apart)."""
    agg = _orders(orders, "status", "total_amount").groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), cents_sum("total_amount").alias("total_amount")
    )
    return agg.withColumn("share", _share("orders"))


def cancel_return_rate_by_month(orders: DataFrame) -> DataFrame:
    agg = _orders(orders, "order_date", "status").groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("status") == "Returned").alias("returned"),
    )
    return agg.select(
        "month",
        "orders",
        "cancelled",
        "returned",
        (F.col("cancelled") / F.col("orders")).alias("cancel_rate"),
        (F.col("returned") / F.col("orders")).alias("return_rate"),
    )


def avg_order_value_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Mean order total and mean completed payment per order (unpaid orders count 0), per month."""
    paid = paid_per_order(payments).select("order_id", "total_amount_paid")
    base = _orders(orders, "order_date", "total_amount").join(paid, "order_id", "left")
    agg = base.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents("total_amount")).alias("_total"),
        F.coalesce(F.sum("total_amount_paid"), F.lit(0)).alias("_paid"),
    )
    return agg.select(
        "month",
        "orders",
        mean_cents("_total", "orders").alias("avg_total"),
        mean_cents("_paid", "orders").alias("avg_paid"),
    )


def shipping_tax_by_state(orders: DataFrame) -> DataFrame:
    agg = _orders(orders, "shipping_state", "shipping_cost", "tax_amount").groupBy("shipping_state").agg(
        F.count(F.lit(1)).alias("orders"),
        cents_sum("shipping_cost").alias("shipping"),
        cents_sum("tax_amount").alias("tax"),
        F.count("shipping_cost").alias("_n"),
    )
    return agg.select("shipping_state", "orders", "shipping", "tax", mean_cents("shipping", "_n").alias("avg_shipping"))


def order_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose completed payments do not match their total: still due (positive) or overpaid."""
    paid = paid_per_order(payments).select("order_id", "total_amount_paid")
    base = _orders(orders, "customer_id", "status", "total_amount").join(paid, "order_id", "left")
    out = base.select(
        "order_id",
        "customer_id",
        "status",
        cents("total_amount").alias("total_amount"),
        F.coalesce("total_amount_paid", F.lit(0).cast(MONEY_SUM)).alias("paid"),
    ).withColumn("balance", (F.col("total_amount") - F.col("paid")).cast(MONEY_SUM))
    return out.where(F.col("balance") != 0)


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payment rows of any status do not add up to the order total."""
    per_order = unique_rows(payments, "payments", ["payment_id", "order_id", "amount"]).groupBy("order_id").agg(
        cents_sum("amount").alias("payments_total"), F.count(F.lit(1)).alias("payment_count")
    )
    base = _orders(orders, "total_amount").join(per_order, "order_id")
    out = base.select("order_id", cents("total_amount").alias("total_amount"), "payments_total", "payment_count")
    return out.where(F.col("payments_total") != F.col("total_amount"))


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Orders and distinct customers per month.

    Orders are first counted per month and customer, on the map side already,
    so an account with very many orders weighs no more than any other.  The
    number of such rows is then exact and needs no estimate.
    """
    base = _orders(orders, "order_date", "customer_id").withColumn("month", month_start("order_date"))
    per_customer = base.groupBy("month", "customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    return per_customer.groupBy("month").agg(
        F.sum("_orders").alias("exact_orders"), F.count("customer_id").alias("est_customers")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per status (rank error about n/accuracy)."""
    base = _orders(orders, "status", "total_amount").select("status", cents("total_amount").alias("v"))
    agg = base.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("v", list(QUANTILES), accuracy).alias("_values"),
    )
    exploded = agg.select(
        "status",
        "orders",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_values").alias("v"))),
    )
    return exploded.select(
        "status",
        F.col("col.q").alias("quantile"),
        F.col("col.v").cast("decimal(18,2)").alias("value"),
        "orders",
    )


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable ``fraction`` sample of distinct orders, drawn within each status group."""
    base = _orders(orders, "customer_id", "order_date", "status", "total_amount")
    return stratified_sample(base, "order_id", "status", fraction, seed)


def category_month_rollup(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue and units per month and category, with month subtotals and a grand total.

    Lines are first reduced to one row per (month, category); the rollup's
    row expansion then runs over that small table only.
    """
    lines = unique_rows(items, "order_items", ["item_id", "order_id", "product_id", "quantity", "subtotal"])
    heads = _orders(orders, "order_date").select("order_id", month_start("order_date").alias("month"))
    cells = (
        lines.join(heads, "order_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("month", "category")
        .agg(cents_sum("subtotal").alias("line_revenue"), F.sum("quantity").alias("units"))
    )
    # A cell of nothing gives the total its row even without lines; it counts for no other row.
    nothing = orders.sparkSession.range(1).selectExpr("CAST(NULL AS date) AS month", "CAST(NULL AS string) AS category", "0 AS line_revenue", "0L AS units", "0 AS _cells")
    rolled = cells.withColumn("_cells", F.lit(1)).unionByName(nothing).rollup("month", "category").agg(
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("_cells").alias("_cells"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month_category").when(F.col("_gid") == 1, "month").otherwise("all")
    return rolled.where("_gid = 3 OR _cells > 0").select(level.alias("level"), "month", "category", "line_revenue", "units")


def run_order_status_breakdown(spark, data_dir):
    return order_status_breakdown(read_table(spark, data_dir, "order_headers"))


def run_cancel_return_rate_by_month(spark, data_dir):
    return cancel_return_rate_by_month(read_table(spark, data_dir, "order_headers"))


def run_avg_order_value_by_month(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "payments"])
    return avg_order_value_by_month(t["order_headers"], t["payments"])


def run_shipping_tax_by_state(spark, data_dir):
    return shipping_tax_by_state(read_table(spark, data_dir, "order_headers"))


def run_order_balance(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "payments"])
    return order_balance(t["order_headers"], t["payments"])


def run_payment_reconciliation(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "payments"])
    return payment_reconciliation(t["order_headers"], t["payments"])


def run_approx_distinct_customers(spark, data_dir):
    return approx_distinct_customers(read_table(spark, data_dir, "order_headers"))


def run_approx_order_value_quantiles(spark, data_dir):
    return approx_order_value_quantiles(read_table(spark, data_dir, "order_headers"))


def run_stratified_order_sample(spark, data_dir):
    return stratified_order_sample(read_table(spark, data_dir, "order_headers"))


def run_category_month_rollup(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items", "products"])
    return category_month_rollup(t["order_headers"], t["order_items"], t["products"])


# Reference SQL (DuckDB) over the raw tables registered as views.
ORDER_STATUS_BREAKDOWN_SQL = """
SELECT status, COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM order_headers) GROUP BY status
"""

CANCEL_RETURN_RATE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE status = 'Returned') AS returned,
       COUNT(*) FILTER (WHERE status = 'Cancelled') / COUNT(*) AS cancel_rate,
       COUNT(*) FILTER (WHERE status = 'Returned') / COUNT(*) AS return_rate
FROM (SELECT DISTINCT * FROM order_headers) GROUP BY 1
"""

_PAID = """
paid AS (SELECT order_id, SUM(CAST(amount AS DECIMAL(18,2))) AS paid
         FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Completed' GROUP BY order_id)
"""

AVG_ORDER_VALUE_BY_MONTH_SQL = "WITH " + _PAID + """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, COUNT(*) AS orders,
       """ + avg_cents("SUM(CAST(o.total_amount AS DECIMAL(18,2)))", "COUNT(*)") + """ AS avg_total,
       """ + avg_cents("SUM(COALESCE(p.paid, 0))", "COUNT(*)") + """ AS avg_paid
FROM (SELECT DISTINCT * FROM order_headers) o LEFT JOIN paid p USING (order_id) GROUP BY 1
"""

SHIPPING_TAX_BY_STATE_SQL = """
SELECT shipping_state, COUNT(*) AS orders,
       CAST(COALESCE(SUM(CAST(shipping_cost AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS shipping,
       CAST(COALESCE(SUM(CAST(tax_amount AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS tax,
       """ + avg_cents("COALESCE(SUM(CAST(shipping_cost AS DECIMAL(18,2))), 0)", "COUNT(shipping_cost)") + """ AS avg_shipping
FROM (SELECT DISTINCT * FROM order_headers) GROUP BY shipping_state
"""

ORDER_BALANCE_SQL = "WITH " + _PAID + """,
x AS (SELECT o.order_id, o.customer_id, o.status, CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
             CAST(COALESCE(p.paid, 0) AS DECIMAL(28,2)) AS paid
      FROM (SELECT DISTINCT * FROM order_headers) o LEFT JOIN paid p USING (order_id))
SELECT *, CAST(total_amount - paid AS DECIMAL(28,2)) AS balance FROM x WHERE total_amount - paid <> 0
"""

PAYMENT_RECONCILIATION_SQL = """
WITH per_order AS (SELECT order_id, SUM(CAST(amount AS DECIMAL(18,2))) AS t, COUNT(*) AS n
                   FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT o.order_id, CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(p.t AS DECIMAL(28,2)) AS payments_total, p.n AS payment_count
FROM (SELECT DISTINCT * FROM order_headers) o JOIN per_order p USING (order_id)
WHERE p.t <> CAST(o.total_amount AS DECIMAL(18,2))
"""

CATEGORY_MONTH_ROLLUP_SQL = """
WITH cells AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.category,
           SUM(CAST(i.subtotal AS DECIMAL(18,2))) AS rev, SUM(i.quantity) AS units
    FROM (SELECT DISTINCT * FROM order_items) i
    JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
    JOIN products p USING (product_id)
    GROUP BY 1, 2)
SELECT CASE GROUPING(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, category, CAST(SUM(rev) AS DECIMAL(28,2)) AS line_revenue, CAST(SUM(units) AS BIGINT) AS units
FROM cells GROUP BY ROLLUP (month, category)
"""
