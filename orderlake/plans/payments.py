"""Payment figures: daily totals and running sums, method mix, splits, arrival lag and timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents, cents_sum, micros_between, whole_seconds_between
from orderlake.operators.topk import top_n
from orderlake.schemas import MONEY_SUM
from orderlake.sources.tables import read_table, read_tables, unique_rows

HOUR_US = 3_600 * 1_000_000
DAY_US = 24 * HOUR_US


def _payments(payments: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(payments, "payments", ["payment_id", *cols])


def _completed(payments: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(payments.where(F.col("status") == "Completed"), "payments", ["payment_id", *cols])


def daily_paid_totals(payments: DataFrame) -> DataFrame:
    """Completed payments, amount and distinct orders per calendar day of payment."""
    return _completed(payments, "order_id", "payment_date", "amount").groupBy(
        F.to_date("payment_date").alias("pay_date")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        cents_sum("amount").alias("amount"),
        F.count_distinct("order_id").alias("orders"),
    )


def running_revenue_by_day(payments: DataFrame) -> DataFrame:
    """Daily completed amount on every date from the first to the last, with running and 7-day sums.

    The calendar is generated from the first and last payment date, so the
    windows run over one row per day (a table bounded by the date range, not
    by the data volume).
    """
    daily = (
        _completed(payments, "payment_date", "amount")
        .groupBy(F.to_date("payment_date").alias("pay_date"))
        .agg(F.sum(cents("amount")).alias("amount"))
    )
    calendar = daily.agg(F.min("pay_date").alias("lo"), F.max("pay_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("pay_date")
    )
    days = calendar.join(daily, "pay_date", "left").select(
        "pay_date", F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount")
    )
    w = Window.orderBy("pay_date")
    return days.select(
        "pay_date",
        "amount",
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)").alias("running_total"),
        F.sum("amount").over(w.rowsBetween(-6, 0)).cast("decimal(38,2)").alias("trailing_7d"),
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    agg = _payments(payments, "payment_method", "status", "amount").groupBy("payment_method", "status").agg(
        F.count(F.lit(1)).alias("payments"), cents_sum("amount").alias("amount")
    )
    share = F.col("payments").cast("double") / F.sum("payments").over(Window.partitionBy("payment_method"))
    return agg.withColumn("share_of_method", share)


def split_payment_share(payments: DataFrame) -> DataFrame:
    """Orders by number of payments (any status), with share and amount."""
    per_order = _payments(payments, "order_id", "amount").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("amount")).alias("amount")
    )
    agg = per_order.groupBy(F.col("n").alias("payments_per_order")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY_SUM).alias("amount")
    )
    share = F.col("orders").cast("double") / F.sum("orders").over(Window.partitionBy())
    return agg.select("payments_per_order", "orders", share.alias("share"), "amount")


def payment_arrival_lag(payments: DataFrame) -> DataFrame:
    """Payments per day of arrival in the landing zone, by lag band, with the largest lag."""
    base = _payments(payments, "payment_date", "recorded_at").withColumn(
        "_lag", micros_between("recorded_at", "payment_date")
    )
    return base.groupBy(F.to_date("recorded_at").alias("recorded_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") < HOUR_US).alias("under_1h"),
        F.count_if((F.col("_lag") >= HOUR_US) & (F.col("_lag") < DAY_US)).alias("under_1d"),
        F.count_if(F.col("_lag") >= DAY_US).alias("late"),
        F.max(whole_seconds_between("recorded_at", "payment_date")).alias("max_lag_seconds"),
    )


def _with_order_date(payments: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    heads = unique_rows(orders, "order_headers", ["order_id", "order_date"])
    return _payments(payments, "order_id", "payment_date", *cols).join(heads, "order_id")


def payment_timeliness(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments dated before their order, or more than seven days after it (exactly 7 days is on time)."""
    base = _with_order_date(payments, orders)
    kind = (
        F.when(F.col("payment_date") < F.col("order_date"), F.lit("before_order"))
        .when(F.col("payment_date") > F.col("order_date") + F.expr("INTERVAL 7 DAYS"), F.lit("late"))
    )
    out = base.select(
        "payment_id", "order_id", kind.alias("kind"), whole_seconds_between("payment_date", "order_date").alias("delay_seconds")
    )
    return out.where(F.col("kind").isNotNull())


def approx_payment_latency_quantiles(payments: DataFrame, orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order-to-payment seconds per payment method."""
    base = _with_order_date(payments, orders, "payment_method").select(
        "payment_method", whole_seconds_between("payment_date", "order_date").alias("latency")
    )
    agg = base.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("latency", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "payment_method",
        "payments",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
    )


def refund_rate_by_category(items: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of orders containing a category that have a refunded payment."""
    lines = unique_rows(items, "order_items", ["item_id", "order_id", "product_id"])
    order_cats = lines.join(products.select("product_id", "category"), "product_id").select("category", "order_id").distinct()
    refunded = (
        payments.where(F.col("status") == "Refunded").select("order_id").distinct().withColumn("_refunded", F.lit(True))
    )
    flagged = order_cats.join(refunded, "order_id", "left")
    agg = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_refunded").isNotNull()).alias("refunded_orders")
    )
    return agg.withColumn("refund_rate", F.col("refunded_orders") / F.col("orders"))


def top_customers_by_paid(orders: DataFrame, payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most completed payments by amount (ties by customer id)."""
    heads = unique_rows(orders, "order_headers", ["order_id", "customer_id"]).where(F.col("customer_id").isNotNull())
    per_order = _completed(payments, "order_id", "amount").groupBy("order_id").agg(F.sum(cents("amount")).alias("paid"))
    per_customer = per_order.join(heads, "order_id").groupBy("customer_id").agg(
        F.sum("paid").cast(MONEY_SUM).alias("paid"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_n(per_customer, [F.col("paid").desc(), F.col("customer_id").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "paid", "orders")


def run_daily_paid_totals(spark, data_dir):
    return daily_paid_totals(read_table(spark, data_dir, "payments"))


def run_running_revenue_by_day(spark, data_dir):
    return running_revenue_by_day(read_table(spark, data_dir, "payments"))


def run_payment_method_mix(spark, data_dir):
    return payment_method_mix(read_table(spark, data_dir, "payments"))


def run_split_payment_share(spark, data_dir):
    return split_payment_share(read_table(spark, data_dir, "payments"))


def run_payment_arrival_lag(spark, data_dir):
    return payment_arrival_lag(read_table(spark, data_dir, "payments"))


def run_payment_timeliness(spark, data_dir):
    t = read_tables(spark, data_dir, ["payments", "order_headers"])
    return payment_timeliness(t["payments"], t["order_headers"])


def run_approx_payment_latency_quantiles(spark, data_dir):
    t = read_tables(spark, data_dir, ["payments", "order_headers"])
    return approx_payment_latency_quantiles(t["payments"], t["order_headers"])


def run_refund_rate_by_category(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products", "payments"])
    return refund_rate_by_category(t["order_items"], t["products"], t["payments"])


def run_top_customers_by_paid(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "payments"])
    return top_customers_by_paid(t["order_headers"], t["payments"])


# Reference SQL (DuckDB) over the raw tables registered as views.
DAILY_PAID_TOTALS_SQL = """
SELECT CAST(payment_date AS DATE) AS pay_date, COUNT(*) AS payments,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount, COUNT(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Completed' GROUP BY 1
"""

RUNNING_REVENUE_BY_DAY_SQL = """
WITH daily AS (SELECT CAST(payment_date AS DATE) AS d, SUM(CAST(amount AS DECIMAL(18,2))) AS a
               FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Completed' GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily),
days AS (SELECT cal.d, CAST(COALESCE(daily.a, 0) AS DECIMAL(28,2)) AS amount FROM cal LEFT JOIN daily USING (d))
SELECT d AS pay_date, amount,
       CAST(SUM(amount) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total,
       CAST(SUM(amount) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS trailing_7d
FROM days
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, status, COUNT(*) AS payments,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS amount,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY payment_method) AS share_of_method
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_method, status
"""

SPLIT_PAYMENT_SHARE_SQL = """
WITH per_order AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(amount AS DECIMAL(18,2))) AS a
                   FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT n AS payments_per_order, COUNT(*) AS orders, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       CAST(SUM(a) AS DECIMAL(28,2)) AS amount
FROM per_order GROUP BY n
"""

PAYMENT_ARRIVAL_LAG_SQL = """
WITH p AS (SELECT recorded_at, epoch_us(recorded_at) - epoch_us(payment_date) AS lag
           FROM (SELECT DISTINCT * FROM payments))
SELECT CAST(recorded_at AS DATE) AS recorded_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lag < 3600000000) AS under_1h,
       COUNT(*) FILTER (WHERE lag >= 3600000000 AND lag < 86400000000) AS under_1d,
       COUNT(*) FILTER (WHERE lag >= 86400000000) AS late,
       MAX(CAST(trunc(lag / 1000000) AS BIGINT)) AS max_lag_seconds
FROM p GROUP BY 1
"""

_PAYMENTS_WITH_ORDER = """
WITH x AS (SELECT p.*, o.order_date,
                  CAST(trunc((epoch_us(p.payment_date) - epoch_us(o.order_date)) / 1000000) AS BIGINT) AS secs
           FROM (SELECT DISTINCT * FROM payments) p
           JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o USING (order_id))
"""

PAYMENT_TIMELINESS_SQL = _PAYMENTS_WITH_ORDER + """
SELECT payment_id, order_id,
       CASE WHEN payment_date < order_date THEN 'before_order' ELSE 'late' END AS kind, secs AS delay_seconds
FROM x WHERE payment_date < order_date OR payment_date > order_date + INTERVAL 7 DAY
"""

REFUND_RATE_BY_CATEGORY_SQL = """
WITH oc AS (SELECT DISTINCT p.category, i.order_id
            FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)),
r AS (SELECT DISTINCT order_id FROM payments WHERE status = 'Refunded')
SELECT category, COUNT(*) AS orders, COUNT(r.order_id) AS refunded_orders, COUNT(r.order_id) / COUNT(*) AS refund_rate
FROM oc LEFT JOIN r USING (order_id) GROUP BY category
"""

TOP_CUSTOMERS_BY_PAID_SQL = """
WITH x AS (
    SELECT o.customer_id, CAST(SUM(CAST(p.amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS paid,
           COUNT(DISTINCT p.order_id) AS orders
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN (SELECT DISTINCT order_id, customer_id FROM order_headers) o USING (order_id)
    WHERE p.status = 'Completed' AND o.customer_id IS NOT NULL
    GROUP BY o.customer_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY paid DESC, customer_id) AS INTEGER) AS rank, customer_id, paid, orders
FROM x ORDER BY paid DESC, customer_id LIMIT 10
"""
