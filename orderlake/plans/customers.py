"""Customer views: namesakes, shared emails, identity clusters, lifetime value, frequency,
cohorts, RFM scores, gaps between orders and orders placed before registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents, cents_sum, email_key, full_name, month_start, name_key, whole_seconds_between
from orderlake.operators.components import connected_components
from orderlake.operators.positions import global_positions
from orderlake.plans.report import paid_per_order
from orderlake.plans.sales import subtotal_per_order
from orderlake.schemas import MONEY_SUM
from orderlake.sources.tables import read_table, read_tables, unique_rows


def _orders(orders: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(orders, "order_headers", ["order_id", *cols])


def _buyer_orders(orders: DataFrame, *cols: str) -> DataFrame:
    return _orders(orders, "customer_id", *cols).where(F.col("customer_id").isNotNull())


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Full names (exactly as stored) carried by two or more customer ids."""
    names = customers.select(full_name().alias("full_name"), "customer_id").where(F.col("full_name").isNotNull()).distinct()
    return names.groupBy("full_name").agg(F.count(F.lit(1)).alias("customer_ids")).where(F.col("customer_ids") >= 2)


def shared_email_accounts(customers: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) used by two or more customer ids."""
    keys = customers.select(email_key().alias("email_key"), "customer_id").where(F.col("email_key").isNotNull()).distinct()
    return (
        keys.groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("customer_ids"), F.min("customer_id").alias("min_customer_id"))
        .where(F.col("customer_ids") >= 2)
    )


def _key_edges(nodes: DataFrame, key: str) -> DataFrame:
    """Edges from each id to the smallest id sharing its key: a star per key, not all pairs."""
    keyed = nodes.where(F.col(key).isNotNull()).select(key, "customer_id").distinct()
    low = keyed.groupBy(key).agg(F.min("customer_id").alias("_low"))
    return keyed.join(low, key).where(F.col("customer_id") != F.col("_low")).select(
        F.col("customer_id").alias("u"), F.col("_low").alias("v")
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Accounts linked through a shared email or the same name and postal code, transitively."""
    # concat is NULL when the name or the postal code is NULL, so such rows never link.
    nodes = customers.select(
        "customer_id",
        email_key().alias("email_key"),
        F.concat(name_key(), F.lit("\u0001"), F.col("zip_code")).alias("name_zip"),
    ).where(F.col("customer_id").isNotNull())
    edges = _key_edges(nodes, "email_key").union(_key_edges(nodes, "name_zip"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_lifetime_value(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per ordering customer: orders, line revenue, completed payments, first and last order time."""
    heads = _buyer_orders(orders, "order_date")
    lines = subtotal_per_order(items).select("order_id", F.col("subtotal").alias("_rev"))
    paid = paid_per_order(payments).select("order_id", F.col("total_amount_paid").alias("_paid"))
    per_order = heads.join(lines, "order_id", "left").join(paid, "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY_SUM).alias("line_revenue"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """How many customers placed 1, 2, ... orders, with their share of ordering customers."""
    per_customer = _buyer_orders(orders).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_customer.groupBy(F.col("n").alias("orders_per_customer")).agg(F.count(F.lit(1)).alias("customers"))
    return agg.withColumn("share", F.col("customers").cast("double") / F.sum("customers").over(Window.partitionBy()))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month.

    Activity is reduced to distinct (customer, month) pairs first, so a
    customer contributes at most one row per calendar month however many
    orders they place.
    """
    active = _buyer_orders(orders, "order_date").select("customer_id", month_start("order_date").alias("activity_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "customer_id")
    cells = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_customers"))
    months_since = (
        (F.year("activity_month") - F.year("cohort_month")) * 12 + F.month("activity_month") - F.month("cohort_month")
    ).cast("int")
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", months_since.alias("months_since"), "active_customers", "cohort_size"
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 quintile scores.

    A score is ``1 + floor(5 (r - 1) / n)`` for the customer's 1-based position
    ``r`` among ``n`` customers; positions come from a range-partitioned sort,
    never from a single-partition window.
    """
    heads = _buyer_orders(orders, "order_date", "total_amount")
    as_of = orders.agg(F.date_add(F.to_date(F.max("order_date")), 1)).scalar()  # orders without a customer count too
    per_customer = heads.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        cents_sum("total_amount").alias("monetary"),
    )
    base = per_customer.select(
        "customer_id",
        F.datediff(as_of, F.to_date("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    scored = global_positions(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], "_r")
    scored = global_positions(scored, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f")
    scored = global_positions(scored, [F.col("monetary").asc(), F.col("customer_id").asc()], "_m")
    n = base.agg(F.count(F.lit(1))).scalar()

    def score(pos: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(pos) - 1) / n)).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """For each order with a predecessor by the same customer, the predecessor and the gap in seconds.

    A window per customer would give the whole history of a hot customer (the
    shared guest account places a large share of all orders) to one task.  The
    history is cut into one bucket per customer and order day: a window finds
    each order's predecessor inside its bucket, and the first order of a bucket
    takes the last order of the customer's previous non-empty day, found by a
    window over the per-day table (at most one row per customer and day).
    """
    heads = _buyer_orders(orders, "order_date").withColumn("_day", F.to_date("order_date"))
    inner = Window.partitionBy("customer_id", "_day").orderBy("order_date", "order_id")
    with_prev = heads.select(
        "order_id",
        "customer_id",
        "order_date",
        "_day",
        F.lag("order_id").over(inner).alias("_prev_id"),
        F.lag("order_date").over(inner).alias("_prev_date"),
        F.lead("order_id").over(inner).isNull().alias("_is_last"),
    )
    # One row per customer and day: that day's last order, carried to the next day with orders.
    day_order = Window.partitionBy("customer_id").orderBy("_day")
    carry = with_prev.where("_is_last").select(
        "customer_id",
        "_day",
        F.lag("order_id").over(day_order).alias("_carry_id"),
        F.lag("order_date").over(day_order).alias("_carry_date"),
    )
    firsts = with_prev.where(F.col("_prev_id").isNull()).join(carry, ["customer_id", "_day"]).select(
        "order_id", "customer_id", "order_date", F.col("_carry_id").alias("_prev_id"), F.col("_carry_date").alias("_prev_date")
    )
    rest = with_prev.where(F.col("_prev_id").isNotNull()).select("order_id", "customer_id", "order_date", "_prev_id", "_prev_date")
    return firsts.unionByName(rest).where(F.col("_prev_id").isNotNull()).select(
        "order_id",
        "customer_id",
        F.col("_prev_id").alias("prev_order_id"),
        whole_seconds_between("order_date", "_prev_date").alias("gap_seconds"),
    )


def _joined_sessions(pieces: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Session pieces of the same ``keys`` put together where one starts less than ``gap`` after the one before ends."""
    in_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    joins = F.col("session_start") < F.lag("session_end").over(in_time) + F.expr(f"INTERVAL {gap}")
    numbered = pieces.withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(in_time))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
    )


def customer_order_sessions(orders: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Each customer's orders in sessions that end when no order follows within ``gap``.

    Sessions are first formed within each customer's days.  A day holds few
    sessions however many orders it has, so putting them together across
    midnight needs little memory even for the shared guest account.
    """
    single = _buyer_orders(orders, "order_date", "total_amount").select(
        "customer_id",
        F.to_date("order_date").alias("_day"),
        F.col("order_date").alias("session_start"),
        F.col("order_date").alias("session_end"),
        F.lit(1).alias("orders"),
        cents("total_amount").alias("total_amount"),
    )
    return _joined_sessions(_joined_sessions(single, ["customer_id", "_day"], gap), ["customer_id"], gap).drop("_session")


def orders_before_registration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed on a day before their customer's registration date (one row per customer version)."""
    heads = _buyer_orders(orders, "order_date")
    regs = unique_rows(customers, "customers", ["customer_id", "date_registered"]).where(
        F.col("date_registered").isNotNull()
    )
    joined = heads.join(regs, "customer_id")
    early = F.datediff("date_registered", F.to_date("order_date"))
    return joined.where(early >= 1).select(
        "order_id", "customer_id", "order_date", "date_registered", early.cast("int").alias("days_early")
    )


def run_namesake_customers(spark, data_dir):
    return namesake_customers(read_table(spark, data_dir, "customers"))


def run_shared_email_accounts(spark, data_dir):
    return shared_email_accounts(read_table(spark, data_dir, "customers"))


def run_customer_identity_clusters(spark, data_dir):
    return customer_identity_clusters(read_table(spark, data_dir, "customers"))


def run_customer_lifetime_value(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items", "payments"])
    return customer_lifetime_value(t["order_headers"], t["order_items"], t["payments"])


def run_repeat_customers(spark, data_dir):
    return repeat_customers(read_table(spark, data_dir, "order_headers"))


def run_customer_cohort_retention(spark, data_dir):
    return customer_cohort_retention(read_table(spark, data_dir, "order_headers"))


def run_customer_rfm(spark, data_dir):
    return customer_rfm(read_table(spark, data_dir, "order_headers"))


def run_days_between_orders(spark, data_dir):
    return days_between_orders(read_table(spark, data_dir, "order_headers"))


def run_customer_order_sessions(spark, data_dir):
    return customer_order_sessions(read_table(spark, data_dir, "order_headers"))


def run_orders_before_registration(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "customers"])
    return orders_before_registration(t["order_headers"], t["customers"])


# Reference SQL (DuckDB) over the raw tables registered as views.
NAMESAKE_CUSTOMERS_SQL = """
SELECT first_name || ' ' || last_name AS full_name, COUNT(DISTINCT customer_id) AS customer_ids
FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
"""

SHARED_EMAIL_ACCOUNTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
       COUNT(DISTINCT customer_id) AS customer_ids, MIN(customer_id) AS min_customer_id
FROM customers WHERE email IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL),
l AS (SELECT order_id, SUM(CAST(subtotal AS DECIMAL(18,2))) AS rev FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, SUM(CAST(amount AS DECIMAL(18,2))) AS paid FROM (SELECT DISTINCT * FROM payments)
      WHERE status = 'Completed' GROUP BY order_id)
SELECT o.customer_id, COUNT(*) AS orders, CAST(COALESCE(SUM(l.rev), 0) AS DECIMAL(28,2)) AS line_revenue,
       CAST(COALESCE(SUM(p.paid), 0) AS DECIMAL(28,2)) AS paid, MIN(o.order_date) AS first_order, MAX(o.order_date) AS last_order
FROM o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) GROUP BY o.customer_id
"""

REPEAT_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT n AS orders_per_customer, COUNT(*) AS customers, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM c GROUP BY n
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM order_headers WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY 1)
SELECT c.cohort AS cohort_month, a.m AS activity_month,
       CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, ANY_VALUE(s.size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.cohort = c.cohort GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM order_headers WHERE customer_id IS NOT NULL),
as_of_day AS (SELECT CAST(MAX(order_date) AS DATE) + 1 AS d FROM order_headers),
c AS (SELECT customer_id, CAST((SELECT d FROM as_of_day) - CAST(MAX(order_date) AS DATE) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS monetary
      FROM o GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (ROW_NUMBER() OVER (ORDER BY recency_days DESC, customer_id) - 1)) // (SELECT n FROM n) AS INTEGER) AS r_score,
       CAST(1 + (5 * (ROW_NUMBER() OVER (ORDER BY frequency, customer_id) - 1)) // (SELECT n FROM n) AS INTEGER) AS f_score,
       CAST(1 + (5 * (ROW_NUMBER() OVER (ORDER BY monetary, customer_id) - 1)) // (SELECT n FROM n) AS INTEGER) AS m_score
FROM c
"""

DAYS_BETWEEN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL),
x AS (SELECT order_id, customer_id, order_date,
             LAG(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_id,
             LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_date
      FROM o)
SELECT order_id, customer_id, prev_order_id,
       CAST(trunc((epoch_us(order_date) - epoch_us(prev_date)) / 1000000) AS BIGINT) AS gap_seconds
FROM x WHERE prev_order_id IS NOT NULL
"""

CUSTOMER_ORDER_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM order_headers WHERE customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN order_date < LAG(order_date) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS session FROM g)
SELECT customer_id, MIN(order_date) AS session_start, MAX(order_date) AS session_end, COUNT(*) AS orders,
       CAST(COALESCE(SUM(CAST(total_amount AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS total_amount
FROM s GROUP BY customer_id, session
"""

ORDERS_BEFORE_REGISTRATION_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, c.date_registered,
       CAST(c.date_registered - CAST(o.order_date AS DATE) AS INTEGER) AS days_early
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM order_headers WHERE customer_id IS NOT NULL) o
JOIN (SELECT DISTINCT * FROM customers) c USING (customer_id)
WHERE c.date_registered IS NOT NULL AND CAST(o.order_date AS DATE) < c.date_registered
"""
