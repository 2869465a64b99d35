"""Alerts for orders without a completed payment within the payment window, from two streams.

Orders and payments arrive as separate streams, in any order.  Both feed one
streaming aggregation that keeps an order's head and its first completed
payment, so repeated rows and late arrivals change nothing.  Time passes with
the orders: an order is overdue once a later order was placed after its
deadline.

Two stored tables follow the stream.  ``unpaid_orders`` holds every order still
without a payment in time, ``overdue_orders`` those of them whose deadline has
passed: the alerts.  Both have a folder for each week of deadlines, and a batch
rewrites only the weeks that it touches and those that it lets pass.  They switch
together, so a batch that runs again after a failure leaves the same tables.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions import cents
from orderlake.schemas import MONEY
from orderlake.session import new_work_dir
from orderlake.sources.stored import part_name, publish, read_catalogue, read_folders, read_stored, write_folders
from orderlake.sources.tables import stream_table

PAYMENT_WINDOW = "INTERVAL 7 DAYS"
ALERT = (
    StructType().add("order_id", "long").add("customer_id", "long").add("order_date", "timestamp_ntz").add("deadline", "timestamp_ntz").add("total_amount", MONEY)
)
CLOCK = StructType().add("latest", "timestamp_ntz")


def payment_state(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For every order: its ``head`` (NULL before it arrives) and the time of its first completed payment, ``paid_at``."""
    head = F.struct("order_date", "customer_id", cents("total_amount").alias("total_amount"))
    heads = orders.select("order_id", head.alias("head"), F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    paid = payments.where(F.col("status") == "Completed").select("order_id", F.lit(None).cast(heads.schema["head"].dataType).alias("head"), F.col("payment_date").alias("paid_at"))
    return heads.unionByName(paid).groupBy("order_id").agg(F.max("head").alias("head"), F.min("paid_at").alias("paid_at"))


def update_alerts(spark: SparkSession, location: str, changed: DataFrame) -> None:
    """Bring both stored tables up to date with the orders whose state has ``changed``."""
    seen = read_catalogue(spark, location)
    unpaid, overdue = seen.get("unpaid_orders", {}), seen.get("overdue_orders", {})
    deadline = F.col("head.order_date") + F.expr(PAYMENT_WINDOW)
    known = changed.where(F.col("head").isNotNull()).select("order_id", "head.*", deadline.alias("deadline"), "paid_at")

    clock = read_folders(spark, location, CLOCK, seen.get("order_clock", {}))
    before = clock.agg(F.max("latest")).first()[0]
    latest = clock.union(known.select("order_date")).agg(F.max("latest")).first()[0]
    if latest is None:
        return  # payments only, so far
    week = F.trunc(F.to_date("deadline"), "week")
    touched = {r[0] for r in known.select(part_name(week)).distinct().collect()}

    # An order's deadline never changes, so its earlier row is in a touched week.
    old = read_folders(spark, location, ALERT, {w: f for w, f in unpaid.items() if w in touched})
    late = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("deadline"))
    rows = old.join(known.select("order_id"), "order_id", "left_anti").select(*ALERT.names).unionByName(known.where(late).select(*ALERT.names))
    new = write_folders(spark, location, "unpaid_orders", rows, week)
    unpaid = {w: f for w, f in unpaid.items() if w not in touched} | new

    # Weeks are named by their Mondays, like 2025-01-27, so names sort by time.
    first = "" if before is None else str(before.date() - timedelta(days=before.weekday()))
    due = touched | {w for w in unpaid if first <= w <= str(latest.date())}
    overdue_rows = read_folders(spark, location, ALERT, {w: f for w, f in unpaid.items() if w in due}).where(F.col("deadline") < F.lit(latest.isoformat(" ")).cast("timestamp_ntz"))
    alerts = write_folders(spark, location, "overdue_orders", overdue_rows, week)
    time = write_folders(spark, location, "order_clock", spark.createDataFrame([(latest,)], CLOCK))
    publish(
        spark,
        location,
        seen,
        {
            "unpaid_orders": dict.fromkeys(touched) | new,
            "overdue_orders": dict.fromkeys(due & set(overdue)) | alerts,
            "order_clock": time,
        },
    )


def overdue_order_alerts(spark: SparkSession, orders: DataFrame, payments: DataFrame, location: str, checkpoint: str) -> DataFrame:
    """Match what has arrived of both streams since the last start, then return the alerts that stand.

    An alert goes when a payment made in time arrives after all.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        # Written once, because the steps of the update read it several times.
        path = f"{new_work_dir(batch.sparkSession, 'overdue_order_alerts')}/{batch_id}"
        batch.write.parquet(path)
        update_alerts(batch.sparkSession, location, batch.sparkSession.read.schema(batch.schema).parquet(path))

    writer = payment_state(orders, payments).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer.foreachBatch(update).trigger(availableNow=True).start().awaitTermination()
    if "overdue_orders" not in read_catalogue(spark, location):
        return spark.createDataFrame([], ALERT)
    return read_stored(spark, location, "overdue_orders", ALERT)


def run_overdue_order_alerts(spark, data_dir):
    """Stream all orders and payments, and return the orders that are overdue in the end."""
    work = new_work_dir(spark, "overdue_order_alerts")
    streams = [stream_table(spark, data_dir, table) for table in ("order_headers", "payments")]
    return overdue_order_alerts(spark, *streams, f"{work}/tables", f"{work}/checkpoint")


# Reference SQL (DuckDB) for the final result, over the raw tables registered as views.
OVERDUE_ORDER_ALERTS_SQL = """
WITH orders AS (
        SELECT DISTINCT order_id, customer_id, order_date, order_date + INTERVAL 7 DAY AS deadline, CAST(total_amount AS DECIMAL(18,2)) AS total_amount
        FROM order_headers)
SELECT * FROM orders o
WHERE deadline < (SELECT MAX(order_date) FROM order_headers)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.order_id AND p.status = 'Completed' AND p.payment_date <= o.deadline)
"""
