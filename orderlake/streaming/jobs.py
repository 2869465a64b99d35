"""Streaming payments, order headers and order lines.

The jobs run with ``trigger(availableNow=True)``: each start processes every
file that has arrived and stops, which is how a scheduled incremental job is
run; the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.functions import cents, full_name
from orderlake.functions.time import whole_seconds_between
from orderlake.schemas import MONEY_SUM, RAW
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import MAX_FILE_AGE, stream_table, unique_rows


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _append_parquet(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _changes_sink(path: str):
    """A ``foreachBatch`` function that keeps each batch's changed rows in a folder of its own.

    Earlier batches are never touched.  A batch that runs again after a failure
    replaces only what it had written itself.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return keep


def latest_rows(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """The newest row of every ``key`` among the changes kept in ``path``."""
    columns = StructType.fromDDL(schema)
    changes = spark.read.schema(StructType([*columns.fields, StructField("batch", LongType())])).parquet(path)
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*columns.fieldNames()), "batch").alias("row"))
    return newest.select("row.*")


def dedup_payments_stream(payments: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each payment once, by ``payment_id``, however late its copy arrives.

    Without a watermark the state keeps every seen id (use the RocksDB state
    store at scale).  With ``watermark`` (a delay on ``recorded_at``) the
    state is bounded instead, and copies are matched on ``recorded_at`` too,
    which identical copies share.
    """
    if watermark:
        return payments.withWatermark("recorded_at", watermark).dropDuplicates(["payment_id", "recorded_at"])
    return payments.dropDuplicates(["payment_id"])


def payment_stream_dedup(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Stream payments into a stored table with re-sent copies dropped; return the stored rows."""
    stream = dedup_payments_stream(stream_table(spark, data_dir, "payments"))
    _append_parquet(stream, out, checkpoint)
    return spark.read.parquet(out).withColumn("amount", cents("amount"))


PAID_STATE_SCHEMA = "order_id bigint, total_amount_paid decimal(28,2), completed_payments bigint, last_recorded_at timestamp_ntz"


def paid_per_order_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Keep the completed-payment total per order up to date in a stored table keyed by order_id."""
    completed = stream_table(spark, data_dir, "payments").where(F.col("status") == "Completed")
    totals = (
        dedup_payments_stream(completed)  # copies are identical, so only completed payments need remembering
        .groupBy("order_id")
        .agg(
            F.sum(cents("amount")).cast(MONEY_SUM).alias("total_amount_paid"),
            F.count(F.lit(1)).alias("completed_payments"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _changes_sink(out)
    )
    _run(writer)
    return latest_rows(spark, out, PAID_STATE_SCHEMA, "order_id")


def late_payment_alerts(spark: SparkSession, data_dir: str, out: str, checkpoint: str, min_lag_hours: int = 24) -> DataFrame:
    """Alert once per payment whose record reached the landing zone ``min_lag_hours`` or more after payment."""
    late = F.col("recorded_at") >= F.col("payment_date") + F.expr(f"INTERVAL {int(min_lag_hours)} HOURS")
    lag = (whole_seconds_between("recorded_at", "payment_date") / 3600).cast("bigint")
    # Copies are identical, so only late payments need remembering.
    alerts = dedup_payments_stream(stream_table(spark, data_dir, "payments").where(late)).select(
        "payment_id", "order_id", "payment_date", "recorded_at", lag.alias("lag_hours"), "status"
    )
    _append_parquet(alerts, out, checkpoint)
    return spark.read.parquet(out)


HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, orders bigint, total_amount decimal(28,2)"


def hourly_order_intake_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Orders and order value per hour of order time, upserted per window as headers stream in.

    Copies of an order are dropped by ``order_id`` whatever their lateness, and
    no watermark drops late orders: every window stays open for updates.
    """
    heads = stream_table(spark, data_dir, "order_headers").dropDuplicates(["order_id"])
    hourly = heads.groupBy(F.window("order_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents("total_amount")).cast(MONEY_SUM).alias("total_amount")
    )
    rows = hourly.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "orders", "total_amount"
    )
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _changes_sink(out)
    )
    _run(writer)
    return latest_rows(spark, out, HOURLY_SCHEMA, "window_start")


def enrich_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with order, customer and product details (inner matches on all three).

    The lookups are cleared of copies once, before the stream starts.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    heads = unique_rows(orders, "order_headers", ["order_id", "customer_id", "order_date", "status"]).checkpoint()
    buyers = unique_rows(customers, "customers").select("customer_id", full_name().alias("customer_name")).checkpoint()
    goods = products.select("product_id", "product_name", "category")
    return (
        lines.join(heads, "order_id")
        .join(buyers, "customer_id")
        .join(goods, "product_id")
        .select(
            "item_id",
            "order_id",
            "order_date",
            "status",
            "customer_name",
            "product_name",
            "category",
            "quantity",
            cents("subtotal").alias("line_revenue"),
        )
    )


def line_stream_enrichment(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Stream order lines, enrich them from the stored lookups (stream-static joins) and append them."""
    from orderlake.sources.tables import read_table

    lines = stream_table(spark, data_dir, "order_items").dropDuplicates(["item_id"])
    enriched = enrich_lines(
        lines,
        read_table(spark, data_dir, "order_headers"),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "products"),
    )
    _append_parquet(enriched, out, checkpoint)
    return spark.read.parquet(out)


def incremental_load(spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int = 1000):
    """Load every payment file that has arrived in ``landing`` into the stored table, then stop.

    Progress (which files were committed) lives in ``checkpoint``; the next
    start continues from it, so each landing row is appended exactly once.
    """
    stream = (
        spark.readStream.schema(RAW["payments"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
    )
    typed = stream.select(*[F.col(c) for c in RAW["payments"].fieldNames()])
    _append_parquet(typed, table_path, checkpoint)


def _dirs(spark: SparkSession, job: str):
    from orderlake.session import new_work_dir

    work = new_work_dir(spark, job)
    return f"{work}/out", f"{work}/checkpoint"


def run_payment_stream_dedup(spark, data_dir):
    return payment_stream_dedup(spark, data_dir, *_dirs(spark, "payment_stream_dedup"))


def run_paid_per_order_stream(spark, data_dir):
    return paid_per_order_stream(spark, data_dir, *_dirs(spark, "paid_per_order_stream"))


def run_late_payment_alerts(spark, data_dir):
    return late_payment_alerts(spark, data_dir, *_dirs(spark, "late_payment_alerts"))


def run_hourly_order_intake_stream(spark, data_dir):
    return hourly_order_intake_stream(spark, data_dir, *_dirs(spark, "hourly_order_intake_stream"))


def run_line_stream_enrichment(spark, data_dir):
    return line_stream_enrichment(spark, data_dir, *_dirs(spark, "line_stream_enrichment"))


# Reference SQL (DuckDB) for the final results, over the raw tables registered as views.
PAYMENT_STREAM_DEDUP_SQL = """
SELECT DISTINCT payment_id, order_id, payment_date, payment_method, CAST(amount AS DECIMAL(18,2)) AS amount,
       status, transaction_id, recorded_at
FROM payments
"""

PAID_PER_ORDER_STREAM_SQL = """
SELECT order_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount_paid,
       COUNT(*) AS completed_payments, MAX(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'Completed' GROUP BY order_id
"""

LATE_PAYMENT_ALERTS_SQL = """
SELECT payment_id, order_id, payment_date, recorded_at,
       CAST(trunc((epoch_us(recorded_at) - epoch_us(payment_date)) / 3600000000) AS BIGINT) AS lag_hours, status
FROM (SELECT DISTINCT * FROM payments) WHERE recorded_at >= payment_date + INTERVAL 24 HOUR
"""

HOURLY_ORDER_INTAKE_STREAM_SQL = """
SELECT date_trunc('hour', order_date) AS window_start, date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT * FROM order_headers) GROUP BY 1, 2
"""

LINE_STREAM_ENRICHMENT_SQL = """
SELECT i.item_id, i.order_id, o.order_date, o.status, c.first_name || ' ' || c.last_name AS customer_name,
       p.product_name, p.category, i.quantity, CAST(i.subtotal AS DECIMAL(18,2)) AS line_revenue
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
JOIN products p ON i.product_id = p.product_id
"""
