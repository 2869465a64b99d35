"""Whole orders as nested records, for systems that show one order at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import cents
from orderlake.session import new_work_dir
from orderlake.sources.csv import TIMESTAMP_FORMAT
from orderlake.sources.tables import read_tables, unique_rows


def order_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One record per order with its ``lines`` and ``payments``, each by ascending id; an empty list where there are none.

    Lines and payments are gathered per order before they meet, so neither
    multiplies the other.
    """
    orders = unique_rows(tables["order_headers"], "order_headers", ["order_id", "customer_id", "order_date", "status", "total_amount"], by="order_id")
    lines = unique_rows(tables["order_items"], "order_items", ["item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal"])
    lines = lines.join(tables["products"].select("product_id", "product_name"), "product_id", "left")
    line = F.struct("item_id", "product_id", "product_name", "quantity", cents("unit_price").alias("unit_price"), cents("subtotal").alias("subtotal"))
    payments = unique_rows(
        tables["payments"], "payments", ["payment_id", "order_id", "payment_date", "payment_method", "status", "amount"], by="order_id"
    )
    payment = F.struct("payment_id", "payment_date", "payment_method", "status", cents("amount").alias("amount"))

    def gathered(rows: DataFrame, entry, name: str) -> DataFrame:
        return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(entry)).alias(name))

    joined = orders.join(gathered(lines, line, "lines"), "order_id", "left").join(gathered(payments, payment, "payments"), "order_id", "left")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        cents("total_amount").alias("total_amount"),
        F.coalesce("lines", F.array()).alias("lines"),
        F.coalesce("payments", F.array()).alias("payments"),
    )


def write_json(records: DataFrame, path: str) -> None:
    """Write records as lines of JSON, NULLs and microseconds included, replacing earlier output at ``path``."""
    records.write.mode("overwrite").options(timestampNTZFormat=TIMESTAMP_FORMAT, ignoreNullFields="false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Records written by :func:`write_json`; a damaged one fails the read."""
    return spark.read.schema(schema).options(timestampNTZFormat=TIMESTAMP_FORMAT, mode="FAILFAST").json(path)


def run_order_documents(spark, data_dir):
    """All orders written as JSON, and read back from it."""
    records = order_documents(read_tables(spark, data_dir))
    path = f"{new_work_dir(spark, 'order_documents')}/json"
    write_json(records, path)
    return read_json(spark, path, records.schema)


# Reference SQL (DuckDB) over the raw tables registered as views.
ORDER_DOCUMENTS_SQL = """
WITH lines AS (
        SELECT i.order_id, list({'item_id': i.item_id, 'product_id': i.product_id, 'product_name': p.product_name, 'quantity': i.quantity,
                                 'unit_price': CAST(i.unit_price AS DECIMAL(18,2)), 'subtotal': CAST(i.subtotal AS DECIMAL(18,2))}
                                ORDER BY i.item_id) AS lines
        FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p USING (product_id) GROUP BY i.order_id),
     paid AS (
        SELECT order_id, list({'payment_id': payment_id, 'payment_date': payment_date, 'payment_method': payment_method,
                               'status': status, 'amount': CAST(amount AS DECIMAL(18,2))} ORDER BY payment_id) AS payments
        FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT order_id, customer_id, order_date, status, CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       COALESCE(lines, []) AS lines, COALESCE(payments, []) AS payments
FROM (SELECT DISTINCT * FROM order_headers) LEFT JOIN lines USING (order_id) LEFT JOIN paid USING (order_id)
"""
