"""Data-quality checks over the raw shop tables.

The order system's export is not constrained, so the constraints of the shop
schema (primary keys, required columns, unique codes, references) are checked
as whole-table queries that return the violations.  The load job uses the
same checks as its gate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keys import copies_by_key, not_in, orphans, repeated_keys, repeated_values
from orderlake.schemas import FOREIGN_KEYS, ORDER_STATUSES, PAYMENT_STATUSES, PRIMARY_KEYS, REQUIRED, TABLES, UNIQUE
from orderlake.sources.tables import read_tables, unique_rows


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary key values that are NULL or on two or more rows (exact copies included)."""
    return _union(
        [
            repeated_keys(tables[t], PRIMARY_KEYS[t]).select(F.lit(t).alias("table_name"), "key_value", "row_count")
            for t in TABLES
        ]
    )


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of the sixteen required columns, zeros included (one scan per table)."""
    parts = []
    for t in TABLES:
        cols = REQUIRED[t]
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], list(cols), "column_name", "null_count").select(
                F.lit(t).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL SKU and transaction id values carried by two or more rows."""
    return _union(
        [
            repeated_values(tables[t], c).select(F.lit(c).alias("column_name"), "value", "row_count")
            for t, c in UNIQUE
        ]
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, for the four relationships."""
    parts = []
    for rel, child, key, child_id, parent, parent_key in FOREIGN_KEYS:
        bad = orphans(tables[child].select(child_id, key), key, tables[parent], parent_key)
        parts.append(
            bad.select(F.lit(rel).alias("relationship"), F.col(child_id).alias("child_id"), F.col(key).alias("missing_key"))
        )
    return _union(parts).distinct()


def orphan_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan row counts for the four relationships, zeros included; repeated child rows count each time."""
    parts = []
    for rel, child, key, _child_id, parent, parent_key in FOREIGN_KEYS:
        bad = orphans(tables[child].select(key), key, tables[parent], parent_key)
        parts.append(bad.agg(F.count(F.lit(1)).alias("orphan_count")).select(F.lit(rel).alias("relationship"), "orphan_count"))
    return _union(parts)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer id is NOT IN the customer table, with SQL's null-aware meaning."""
    heads = unique_rows(orders, "order_headers", ["order_id", "customer_id", "order_date", "status"])
    return not_in(heads, "customer_id", customers.select("customer_id"), "customer_id")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct first-column values per table."""
    parts = []
    for t in TABLES:
        df = tables[t]
        key = PRIMARY_KEYS[t]
        rows = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        parts.append(
            rows.select(F.lit(t).alias("table_name"), "row_count", distinct_rows.alias("distinct_rows"), "distinct_keys")
        )
    return _union(parts)


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and key value: how many times a full row arrived (the largest count among versions)."""
    return _union(
        [copies_by_key(tables[t], PRIMARY_KEYS[t]).select(F.lit(t).alias("table_name"), "key_value", "copies") for t in TABLES]
    )


def status_value_audit(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each status spelling in orders and payments with its row count and whether it is allowed."""
    parts = []
    for name, df, allowed in (
        ("order_headers", unique_rows(orders, "order_headers", ["order_id", "status"]), ORDER_STATUSES),
        ("payments", unique_rows(payments, "payments", ["payment_id", "status"]), PAYMENT_STATUSES),
    ):
        counts = df.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                "status",
                "row_count",
                F.coalesce(F.col("status").isin(*allowed), F.lit(False)).alias("allowed"),
            )
        )
    return _union(parts)


def classify_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with the first failing reason, or NULL for a clean line."""
    lines = unique_rows(items, "order_items")
    order_keys = orders.select(F.col("order_id").alias("_oid")).distinct().withColumn("_has_order", F.lit(True))
    product_keys = products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_has_product", F.lit(True))
    joined = lines.join(order_keys, lines["order_id"] == F.col("_oid"), "left").join(
        product_keys, lines["product_id"] == F.col("_pid"), "left"
    )
    reason = (
        F.when(F.col("quantity").isNull() | F.col("unit_price").isNull() | F.col("subtotal").isNull(), "missing_value")
        .when(F.col("_has_order").isNull(), "missing_order")
        .when(F.col("_has_product").isNull(), "missing_product")
    )
    return joined.select(*lines.columns, reason.alias("reason"))


def quarantine_bad_lines(items: DataFrame, orders: DataFrame, products: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean lines and quarantined lines (with their reason) to two tables; return the classification.

    The classification is written once to the quarantine location's sibling
    folder and both outputs are read from it, so the joins run once.
    """
    classified = classify_lines(items, orders, products)
    staged = f"{quarantine_path}_classified"
    classified.write.mode("overwrite").parquet(staged)
    result = classified.sparkSession.read.parquet(staged)
    result.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    result.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return result.select("item_id", "order_id", "product_id", "reason")


def run_check_primary_key(spark, data_dir):
    return check_primary_key(read_tables(spark, data_dir))


def run_check_not_null(spark, data_dir):
    return check_not_null(read_tables(spark, data_dir))


def run_check_unique(spark, data_dir):
    return check_unique(read_tables(spark, data_dir, ["products", "payments"]))


def run_check_foreign_keys(spark, data_dir):
    return check_foreign_keys(read_tables(spark, data_dir))


def run_orphan_audit(spark, data_dir):
    return orphan_audit(read_tables(spark, data_dir))


def run_orphan_orders(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "customers"])
    return orphan_orders(t["order_headers"], t["customers"])


def run_table_row_counts(spark, data_dir):
    return table_row_counts(read_tables(spark, data_dir))


def run_exact_duplicate_rows(spark, data_dir):
    return exact_duplicate_rows(read_tables(spark, data_dir))


def run_status_value_audit(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "payments"])
    return status_value_audit(t["order_headers"], t["payments"])


def run_quarantine_bad_lines(spark, data_dir):
    from orderlake.session import new_work_dir

    t = read_tables(spark, data_dir, ["order_items", "order_headers", "products"])
    work = new_work_dir(spark, "quarantine_bad_lines")
    return quarantine_bad_lines(t["order_items"], t["order_headers"], t["products"], f"{work}/clean", f"{work}/quarantine")


# Reference SQL (DuckDB) over the raw tables registered as views.
CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS row_count FROM {t} GROUP BY {k} "
    f"HAVING COUNT(*) > 1 OR {k} IS NULL"
    for t, k in PRIMARY_KEYS.items()
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t in TABLES
    for c in REQUIRED[t]
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING COUNT(*) > 1"
    for t, c in UNIQUE
)

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{rel}' AS relationship, {cid} AS child_id, {key} AS missing_key FROM {child} "
    f"WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    for rel, child, key, cid, parent, pk in FOREIGN_KEYS
)

ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relationship, COUNT(*) AS orphan_count FROM {child} "
    f"WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    for rel, child, key, cid, parent, pk in FOREIGN_KEYS
)

ORPHAN_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date, status FROM order_headers
WHERE customer_id NOT IN (SELECT customer_id FROM customers)
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"COUNT(DISTINCT {k}) AS distinct_keys FROM {t}"
    for t, k in PRIMARY_KEYS.items()
)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, MAX(n) AS copies FROM "
    f"(SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY {k}"
    for t, k in PRIMARY_KEYS.items()
)

STATUS_VALUE_AUDIT_SQL = (
    "SELECT 'order_headers' AS table_name, status, COUNT(*) AS row_count, "
    "COALESCE(status IN (" + ", ".join(f"'{s}'" for s in ORDER_STATUSES) + "), false) AS allowed "
    "FROM (SELECT DISTINCT * FROM order_headers) GROUP BY status UNION ALL "
    "SELECT 'payments', status, COUNT(*), "
    "COALESCE(status IN (" + ", ".join(f"'{s}'" for s in PAYMENT_STATUSES) + "), false) "
    "FROM (SELECT DISTINCT * FROM payments) GROUP BY status"
)

QUARANTINE_BAD_LINES_SQL = """
SELECT i.item_id, i.order_id, i.product_id,
       CASE WHEN i.quantity IS NULL OR i.unit_price IS NULL OR i.subtotal IS NULL THEN 'missing_value'
            WHEN i.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) THEN 'missing_order'
            WHEN i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'missing_product'
       END AS reason
FROM (SELECT DISTINCT * FROM order_items) i
"""
