"""Order-line structure: gap-free line numbering, heavy-hitter products and product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.positions import global_positions
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import read_table, unique_rows


def dense_item_ids(items: DataFrame) -> DataFrame:
    """Distinct lines renumbered 1..M by (order_id, item_id), with the line's number within its order.

    Positions come from a range-partitioned sort; the line number is the
    position minus the order's first position, so no window holds a whole
    order and a very large order does not pin one task.
    """
    lines = unique_rows(items, "order_items", ["item_id", "order_id"])
    numbered = global_positions(lines, [F.col("order_id").asc(), F.col("item_id").asc()], "new_item_id")
    first = numbered.groupBy("order_id").agg(F.min("new_item_id").alias("_first"))
    return numbered.join(first, "order_id").select(
        "item_id", "order_id", "new_item_id", (F.col("new_item_id") - F.col("_first") + 1).cast("int").alias("line_number")
    )


def heavy_hitter_products(items: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products on at least ``threshold`` of all distinct lines, with their line count and share.

    Distinct (product, line) keys are counted per product with map-side
    partial aggregation, so the only data shuffled is one key pair per line and
    one partial count per product and partition; the counts are exact.
    """
    per_product = unique_rows(items, "order_items", ["item_id", "product_id"]).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    total = per_product.agg(F.sum("est_lines")).scalar()
    return per_product.where(F.col("est_lines") >= F.lit(threshold) * total).select(
        "product_id", "est_lines", (F.col("est_lines") / total).alias("share")
    )


def _pairs_within_orders(members: DataFrame) -> DataFrame:
    a = members.select("order_id", F.col("product_id").alias("product_a"))
    b = members.select("order_id", F.col("product_id").alias("product_b"))
    return a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))


def product_pair_affinity(items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with confidence and lift.

    A pair can only reach the support threshold if each of its products is in
    that many orders, so baskets are first cut down to such products (an exact
    pruning step, as in Apriori), and one self-join on the order id forms the
    pairs of each basket.  Adaptive execution splits the join partition of an
    order with unusually many lines.
    """
    ensure_checkpoint_dir(items.sparkSession)
    baskets = (
        unique_rows(items, "order_items", ["item_id", "order_id", "product_id"])
        .select("order_id", "product_id")
        .distinct()
        .checkpoint(eager=True)
    )
    orders_per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = orders_per_product.where(F.col("_orders") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    pairs = _pairs_within_orders(kept).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    pairs = pairs.where(F.col("pair_orders") >= min_orders)

    total = baskets.agg(F.count_distinct("order_id")).scalar()
    ca = orders_per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a"))
    cb = orders_per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b"))
    return (
        pairs.join(ca, "product_a")
        .join(cb, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_to_b"),
            (F.col("pair_orders") * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )


def run_dense_item_ids(spark, data_dir):
    return dense_item_ids(read_table(spark, data_dir, "order_items"))


def run_heavy_hitter_products(spark, data_dir):
    return heavy_hitter_products(read_table(spark, data_dir, "order_items"))


def run_product_pair_affinity(spark, data_dir):
    return product_pair_affinity(read_table(spark, data_dir, "order_items"))


# Reference SQL (DuckDB) over the raw tables registered as views.
DENSE_ITEM_IDS_SQL = """
SELECT item_id, order_id, ROW_NUMBER() OVER (ORDER BY order_id, item_id) AS new_item_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY item_id) AS INTEGER) AS line_number
FROM (SELECT DISTINCT item_id, order_id FROM order_items)
"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id),
t AS (SELECT SUM(n) AS total FROM c)
SELECT product_id, n AS est_lines, n / total AS share FROM c, t WHERE n >= 0.01 * total
"""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
c AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
t AS (SELECT COUNT(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders, ca.n AS orders_a, cb.n AS orders_b,
       p.pair_orders / ca.n AS confidence_a_to_b, p.pair_orders * t.total / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.product_a JOIN c cb ON cb.product_id = p.product_b, t
"""
