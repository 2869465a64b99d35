"""Sales by order, month, country, size, category and product.

Line figures are pre-aggregated to one row per order (or per product) before
they meet the order headers (or the catalogue), so each join sees at most one
row per key on the aggregated side and partial aggregation absorbs hot keys
such as the best-selling product on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import cents, cents_sum, mean_cents, month_start
from orderlake.operators.topk import top_n, top_n_per_group
from orderlake.plans.sqltext import avg_cents
from orderlake.schemas import MONEY_SUM
from orderlake.sources.tables import read_table, read_tables, unique_rows


def _lines(items: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(items, "order_items", ["item_id", *cols])


def subtotal_per_order(items: DataFrame) -> DataFrame:
    """Sum of line subtotals (each rounded to cents), line count and units per order in the lines."""
    return unique_rows(items, "order_items", ["item_id", "order_id", "quantity", "subtotal"], by="order_id").groupBy("order_id").agg(
        cents_sum("subtotal").alias("subtotal"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
    )


def _orders_with_line_totals(orders: DataFrame, items: DataFrame, *order_cols: str) -> DataFrame:
    """Distinct orders with their line count, units and line revenue (zeros for empty orders)."""
    per_order = subtotal_per_order(items)
    heads = unique_rows(orders, "order_headers", ["order_id", *order_cols])
    return heads.join(per_order, "order_id", "left").select(
        "order_id",
        *order_cols,
        F.coalesce("line_count", F.lit(0)).alias("lines"),
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("subtotal", F.lit(0).cast(MONEY_SUM)).alias("line_revenue"),
    )


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, lines, units and line revenue per calendar month of order date."""
    base = _orders_with_line_totals(orders, items, "order_date")
    return base.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
    )


def sales_by_shipping_country(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and line revenue per shipping country as stored."""
    base = _orders_with_line_totals(orders, items, "shipping_country")
    return base.groupBy("shipping_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("line_revenue").cast(MONEY_SUM).alias("line_revenue"),
    )


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and units per number of lines, empty orders included."""
    base = _orders_with_line_totals(orders, items)
    return base.groupBy(F.col("lines").cast("bigint").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
    )


def _lines_with_category(items: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    return _lines(items, "product_id", *cols).join(products.select("product_id", "category"), "product_id")


def revenue_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units, distinct orders and distinct products sold per category."""
    lines = _lines_with_category(items, products, "order_id", "quantity", "subtotal")
    return lines.groupBy("category").agg(
        cents_sum("subtotal").alias("line_revenue"),
        F.sum("quantity").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
    )


def category_margin(products: DataFrame) -> DataFrame:
    """Catalogue margin per category for products with a price and a cost."""
    priced = products.where(F.col("price").isNotNull() & F.col("cost").isNotNull()).select(
        "category", cents("price").alias("price"), cents("cost").alias("cost"), "is_active"
    )
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("price").alias("_price"),
        F.sum("cost").alias("_cost"),
        F.count_if(F.col("is_active")).alias("active"),
    )
    return agg.select(
        "category",
        "products",
        mean_cents("_price", "products").alias("avg_price"),
        mean_cents(F.col("_price") - F.col("_cost"), F.col("products")).alias("avg_margin"),
        (F.col("_cost").cast("double") / F.col("_price").cast("double")).alias("cost_ratio"),
        "active",
    )


def _per_product(items: DataFrame) -> DataFrame:
    return _lines(items, "product_id", "quantity", "subtotal").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        cents_sum("subtotal").alias("line_revenue"),
    )


def top_products_by_revenue(items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest line revenue; unknown products rank with NULL names."""
    ranked = top_n(_per_product(items), [F.col("line_revenue").desc(), F.col("product_id").asc()], n)
    # Only the n winners are broadcast; the catalogue side is scanned, never shipped whole.
    named = products.select("product_id", "product_name", "category").join(F.broadcast(ranked), "product_id", "right")
    return named.select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "category", "line_revenue", "units"
    )


def rank_products_in_category(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by units within each category (ties by product id)."""
    units = _per_product(items).select("product_id", "units").join(products.select("product_id", "category"), "product_id")
    ranked = top_n_per_group(
        units, ["category"], [F.col("units").desc(), F.col("product_id").asc()], n, salt_key="product_id"
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "units")


def discount_impact(items: DataFrame) -> DataFrame:
    """Lines, units, revenue and average unit price per discount level (NULL its own level)."""
    lines = _lines(items, "discount", "quantity", "subtotal")
    agg = lines.groupBy(F.col("discount").cast("decimal(5,2)").alias("discount")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        cents_sum("subtotal").alias("line_revenue"),
    )
    return agg.withColumn("avg_unit_price", mean_cents("line_revenue", "units"))


def inactive_product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of products flagged inactive or of unknown activity."""
    inactive = products.where(F.col("is_active").isNull() | ~F.col("is_active")).select("product_id", "is_active")
    return inactive.join(_per_product(items), "product_id").select("product_id", "is_active", "lines", "units", "line_revenue")


def stock_shortfall(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose units sold exceed the stock on record."""
    stocked = products.where(F.col("stock_quantity").isNotNull()).select("product_id", "stock_quantity")
    sold = stocked.join(_per_product(items).select("product_id", "units"), "product_id", "left").select(
        "product_id", "stock_quantity", F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold")
    )
    return sold.where(F.col("units_sold") > F.col("stock_quantity")).withColumn(
        "shortfall", F.col("units_sold") - F.col("stock_quantity")
    )


def line_pricing_check(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose discounted unit price or subtotal disagree with the catalogue price.

    A one-cent difference in the unit price is accepted, because the source
    rounded binary floats.
    """
    lines = _lines(items, "order_id", "product_id", "quantity", "unit_price", "discount", "subtotal").where(
        F.col("discount").isNotNull()
    )
    priced = products.where(F.col("price").isNotNull()).select("product_id", cents("price").alias("price"))
    checked = lines.join(priced, "product_id").select(
        "item_id",
        "order_id",
        "product_id",
        cents("unit_price").alias("unit_price"),
        F.round(F.col("price") * (F.lit(100) - F.col("discount").cast("decimal(10,4)")) * F.lit(0.01).cast("decimal(3,2)"), 2)
        .cast("decimal(18,2)")
        .alias("expected_unit_price"),
        cents("subtotal").alias("subtotal"),
        (cents("unit_price") * F.col("quantity")).cast(MONEY_SUM).alias("expected_subtotal"),
    )
    return checked.where(
        (F.abs(F.col("unit_price") - F.col("expected_unit_price")) > F.lit(0.01).cast("decimal(18,2)"))
        | (F.col("subtotal") != F.col("expected_subtotal"))
    )


def order_total_check(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored subtotal or total disagree with their lines, shipping and tax."""
    heads = unique_rows(orders, "order_headers", ["order_id", "subtotal", "shipping_cost", "tax_amount", "total_amount"])
    per_order = subtotal_per_order(items).select("order_id", F.col("subtotal").alias("_lines"))
    joined = heads.join(per_order, "order_id", "left")
    recomputed_subtotal = F.coalesce("_lines", F.lit(0).cast(MONEY_SUM))
    out = joined.select(
        "order_id",
        cents("subtotal").alias("stored_subtotal"),
        recomputed_subtotal.cast(MONEY_SUM).alias("recomputed_subtotal"),
        cents("total_amount").alias("stored_total"),
        (recomputed_subtotal + cents("shipping_cost") + cents("tax_amount")).cast(MONEY_SUM).alias("recomputed_total"),
    )
    return out.where(
        (F.col("stored_subtotal") != F.col("recomputed_subtotal"))
        | F.col("recomputed_total").isNull()
        | (F.col("stored_total") != F.col("recomputed_total"))
    )


def run_subtotal_per_order(spark, data_dir):
    return subtotal_per_order(read_table(spark, data_dir, "order_items"))


def run_monthly_sales(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items"])
    return monthly_sales(t["order_headers"], t["order_items"])


def run_sales_by_shipping_country(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items"])
    return sales_by_shipping_country(t["order_headers"], t["order_items"])


def run_order_size_distribution(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items"])
    return order_size_distribution(t["order_headers"], t["order_items"])


def run_revenue_by_category(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return revenue_by_category(t["order_items"], t["products"])


def run_category_margin(spark, data_dir):
    return category_margin(read_table(spark, data_dir, "products"))


def run_top_products_by_revenue(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return top_products_by_revenue(t["order_items"], t["products"])


def run_rank_products_in_category(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return rank_products_in_category(t["order_items"], t["products"])


def run_discount_impact(spark, data_dir):
    return discount_impact(read_table(spark, data_dir, "order_items"))


def run_inactive_product_sales(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return inactive_product_sales(t["order_items"], t["products"])


def run_stock_shortfall(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return stock_shortfall(t["order_items"], t["products"])


def run_line_pricing_check(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_items", "products"])
    return line_pricing_check(t["order_items"], t["products"])


def run_order_total_check(spark, data_dir):
    t = read_tables(spark, data_dir, ["order_headers", "order_items"])
    return order_total_check(t["order_headers"], t["order_items"])


# Reference SQL (DuckDB) over the raw tables registered as views.
SUBTOTAL_PER_ORDER_SQL = """
SELECT order_id, CAST(SUM(CAST(subtotal AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS subtotal,
       COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""

_ORDER_LINE_TOTALS = """
WITH per_order AS (
    SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS units,
           SUM(CAST(subtotal AS DECIMAL(18,2))) AS revenue
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
base AS (
    SELECT o.*, COALESCE(p.lines, 0) AS lines, COALESCE(p.units, 0) AS units,
           COALESCE(p.revenue, 0) AS revenue
    FROM (SELECT DISTINCT * FROM order_headers) o LEFT JOIN per_order p USING (order_id))
"""

MONTHLY_SALES_SQL = _ORDER_LINE_TOTALS + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS orders,
       CAST(SUM(lines) AS BIGINT) AS lines, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS line_revenue
FROM base GROUP BY 1
"""

SALES_BY_SHIPPING_COUNTRY_SQL = _ORDER_LINE_TOTALS + """
SELECT shipping_country, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS line_revenue
FROM base GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = _ORDER_LINE_TOTALS + """
SELECT CAST(lines AS BIGINT) AS lines, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units
FROM base GROUP BY 1
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(SUM(CAST(i.subtotal AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS line_revenue,
       CAST(SUM(i.quantity) AS BIGINT) AS units, COUNT(DISTINCT i.order_id) AS orders,
       COUNT(DISTINCT i.product_id) AS products
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)
GROUP BY p.category
"""

CATEGORY_MARGIN_SQL = """
WITH p AS (SELECT category, CAST(price AS DECIMAL(18,2)) AS price, CAST(cost AS DECIMAL(18,2)) AS cost, is_active
           FROM products WHERE price IS NOT NULL AND cost IS NOT NULL)
SELECT category, COUNT(*) AS products,
       """ + avg_cents("SUM(price)", "COUNT(*)") + """ AS avg_price,
       """ + avg_cents("SUM(price - cost)", "COUNT(*)") + """ AS avg_margin,
       CAST(SUM(cost) AS DOUBLE) / CAST(SUM(price) AS DOUBLE) AS cost_ratio,
       COUNT(*) FILTER (WHERE is_active) AS active
FROM p GROUP BY category
"""

_PER_PRODUCT = """
WITH per_product AS (
    SELECT product_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(SUM(CAST(subtotal AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS line_revenue
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY product_id)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _PER_PRODUCT + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_revenue DESC, product_id) AS INTEGER) AS rank,
       x.product_id, p.product_name, p.category, x.line_revenue, x.units
FROM per_product x LEFT JOIN products p USING (product_id)
ORDER BY line_revenue DESC, product_id LIMIT 10
"""

RANK_PRODUCTS_IN_CATEGORY_SQL = _PER_PRODUCT + """
SELECT category, rank, product_id, units FROM (
    SELECT p.category, CAST(ROW_NUMBER() OVER (PARTITION BY p.category ORDER BY x.units DESC, x.product_id) AS INTEGER) AS rank,
           x.product_id, x.units
    FROM per_product x JOIN products p USING (product_id))
WHERE rank <= 3
"""

DISCOUNT_IMPACT_SQL = """
SELECT CAST(discount AS DECIMAL(5,2)) AS discount, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(subtotal AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS line_revenue,
       """ + avg_cents("SUM(CAST(subtotal AS DECIMAL(18,2)))", "SUM(quantity)") + """ AS avg_unit_price
FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
"""

INACTIVE_PRODUCT_SALES_SQL = _PER_PRODUCT + """
SELECT p.product_id, p.is_active, x.lines, x.units, x.line_revenue
FROM products p JOIN per_product x USING (product_id)
WHERE p.is_active IS NULL OR NOT p.is_active
"""

STOCK_SHORTFALL_SQL = _PER_PRODUCT + """
SELECT product_id, stock_quantity, units_sold, units_sold - stock_quantity AS shortfall FROM (
    SELECT p.product_id, p.stock_quantity, CAST(COALESCE(x.units, 0) AS BIGINT) AS units_sold
    FROM products p LEFT JOIN per_product x USING (product_id)
    WHERE p.stock_quantity IS NOT NULL)
WHERE units_sold > stock_quantity
"""

LINE_PRICING_CHECK_SQL = """
SELECT * FROM (
    SELECT i.item_id, i.order_id, i.product_id,
           CAST(i.unit_price AS DECIMAL(18,2)) AS unit_price,
           CAST(ROUND(CAST(p.price AS DECIMAL(18,2)) * (100 - CAST(i.discount AS DECIMAL(10,4))) * 0.01, 2) AS DECIMAL(18,2)) AS expected_unit_price,
           CAST(i.subtotal AS DECIMAL(18,2)) AS subtotal,
           CAST(CAST(i.unit_price AS DECIMAL(18,2)) * i.quantity AS DECIMAL(28,2)) AS expected_subtotal
    FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)
    WHERE p.price IS NOT NULL AND i.discount IS NOT NULL)
WHERE abs(unit_price - expected_unit_price) > 0.01 OR subtotal <> expected_subtotal
"""

ORDER_TOTAL_CHECK_SQL = """
WITH per_order AS (
    SELECT order_id, SUM(CAST(subtotal AS DECIMAL(18,2))) AS s
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
x AS (
    SELECT o.order_id, CAST(o.subtotal AS DECIMAL(18,2)) AS stored_subtotal,
           CAST(COALESCE(p.s, 0) AS DECIMAL(28,2)) AS recomputed_subtotal,
           CAST(o.total_amount AS DECIMAL(18,2)) AS stored_total,
           CAST(COALESCE(p.s, 0) + CAST(o.shipping_cost AS DECIMAL(18,2)) + CAST(o.tax_amount AS DECIMAL(18,2)) AS DECIMAL(28,2)) AS recomputed_total
    FROM (SELECT DISTINCT * FROM order_headers) o LEFT JOIN per_order p USING (order_id))
SELECT * FROM x
WHERE stored_subtotal <> recomputed_subtotal OR recomputed_total IS NULL OR stored_total <> recomputed_total
"""
