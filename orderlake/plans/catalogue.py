"""What the catalogue said when: prices over time, and margins at the cost of the day.

The catalogue is exported from time to time, whole.  A wrong price or cost is
corrected by a later entry with the same product and time, so of those only the
one with the highest number counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import cents
from orderlake.operators.asof import as_of_join
from orderlake.schemas import MONEY, MONEY_SUM
from orderlake.sources.tables import read_table, read_tables, unique_rows


def _entries(exports: DataFrame, amount: str) -> DataFrame:
    """Each product's exported ``amount`` in cents at each time: the corrected one, unless it is missing."""
    # Shuffled by product alone, so that the steps on a product's history need no shuffle of their own.
    last = exports.select("product_id", "valid_from", "entry_id", amount).repartition("product_id").groupBy("product_id", "valid_from")
    return last.agg(cents(F.max_by(amount, "entry_id")).alias(amount)).where(F.col(amount).isNotNull())


def product_price_history(exports: DataFrame) -> DataFrame:
    """One row per product and period of one price; a price that returns later has a new period.

    ``valid_to`` is NULL for the price in force, ``previous_price`` for the first.
    A product that an export leaves out keeps its price.
    """
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    prices = _entries(exports, "price").withColumn("previous_price", F.lag("price").over(by_time))
    starts = prices.where(F.col("previous_price").isNull() | (F.col("price") != F.col("previous_price")))
    return starts.select("product_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "price", "previous_price")


def order_line_margin(lines: DataFrame, orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Margin of every order line at the product's cost when the order was placed.

    A line whose product had no cost by then stays, without a margin.
    """
    lines = unique_rows(lines, "order_items", ["item_id", "order_id", "product_id", "quantity", "subtotal"], by="order_id")
    dates = unique_rows(orders, "order_headers", ["order_id", "order_date"], by="order_id")
    costs = _entries(exports, "cost").withColumnsRenamed({"valid_from": "cost_from", "cost": "unit_cost"})
    found = as_of_join(lines.join(dates, "order_id"), costs, "product_id", "order_date", "cost_from")
    spent = F.col("unit_cost") * F.col("quantity").cast("decimal(19,0)")
    margin = (cents("subtotal") - spent).cast(MONEY_SUM)
    return found.select("item_id", "order_id", "product_id", "order_date", "cost_from", F.col("unit_cost").cast(MONEY).alias("unit_cost"), margin.alias("margin"))


def run_product_price_history(spark, data_dir):
    return product_price_history(read_table(spark, data_dir, "product_exports"))


def run_order_line_margin(spark, data_dir):
    tables = read_tables(spark, data_dir, ("order_items", "order_headers", "product_exports"))
    return order_line_margin(tables["order_items"], tables["order_headers"], tables["product_exports"])


# Reference SQL (DuckDB) over the raw tables registered as views.
PRODUCT_PRICE_HISTORY_SQL = """
WITH entries AS (
        SELECT product_id, valid_from, CAST(price AS DECIMAL(18,2)) AS price FROM product_exports
        QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, valid_from ORDER BY entry_id DESC) = 1),
     runs AS (
        SELECT *, LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
        FROM entries WHERE price IS NOT NULL)
SELECT product_id, valid_from, LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to, price, previous_price
FROM runs WHERE previous_price IS DISTINCT FROM price
"""

ORDER_LINE_MARGIN_SQL = """
WITH costs AS (
        SELECT * FROM (
            SELECT product_id, valid_from, CAST(cost AS DECIMAL(18,2)) AS cost FROM product_exports
            QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, valid_from ORDER BY entry_id DESC) = 1)
        WHERE cost IS NOT NULL),
     lines AS (
        SELECT i.*, o.order_date FROM (SELECT DISTINCT * FROM order_items) i
        JOIN (SELECT DISTINCT order_id, order_date FROM order_headers) o USING (order_id))
SELECT l.item_id, l.order_id, l.product_id, l.order_date, c.valid_from AS cost_from, c.cost AS unit_cost,
       CAST(CAST(l.subtotal AS DECIMAL(18,2)) - c.cost * l.quantity AS DECIMAL(28,2)) AS margin
FROM lines l ASOF LEFT JOIN costs c ON l.product_id = c.product_id AND l.order_date >= c.valid_from
"""
