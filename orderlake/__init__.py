"""orderlake: batch and streaming analytics for a web shop's order data on Apache Spark.

The package reads the shop's five raw landing tables (customers, products,
order headers, order lines and payments), checks and loads them into typed
stored tables, and computes the order-line report, its summary statistics and
a set of sales, customer, payment and data-quality queries.  Every job is a
DataFrame plan: Catalyst prunes columns, pushes filters into the Parquet scan
and picks join strategies; adaptive execution splits skewed partitions.
"""

__all__ = ["schemas"]
