"""Buyers of any period, from the stored summaries of its days."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.plans.buyers import buyers_in_periods, read_daily_buyers, store_daily_buyers
from tests.fixtures import small_tables


def _orders(spark, days, per_day, buyers):
    """Made-up orders: ``per_day`` on each day, their customers counted round from 0 to ``buyers``."""
    ids = spark.range(days * per_day).withColumnRenamed("id", "order_id")
    date = F.expr(f"CAST(DATE'1969-12-01' AS TIMESTAMP_NTZ) + make_dt_interval(CAST(order_id DIV {per_day} AS INT), 5)")
    return ids.select("order_id", (F.col("order_id") * 7 % buyers).alias("customer_id"), date.alias("order_date"))


def test_any_range_of_days(spark, scratch):
    store_daily_buyers(spark, _orders(spark, 1500, 3, 2000), scratch)
    start = dt.date(1969, 12, 1)
    ranges = [(0, 0), (0, 1), (3, 17), (30, 31), (31, 94), (1, 1499), (0, 1499), (700, 1400), (1490, 1600), (1600, 1700), (-9, -1)]
    rows = [(start + dt.timedelta(a), start + dt.timedelta(b)) for a, b in ranges]
    got = buyers_in_periods(read_daily_buyers(spark, scratch), spark.createDataFrame(rows, "period_start date, period_end date")).collect()
    found = {((r.period_start - start).days, (r.period_end - start).days): (r.orders, r.est_buyers) for r in got}
    for a, b in ranges:
        orders = range(max(a, 0) * 3, max(min(b, 1499) + 1, 0) * 3)
        assert found[a, b] == (len(orders), len({i * 7 % 2000 for i in orders})), (a, b)


def test_many_buyers_are_estimated_within_five_percent(spark, scratch):
    store_daily_buyers(spark, _orders(spark, 20, 20_000, 150_001), scratch)
    period = spark.createDataFrame([(dt.date(1969, 12, 2), dt.date(1969, 12, 15))], "period_start date, period_end date")
    row = buyers_in_periods(read_daily_buyers(spark, scratch), period).first()
    assert row.orders == 280_000
    assert abs(row.est_buyers - 150_001) < 0.05 * 150_001


def test_days_are_replaced_and_repeats_and_missing_buyers_do_not_count(spark, scratch):
    orders = small_tables(spark)["order_headers"]
    store_daily_buyers(spark, orders, scratch)
    store_daily_buyers(spark, orders.where("order_id = 4").withColumn("customer_id", F.lit(None).cast("bigint")), scratch)
    days = [(dt.date(2025, 1, a), dt.date(2025, 1, b)) for a, b in ((1, 5), (3, 3))]
    got = buyers_in_periods(read_daily_buyers(spark, scratch), spark.createDataFrame(days, "period_start date, period_end date")).collect()
    assert {(r.period_end.day, r.orders, r.est_buyers) for r in got} == {(5, 6, 4), (3, 1, 0)}
