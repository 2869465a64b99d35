"""Failed writes, old files and bad input lose nothing; values worked out by hand.

All rows are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import mean_cents, micros_between, whole_seconds_between
from orderlake.plans.customers import customer_rfm
from orderlake.plans.load import load_dataset, read_csv_tables
from orderlake.plans.orders import category_month_rollup, payment_reconciliation
from orderlake.plans.payments import payment_timeliness
from orderlake.plans.sales import line_pricing_check
from orderlake.schemas import RAW
from orderlake.sources.csv import read_csv, write_csv
from orderlake.sources.stored import merge_by_key, read_merged, read_stored, rebuild_tables
from orderlake.streaming.jobs import _changes_sink, incremental_load, latest_rows
from tests.fixtures import small_tables


def failing(df, column):
    return df.withColumn(column, F.raise_error(F.lit("broken row")).cast(df.schema[column].dataType))


def test_failed_rebuild_and_merge_keep_the_stored_rows(spark, scratch):
    tables = small_tables(spark)
    rebuild_tables(spark, tables, scratch)
    broken = tables | {"order_items": failing(tables["order_items"], "subtotal"), "customers": tables["customers"].limit(1)}
    with pytest.raises(Exception, match="broken row"):
        rebuild_tables(spark, broken, scratch)
    assert read_stored(spark, scratch, "customers").count() == 6
    with pytest.raises(Exception, match="broken row"):
        merge_by_key(spark, failing(tables["payments"], "amount"), scratch, "payments")
    assert read_merged(spark, scratch, "payments").count() == 7
    rebuild_tables(spark, tables | {"customers": tables["customers"].limit(1)}, scratch)
    assert read_stored(spark, scratch, "customers").count() == 1


def test_bad_value_in_an_unchecked_column_stops_the_load_before_writing(spark, scratch):
    tables = {t: df.distinct().limit(0) for t, df in small_tables(spark).items()}
    assert load_dataset(spark, tables, scratch)[1]
    before = sorted(os.listdir(scratch))
    order = small_tables(spark)["order_headers"].limit(1).withColumn("customer_id", F.lit(None).cast("long"))
    with pytest.raises(Exception, match="abc"):
        load_dataset(spark, tables | {"order_headers": order.withColumn("shipping_cost", F.lit("abc"))}, scratch)
    assert sorted(os.listdir(scratch)) == before


def test_stream_changes_survive_a_failed_batch(spark, scratch):
    keep, schema = _changes_sink(scratch), "order_id long, paid long"
    keep(spark.createDataFrame([(n, 10) for n in range(1, 6)], schema), 0)
    batch = spark.createDataFrame([(5, 20), (6, 10)], schema)
    with pytest.raises(Exception, match="broken row"):
        keep(failing(batch, "paid"), 1)
    keep(batch, 1)
    found = {r.order_id: r.paid for r in latest_rows(spark, scratch, schema, "order_id").collect()}
    assert found == {1: 10, 2: 10, 3: 10, 4: 10, 5: 20, 6: 10}


def test_old_landing_files_are_loaded(spark, scratch):
    payments = small_tables(spark)["payments"]
    landing = f"{scratch}/landing"
    payments.where("payment_id > 3").coalesce(1).write.parquet(landing)
    payments.where("payment_id <= 3").coalesce(1).write.mode("append").parquet(landing)
    old = next(f"{landing}/{name}" for name in os.listdir(landing) if name.endswith(".parquet"))
    long_ago = os.path.getmtime(old) - 10 * 86_400
    os.utime(old, (long_ago, long_ago))
    incremental_load(spark, landing, f"{scratch}/table", f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/table").count() == 7


def test_csv_with_an_unclosed_quote_fails(spark, scratch):
    with open(f"{scratch}/open.csv", "w") as file:
        file.write('a,n\n"x",1\n"y,2\n"z",3\n')
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/open.csv", spark.createDataFrame([], "a string, n long").schema).collect()


def test_payments_export_without_arrival_times(spark, scratch):
    for table, df in small_tables(spark).items():
        write_csv(df.drop("recorded_at"), f"{scratch}/{table}")
    payments = read_csv_tables(spark, scratch, absent={"payments": ("recorded_at",)})["payments"]
    assert payments.schema.fieldNames() == RAW["payments"].fieldNames()
    assert payments.where("recorded_at IS NULL").count() == 7


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_differences_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = [(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30)), (dt.datetime(2025, 1, 2, 0, 0, 1, 500_000), dt.datetime(2025, 1, 1))]
        times = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        found = times.select(whole_seconds_between("b", "a"), micros_between("b", "a")).collect()
        assert list(map(tuple, found)) == [(3600, 3_600_000_000), (-86_401, -86_401_500_000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("1000499.98"), 100_000)], "total decimal(38,2), n long")
    assert rows.select(mean_cents("total", "n")).first()[0] == Decimal("10.00")


def test_recency_counts_from_the_last_order_of_anyone(spark):
    last = spark.createDataFrame([(9, dt.datetime(2025, 1, 20))], "order_id long, order_date timestamp_ntz").withColumn("total_amount", F.lit(1.0))
    orders = small_tables(spark)["order_headers"].unionByName(last, allowMissingColumns=True)
    assert {r.customer_id: r.recency_days for r in customer_rfm(orders).collect()} == {1: 17, 2: 19, 3: 18, 5: 16}


def test_rollup_of_nothing_has_a_total(spark):
    empty = {t: df.limit(0) for t, df in small_tables(spark).items()}
    found = category_month_rollup(empty["order_headers"], empty["order_items"], empty["products"]).collect()
    assert list(map(tuple, found)) == [("all", None, None, Decimal(0), 0)]


def test_disagreeing_lines_and_payments_are_reported(spark):
    t = small_tables(spark)
    wrong = t["order_items"].withColumn("subtotal", F.when(F.col("item_id") == 2, 99.0).otherwise(F.col("subtotal")))
    assert [r.item_id for r in line_pricing_check(wrong, t["products"]).collect()] == [2]
    assert not line_pricing_check(t["order_items"], t["products"]).collect()
    short = t["payments"].where("payment_id <> 2")
    assert [(r.order_id, r.payments_total) for r in payment_reconciliation(t["order_headers"], short).collect()] == [(1, Decimal("60.00"))]
    late = t["payments"].withColumn("payment_date", F.col("payment_date") + F.expr("INTERVAL 1 DAY") * F.when(F.col("payment_id") == 3, 9).otherwise(0))
    assert [r.payment_id for r in payment_timeliness(late, t["order_headers"]).collect()] == [3]
