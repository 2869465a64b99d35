"""The refreshed report equals a full run after insertions, changes and deletions."""

import pytest
from pyspark.sql import functions as F

from orderlake.plans import report_refresh
from orderlake.plans.report import report_lines
from orderlake.plans.report_refresh import read_report, refresh_report, store_report
from orderlake.sources.stored import read_catalogue
from tests.fixtures import small_tables
from tests.helpers import assert_same_rows


def _batches(rows):
    return {r.item_id: r.last_batch for r in rows.collect()}


def test_refreshed_report_equals_a_full_run(spark, scratch):
    tables = small_tables(spark)
    lines = tables["order_items"]
    tables["order_items"] = lines.where("item_id != 6")
    store_report(spark, tables, scratch)

    def check(changed, batch):
        for _ in range(2):  # a repeated refresh changes nothing
            refresh_report(spark, tables, scratch, changed, batch)
            assert_same_rows(read_report(spark, scratch).drop("last_batch").collect(), report_lines(tables).collect())

    # Line 6 is new, 5 goes, 1 stays as it was although it is named as changed.
    tables["order_items"] = lines.where("item_id != 5")
    check({"order_items": lines.where("item_id IN (1, 5, 6)")}, 1)
    assert _batches(read_report(spark, scratch)) == {1: 0, 2: 0, 3: 0, 4: 0, 6: 1}

    refunded = F.col("payment_id") == 2
    changed = {"payments": tables["payments"].where(refunded), "products": tables["products"].where("product_id = 3")}
    tables["payments"] = tables["payments"].withColumn("status", F.when(refunded, "Refunded").otherwise(F.col("status")))
    tables["products"] = tables["products"].replace({"Lamp": None}, subset=["product_name"]).where("product_id = 3").union(tables["products"].where("product_id != 3"))
    check(changed, 2)
    assert _batches(read_report(spark, scratch)) == {1: 2, 2: 2, 3: 2, 4: 0, 6: 1}


def test_refresh_of_an_empty_report_and_of_unknown_tables(spark, scratch):
    tables = small_tables(spark)
    store_report(spark, tables | {"order_items": tables["order_items"].limit(0)}, scratch)
    assert read_report(spark, scratch).count() == 0
    refresh_report(spark, tables, scratch, {"order_items": tables["order_items"]}, 1)
    assert_same_rows(read_report(spark, scratch).drop("last_batch").collect(), report_lines(tables).collect())
    with pytest.raises(ValueError):
        refresh_report(spark, tables, scratch, {"customers": tables["customers"]}, 2)


def test_new_lines_leave_the_stored_rows_where_they_are(spark, scratch, monkeypatch):
    tables = small_tables(spark)
    lines = tables["order_items"]

    def add(item_id):
        before = set(read_catalogue(spark, scratch)[report_refresh.TABLE])
        tables["order_items"] = lines.where(f"item_id <= {item_id}")
        refresh_report(spark, tables, scratch, {"order_items": lines.where(f"item_id = {item_id}")}, item_id)
        assert_same_rows(read_report(spark, scratch).drop("last_batch").collect(), report_lines(tables).collect())
        return before, set(read_catalogue(spark, scratch)[report_refresh.TABLE])

    store_report(spark, tables | {"order_items": lines.where("item_id <= 2")}, scratch)
    before, after = add(3)
    assert before < after
    monkeypatch.setattr(report_refresh, "MAX_FOLDERS", 1)  # every month counts as full
    before, after = add(4)
    assert not before & after
    assert _batches(read_report(spark, scratch)) == {1: 0, 2: 0, 3: 3, 4: 4}


def test_a_refresh_reads_the_orders_once(spark, scratch):
    tables = small_tables(spark)
    store_report(spark, tables, scratch)
    orders, read = tables["order_headers"], spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    tables["order_headers"] = spark.createDataFrame(orders.rdd.map(counted), orders.schema)
    refresh_report(spark, tables, scratch, {"payments": tables["payments"]}, 1)
    assert read.value == orders.count()

    # Lines that are only deleted need no orders at all.
    lines = tables["order_items"]
    tables["order_items"] = lines.where("item_id != 1")
    refresh_report(spark, tables, scratch, {"order_items": lines.where("item_id = 1")}, 2)
    assert read.value == orders.count()
    assert 1 not in _batches(read_report(spark, scratch))


def test_lines_without_an_order_and_repeated_lines(spark, scratch):
    tables = small_tables(spark)
    lines = tables["order_items"]
    store_report(spark, tables, scratch)
    lost = lines.where("item_id = 1").withColumn("order_id", F.lit(None).cast("bigint"))
    tables["order_items"] = lines.where("item_id != 1").union(lost).union(lines.where("item_id = 2"))
    refresh_report(spark, tables, scratch, {"order_items": lines.where("item_id <= 2")}, 1)
    assert_same_rows(read_report(spark, scratch).drop("last_batch").collect(), report_lines(tables).collect())
    refresh_report(spark, tables, scratch, {"order_items": lines.limit(0)}, 2)  # nothing changed
    assert_same_rows(read_report(spark, scratch).drop("last_batch").collect(), report_lines(tables).collect())
