"""Sound rows are loaded, faulty ones kept with a reason; alerts follow two streams. Rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import rejects
from orderlake.plans.rejects import load_with_rejects, rejects_schema, rejects_table
from orderlake.schemas import RAW, TABLES
from orderlake.sources.stored import read_stored, rebuild_tables
from orderlake.streaming.overdue import overdue_order_alerts
from tests.fixtures import small_tables


def with_values(df, column, values, key):
    """``df`` with other values in ``column`` for some keys."""
    new = F.col(column)
    for k, v in values.items():
        new = F.when(F.col(key) == k, F.lit(v).cast(df.schema[column].dataType)).otherwise(new)
    return df.withColumn(column, new)


@pytest.fixture()
def tables(spark):
    """Desk and Rug share Lamp's code, and the Rug also lacks a price; payments 1, 3 and 6 share a transaction."""
    tables = small_tables(spark)
    products = with_values(tables["products"], "sku", {1: "X", 2: "X", 4: "X"}, "product_id")
    products = with_values(products, "price", {4: None}, "product_id")
    return tables | {
        "products": products,
        "order_items": with_values(tables["order_items"], "quantity", {1: None, 4: None}, "item_id"),
        "payments": with_values(tables["payments"], "transaction_id", {1: "T", 3: "T", 6: "T"}, "payment_id"),
    }


def test_verdicts_pass_from_parents_to_children(spark, scratch, tables):
    found = {(r.table_name, r.key_value): r.reason for r in load_with_rejects(spark, tables, scratch).collect()}
    assert found == {
        ("customers", 5): "null_required",  # has no last name
        ("products", 2): "duplicate_unique",
        ("products", 4): "null_required",
        ("order_headers", 6): "orphan",  # of customer 5
        ("order_items", 1): "null_required",
        ("order_items", 2): "orphan",  # of product 2
        ("order_items", 4): "null_required",  # also names a rejected product, but this comes first
        ("order_items", 6): "orphan",
        ("payments", 3): "duplicate_unique",
        ("payments", 6): "orphan",
    }
    for table in TABLES:
        key = RAW[table].fieldNames()[0]
        loaded = {r[0] for r in read_stored(spark, scratch, table).select(key).collect()}
        rejected = {r[0] for r in read_stored(spark, scratch, rejects_table(table), rejects_schema(table)).select(key).collect()}
        assert not loaded & rejected
        assert loaded | rejected == {r[0] for r in tables[table].select(key).collect()}
        assert read_stored(spark, scratch, table).count() == len(loaded)


def test_sound_rows_are_not_shuffled(spark, scratch, tables, monkeypatch):
    """Few keys come again or are rejected; they go to the tables, which stay where they are."""
    plans, write = {}, rejects.write_folders

    def watched(spark, location, table, rows):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        return write(spark, location, table, rows)

    monkeypatch.setattr(rejects, "write_folders", watched)
    load_with_rejects(spark, tables, scratch)
    assert not [table for table in TABLES if "Exchange hashpartitioning" in plans[table]]


def test_rejected_rows_are_found_in_few_passes(spark, scratch, tables):
    lines, read = tables["order_items"], spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    counting = spark.createDataFrame(lines.rdd.map(counted), lines.schema)
    load_with_rejects(spark, tables | {"order_items": counting}, scratch)
    # Repeated keys, the row chosen of each, missing orders, missing products, orphans, sound rows, rejected rows.
    assert read.value <= 7 * lines.count()


def test_all_rows_of_a_rejected_key_are_kept_with_one_reason(spark, scratch, tables):
    lines = tables["order_items"]

    def one(item, **new):
        return lines.where(f"item_id = {item}").withColumns({c: F.lit(v).cast("bigint") for c, v in new.items()})

    more = [one(3, quantity=None), one(2, quantity=None), one(2, order_id=99), one(4), one(5, item_id=None), one(5, item_id=90, order_id=99, product_id=99)]
    for rows in more:
        lines = lines.unionByName(rows)
    load_with_rejects(spark, tables | {"order_items": lines}, scratch)
    kept = read_stored(spark, scratch, rejects_table("order_items"), rejects_schema("order_items"))
    found = sorted(((r.item_id, r.reason) for r in kept.collect()), key=str)
    assert found == sorted(
        [(None, "null_required"), (1, "null_required"), (4, "null_required"), (6, "orphan"), (90, "orphan")] + [(2, "orphan")] * 3, key=str
    )
    assert {r.item_id for r in read_stored(spark, scratch, "order_items").collect()} == {3, 5}


def test_a_failed_load_changes_nothing(spark, scratch, tables):
    rebuild_tables(spark, tables, scratch)
    broken = tables["payments"].withColumn("amount", F.raise_error(F.lit("broken row")).cast("double"))
    with pytest.raises(Exception, match="broken row"):
        load_with_rejects(spark, tables | {"payments": broken}, scratch)
    assert read_stored(spark, scratch, "customers").count() == 6


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 2, 0]])
def test_alerts_follow_late_rows_and_restarts(spark, scratch, order):
    """The job stops after every arrival; whatever comes first, the same alerts are left."""
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    heads = [(1, day(0)), (2, day(1)), (3, day(2)), (4, day(3)), (5, day(20)), (6, day(13))]  # order 6 is due when order 5 is placed
    paid = [(1, day(7), "Completed"), (2, day(9), "Completed"), (3, day(3), "completed"), (3, day(4), "Refunded"), (9, day(1), "Completed")]
    orders = spark.createDataFrame(heads, "order_id long, order_date timestamp_ntz").withColumns({"customer_id": F.lit(1), "total_amount": F.lit(2.005)})
    payments = spark.createDataFrame(paid, "order_id long, payment_date timestamp_ntz, status string")
    orders, payments = (df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW[t]]) for df, t in ((orders, "order_headers"), (payments, "payments")))
    arrivals = [("o", orders.where("order_id <= 4")), ("o", orders.where("order_id > 3")), ("p", payments.where("order_id <> 1")), ("p", payments.union(payments))]
    for side in (orders, payments):
        side.limit(0).write.parquet(f"{scratch}/{'o' if side is orders else 'p'}")
    seen = []
    for number in order:
        side, rows = arrivals[number]
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/{side}")
        streams = [spark.readStream.schema(RAW[t]).parquet(f"{scratch}/{s}") for s, t in (("o", "order_headers"), ("p", "payments"))]
        found = overdue_order_alerts(spark, *streams, f"{scratch}/tables", f"{scratch}/progress")
        seen.append(sorted(r.order_id for r in found.collect()))
    assert seen[-1] == [2, 3, 4]
    if order[0] == 0:
        assert seen == [[], [1, 2, 3, 4], [1, 2, 3, 4], [2, 3, 4]]  # the alert for order 1 is withdrawn
    assert {(r.deadline - r.order_date).days for r in found.collect()} == {7}
