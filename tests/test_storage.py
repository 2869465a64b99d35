"""CSV round trips, stored-table writes, appends and merges."""

import datetime as dt
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.plans.load import export_tables_csv, read_products_csv
from pyspark.sql.types import StructType
from orderlake.sources.csv import read_csv, write_csv
from orderlake.sources import stored as stored_tables
from orderlake.sources.stored import ConcurrentWrite, RefusedBatch, append_batch, merge_batches_by_key, merge_by_key, read_merged, read_stored, rebuild_tables
from tests.fixtures import small_tables


def test_csv_round_trip_keeps_text_nulls_and_times(spark, scratch):
    schema = "a string, t timestamp_ntz, d date, n long"
    rows = [
        ('comma, "quote"\nnewline ', dt.datetime(2025, 1, 1, 9), dt.date(2025, 1, 2), 1),
        ("", dt.datetime(2025, 1, 1, 9, 0, 0, 1), None, None),
        (None, None, None, 3),
        (" 00123 ", None, None, 4),
        ("Zoë O'Brien-Šimić", None, None, 5),
    ]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/x")
    back = read_csv(spark, f"{scratch}/x", df.schema).collect()
    assert sorted(map(tuple, back), key=lambda r: r[3] or 0) == sorted(rows, key=lambda r: r[3] or 0)


def test_csv_reader_refuses_reordered_header_and_bad_records(spark, scratch):
    df = spark.createDataFrame([("x", 1)], "a string, n long")
    write_csv(df, f"{scratch}/x")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/x", StructType.fromDDL("n long, a string")).collect()
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write('a,n\n"x",1\n"y",notanumber\n')
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/bad.csv", df.schema).collect()


def test_products_csv_reads_back_with_decimals(spark, scratch):
    products = small_tables(spark)["products"].withColumn("sku", F.lit("00123"))
    write_csv(products.withColumn("price", F.lit(20.7799999999997)), f"{scratch}/p")
    got = read_products_csv(spark, f"{scratch}/p").collect()
    assert {r.price for r in got} == {Decimal("20.78")}
    assert {r.sku for r in got} == {"00123"}


def test_export_counts_every_row_and_replaces_output(spark, scratch):
    tables = small_tables(spark)
    export_tables_csv(spark, tables, f"{scratch}/csv")
    counts = {r.table_name: r.rows_written for r in export_tables_csv(spark, tables, f"{scratch}/csv").collect()}
    assert counts == {"customers": 6, "products": 4, "order_headers": 7, "order_items": 7, "payments": 7}


def test_rebuild_twice_never_doubles_rows(spark, scratch):
    tables = small_tables(spark)
    rebuild_tables(spark, tables, f"{scratch}/t")
    counts = {r.table_name: r.stored_rows for r in rebuild_tables(spark, tables, f"{scratch}/t").collect()}
    assert counts["order_items"] == 7 and counts["payments"] == 7
    empty = {k: v.limit(0) for k, v in tables.items()}
    counts = {r.table_name: r.stored_rows for r in rebuild_tables(spark, empty, f"{scratch}/t").collect()}
    assert set(counts.values()) == {0}
    assert dict(read_stored(spark, f"{scratch}/t", "order_items").dtypes)["unit_price"] == "decimal(18,2)"


def test_append_matches_by_name_and_refuses_known_or_repeated_keys(spark, scratch):
    lines = small_tables(spark)["order_items"].distinct()
    even = lines.where(F.col("item_id") % 2 == 0)
    odd = lines.where(F.col("item_id") % 2 == 1)
    append_batch(spark, even, scratch, "order_items")
    append_batch(spark, odd.select(*reversed(odd.columns)), scratch, "order_items")
    with pytest.raises(RefusedBatch):
        append_batch(spark, odd, scratch, "order_items")
    with pytest.raises(RefusedBatch):
        append_batch(spark, lines.where(F.col("item_id") == 1).union(lines.where(F.col("item_id") == 1)).withColumn("item_id", F.lit(77)), scratch, "order_items")
    stored = read_stored(spark, scratch, "order_items")
    assert stored.count() == 6
    assert {r.item_id: r.unit_price for r in stored.collect()}[1] == Decimal("9.05")


def test_merge_is_idempotent_and_replaces_by_key(spark, scratch):
    pay = small_tables(spark)["payments"]
    merge_by_key(spark, pay.where("payment_id <= 3"), scratch, "payments")
    merge_by_key(spark, pay.where("payment_id >= 3"), scratch, "payments")
    changed = pay.where("payment_id = 1").withColumn("status", F.lit("Refunded"))
    merge_by_key(spark, changed, scratch, "payments")
    merge_by_key(spark, changed, scratch, "payments")
    once = sorted(map(tuple, read_merged(spark, scratch, "payments").collect()))
    assert len(once) == 6
    assert {r[0]: r[5] for r in once}[1] == "Refunded"


def test_partitioned_merge_rewrites_by_key_wherever_it_is(spark, scratch):
    pay = small_tables(spark)["payments"]
    part = F.to_date("recorded_at")
    merge_by_key(spark, pay.where("payment_id <= 3"), scratch, "payments", partition_by=part)
    merge_by_key(spark, pay.where("payment_id >= 3"), scratch, "payments", partition_by=part)
    # A later version of payment 1 lands on another day: the old row must go.
    moved = pay.where("payment_id = 1").withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 9 DAYS"))
    merge_by_key(spark, moved, scratch, "payments", partition_by=part)
    merge_by_key(spark, moved, scratch, "payments", partition_by=part)
    rows = read_merged(spark, scratch, "payments").collect()
    assert sorted(r.payment_id for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {r.payment_id: r.recorded_at.day for r in rows}[1] == 10


def test_merge_with_keys_fixed_to_a_partition(spark, scratch):
    pay = small_tables(spark)["payments"]
    part = F.to_date("recorded_at")
    for ids in ("payment_id <= 2", "payment_id >= 2", "payment_id <= 2"):
        merge_by_key(spark, pay.where(ids), scratch, "payments", partition_by=part, key_stays_in_partition=True)
    rows = read_merged(spark, scratch, "payments").collect()
    assert sorted(r.payment_id for r in rows) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("fixed", [True, False])
def test_batches_are_written_side_by_side_and_merged_in_order(spark, scratch, monkeypatch, fixed):
    pay = small_tables(spark)["payments"]
    write, both, first = stored_tables._write_batch, threading.Barrier(2), iter([True, True])

    def together(*args):
        if next(first, False):
            both.wait(60)  # fails unless a second batch is being written too
        return write(*args)

    monkeypatch.setattr(stored_tables, "_write_batch", together)
    versions = [pay.where("payment_id <= 2").withColumn("status", F.lit(status)) for status in ("Pending", "Refunded", "Completed")]
    batches = [versions[0], pay.where("payment_id > 2"), *versions[1:]]
    merge_batches_by_key(spark, batches, scratch, "payments", F.to_date("recorded_at"), key_stays_in_partition=fixed, ahead=2)
    rows = read_merged(spark, scratch, "payments").collect()
    assert sorted(r.payment_id for r in rows) == [1, 2, 3, 4, 5, 6]
    assert {r.status for r in rows if r.payment_id <= 2} == {"Completed"}
    assert len(stored_tables._names(spark, scratch, r"_tables-\d+\.json")) == 4  # one after each batch


def test_partitioned_merge_into_a_table_that_was_appended_to(spark, scratch):
    pay = small_tables(spark)["payments"].distinct()
    part = F.to_date("recorded_at")
    merge_by_key(spark, pay.where("payment_id <= 2"), scratch, "payments", partition_by=part)
    append_batch(spark, pay.where("payment_id in (3, 5)"), scratch, "payments")  # payment 5 has the day of payment 2
    changed = pay.where("payment_id in (3, 4)").withColumn("status", F.lit("Refunded"))
    for _ in range(2):
        merge_by_key(spark, changed, scratch, "payments", partition_by=part)
        rows = {r.payment_id: r.status for r in read_merged(spark, scratch, "payments").collect()}
        assert read_merged(spark, scratch, "payments").count() == len(rows) == 5
        assert rows[3] == rows[4] == "Refunded" and rows[5] == "Completed"


@pytest.mark.parametrize("partition", [None, "recorded_at"])
def test_a_merge_is_refused_when_another_finishes_first(spark, scratch, monkeypatch, partition):
    pay = small_tables(spark)["payments"].distinct()
    part = partition and F.to_date(partition)
    merge_by_key(spark, pay.where("payment_id <= 2"), scratch, "payments", partition_by=part)
    write = stored_tables.write_folders

    def interrupted(*args):
        monkeypatch.setattr(stored_tables, "write_folders", write)
        merge_by_key(spark, pay.where("payment_id in (3, 4)"), scratch, "payments", partition_by=part)
        return write(*args)

    monkeypatch.setattr(stored_tables, "write_folders", interrupted)
    with pytest.raises(ConcurrentWrite):
        merge_by_key(spark, pay.where("payment_id >= 5"), scratch, "payments", partition_by=part)
    assert sorted(r.payment_id for r in read_merged(spark, scratch, "payments").collect()) == [1, 2, 3, 4]
    merge_by_key(spark, pay.where("payment_id >= 5"), scratch, "payments", partition_by=part)
    assert read_merged(spark, scratch, "payments").count() == 6


def test_writers_of_other_tables_do_not_disturb_each_other(spark, scratch):
    tables = small_tables(spark)
    before = stored_tables.read_catalogue(spark, scratch)
    merge_by_key(spark, tables["payments"], scratch, "payments")
    lines = stored_tables.write_folders(spark, scratch, "order_items", stored_tables.to_stored(tables["order_items"], "order_items"))
    open(f"{scratch}/_draft-left-behind.json", "w").close()  # as after a writer that died while publishing
    stored_tables.publish(spark, scratch, before, {"order_items": lines})
    assert read_stored(spark, scratch, "order_items").count() == 7
    assert read_merged(spark, scratch, "payments").count() == 6
