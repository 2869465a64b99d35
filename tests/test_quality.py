"""The data-quality checks find injected faults and pass clean rows."""

from pyspark.sql import functions as F

from orderlake.plans.load import load_audit, load_dataset
from orderlake.plans.quality import (
    check_foreign_keys,
    check_not_null,
    check_primary_key,
    check_unique,
    classify_lines,
    orphan_audit,
)
from orderlake.sources.stored import read_stored
from tests.fixtures import small_tables


def _clean(spark):
    t = {k: v.distinct() for k, v in small_tables(spark).items()}
    t["customers"] = t["customers"].fillna({"last_name": "Doe"})
    return t


def test_clean_tables_pass_every_load_check(spark, scratch):
    tables = _clean(spark)
    audit, accepted = load_dataset(spark, tables, f"{scratch}/tables")
    rows = {(r.check_name, r.subject): r.n for r in audit.collect()}
    assert len(rows) == 32
    assert accepted
    assert read_stored(spark, f"{scratch}/tables", "order_items").count() == 6
    assert dict(read_stored(spark, f"{scratch}/tables", "customers").dtypes)["is_active"] == "int"


def test_repeated_rows_refuse_the_load_and_keep_old_tables(spark, scratch):
    location = f"{scratch}/tables"
    _, accepted = load_dataset(spark, _clean(spark), location)
    assert accepted
    audit, accepted = load_dataset(spark, small_tables(spark), location)
    rows = {(r.check_name, r.subject): r.n for r in audit.collect()}
    assert not accepted
    assert rows[("duplicate_key", "order_items")] == 2
    assert rows[("duplicate_key", "customers")] == 2
    assert read_stored(spark, location, "order_items").count() == 6


def test_injected_faults_are_found(spark):
    t = _clean(spark)
    t["order_items"] = t["order_items"].union(
        spark.createDataFrame([(9, 99, 98, 1, 1.0, 0.0, 1.0), (None, 1, 1, None, 1.0, 0.0, 1.0)], t["order_items"].schema)
    )
    t["products"] = t["products"].withColumn("sku", F.when(F.col("product_id") <= 2, F.lit("SKU-1")).otherwise(F.lit(None)))
    pk = {(r.table_name, r.key_value): r.row_count for r in check_primary_key(t).collect()}
    assert pk == {("order_items", None): 1}
    nulls = {(r.table_name, r.column_name): r.null_count for r in check_not_null(t).collect()}
    assert len(nulls) == 16 and nulls[("order_items", "quantity")] == 1 and nulls[("customers", "last_name")] == 0
    uniq = [(r.column_name, r.value, r.row_count) for r in check_unique(t).collect()]
    assert uniq == [("sku", "SKU-1", 2)]
    fk = {(r.relationship, r.child_id, r.missing_key) for r in check_foreign_keys(t).collect()}
    assert fk == {("items->orders", 9, 99), ("items->products", 9, 98)}
    audit = {r.relationship: r.orphan_count for r in orphan_audit(t).collect()}
    assert audit == {"orders->customers": 0, "items->orders": 1, "items->products": 1, "payments->orders": 0}
    reasons = {r.item_id: r.reason for r in classify_lines(t["order_items"], t["order_headers"], t["products"]).collect()}
    assert reasons[9] == "missing_order" and reasons[None] == "missing_value" and reasons[1] is None
    assert {(r.check_name, r.subject): r.n for r in load_audit(t).collect()}[("orphan", "items->products")] == 1
