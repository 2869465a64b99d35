"""Generated tables keep the value rules and are the same at any partitioning."""

from pyspark.sql import functions as F

from orderlake.plans.generate import GenerationConfig, generate_tables
from orderlake.plans.load import load_audit
from tests.helpers import assert_same_rows

CFG = GenerationConfig(customers=300, products=40, orders=500)


def test_generated_tables_pass_the_load_checks(spark):
    tables = generate_tables(spark, CFG)
    bad = [r for r in load_audit(tables).collect() if r.check_name != "row_count" and r.n]
    assert bad == []


def test_value_rules(spark):
    t = generate_tables(spark, CFG)
    assert t["customers"].count() == 300 and t["products"].count() == 40 and t["order_headers"].count() == 500
    items, pays, orders = t["order_items"].cache(), t["payments"].cache(), t["order_headers"].cache()
    n_items, n_pays = items.count(), pays.count()
    assert 500 <= n_items <= 2500 and 500 <= n_pays <= 1000
    ids = [r.item_id for r in items.select("item_id").collect()]
    assert sorted(ids) == list(range(1, n_items + 1))
    assert sorted(r.payment_id for r in pays.select("payment_id").collect()) == list(range(1, n_pays + 1))
    per_order = items.groupBy("order_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_order.where("n <> d OR n > 5 OR n < 1").count() == 0
    money = F.col("unit_price").cast("decimal(18,2)")
    assert items.where(F.col("subtotal").cast("decimal(18,2)") != money * F.col("quantity")).count() == 0
    paid = pays.groupBy("order_id").agg(F.sum(F.col("amount").cast("decimal(18,2)")).alias("p"))
    totals = orders.select("order_id", F.col("total_amount").cast("decimal(18,2)").alias("t"))
    assert paid.join(totals, "order_id").where("p <> t").count() == 0
    late = pays.join(orders.select("order_id", "order_date"), "order_id").where(
        (F.col("payment_date") < F.col("order_date")) | (F.col("payment_date") > F.col("order_date") + F.expr("INTERVAL 7 DAYS"))
    )
    assert late.count() == 0
    assert t["products"].where(~F.col("sku").rlike("^SKU-[0-9]{4}-[A-Z]{3}$")).count() == 0
    assert pays.where(~F.col("transaction_id").rlike("^TXN-[0-9]{10}$")).count() == 0
    split = pays.groupBy("order_id").count().where("count = 2").count()
    assert 0.15 * 500 < split < 0.35 * 500


def test_same_rows_at_any_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = generate_tables(spark, CFG)
    rows_a = {k: v.collect() for k, v in a.items()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = generate_tables(spark, CFG)
    for k, v in b.items():
        assert_same_rows(v.collect(), rows_a[k])
