"""Streaming jobs: exactly-once output across restarts and final results equal to the batch queries."""

import os

from pyspark.sql import functions as F

from orderlake.plans.report import paid_per_order
from orderlake.schemas import RAW
from orderlake.sources.tables import read_table
from orderlake.streaming.jobs import incremental_load, paid_per_order_stream, payment_stream_dedup
from tests.helpers import assert_same_rows


def test_stream_dedup_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = payment_stream_dedup(spark, data_dir, out, ck).count()
    again = payment_stream_dedup(spark, data_dir, out, ck).count()
    distinct = read_table(spark, data_dir, "payments").select("payment_id").distinct().count()
    assert first == again == distinct


def test_paid_per_order_stream_equals_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    got = paid_per_order_stream(spark, data_dir, f"{scratch}/out", f"{scratch}/ck").drop("last_recorded_at")
    want = paid_per_order(read_table(spark, data_dir, "payments"))
    assert_same_rows(got.collect(), want.collect())


def test_incremental_load_resumes_from_progress(spark, data_root, scratch):
    payments = read_table(spark, f"{data_root}/sf0.001", "payments").withColumn("day", F.date_format("recorded_at", "yyyyMMdd"))
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    payments.where("day < '20250701'").write.partitionBy("day").parquet(landing)
    incremental_load(spark, landing, table, ck, max_files_per_trigger=50)
    half = spark.read.parquet(table).count()
    payments.where("day >= '20250701'").write.mode("append").partitionBy("day").parquet(landing)
    incremental_load(spark, landing, table, ck, max_files_per_trigger=50)
    stored = spark.read.schema(RAW["payments"]).parquet(table)
    assert 0 < half < stored.count() == payments.count()
    assert_same_rows(stored.collect(), payments.drop("day").collect())
    assert os.path.isdir(f"{ck}/offsets")
