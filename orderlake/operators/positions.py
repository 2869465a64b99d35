"""Gap-free global positions in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned on the order (Spark samples the key to
pick balanced bounds, and a unique order key splits even a hot leading value),
sorted within each partition and saved with a reliable checkpoint so the
partition contents are fixed.  Per-partition counts (one row per partition)
give each partition's offset; a row's position is its offset plus its index
within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_ROW_BITS = 33


def global_positions(df: DataFrame, order_by: list[Column], position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based position column following ``order_by``, which must be a total order."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, numbered on one task and broadcast back.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, F.col("_offset") + local + F.lit(1))
        .drop("_pid", "_mid", "_offset")
    )
