"""Top-k per group without sending a hot group to one task.

A plain ``row_number()`` window partitioned by the group key sorts every row
of a group in one task; when one group holds a large share of the rows, that
task dominates the job.  Here the group is first split into ``salt`` buckets
by a hash of a row key, each bucket keeps its own top ``n`` (every global
winner is a winner of its bucket), and a second window ranks at most
``n * salt`` candidates per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    n: int,
    salt_key: str,
    rank_col: str = "rank",
    salt: int = 32,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (which must be a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt))
    local = Window.partitionBy(*[F.col(c) for c in group_cols], bucket).orderBy(*order_by)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= n)
    final = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        candidates.drop("_local_rank")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= n)
    )


def top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order_by`` with ranks 1..n (a distributed take-ordered).

    The limit is planned as a per-partition top-k followed by a merge of at
    most ``n`` rows per partition; only the ``n`` winners are then numbered.
    """
    winners = df.orderBy(*order_by).limit(n)
    return winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
