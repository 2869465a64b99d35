"""As-of join: for each row, the latest value that another table had for its key at that time.

A window over both tables would sort all rows of a key in one task, and a plain
range join would compare each row with the key's whole history.  Here the
history is cut into calendar months.  A month holds its own entries and the
last one before it, so a row meets all that it needs in its month: the join is
an ordinary one on key and month, in which a busy key is spread over the
months, and adaptive execution can split it further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: str) -> Column:
    return F.year(time) * 12 + F.month(time)


def as_of_join(rows: DataFrame, history: DataFrame, key: str, time: str, valid_from: str) -> DataFrame:
    """``rows`` with the other columns of the key's latest ``history`` row whose ``valid_from`` is at or before ``time``.

    Rows without such an entry stay, with NULLs.  ``history`` has one row per key
    and ``valid_from``, and no column of ``rows`` but the key.
    """
    names = [valid_from, *[c for c in history.columns if c not in (key, valid_from)]]
    months = history.groupBy(F.col(key).alias("_key"), _month(valid_from).alias("_from"))
    months = months.agg(F.collect_list(F.struct(*names)).alias("_own"))
    # The last month of the whole history also serves every later row.
    last = history.agg(F.max(_month(valid_from))).scalar()
    order = Window.partitionBy("_key").orderBy("_from")
    months = months.withColumns({"_before": F.array_max(F.lag("_own").over(order)), "_to": F.coalesce(F.lead("_from").over(order) - 1, last)})
    month = F.explode(F.sequence("_from", "_to")).alias("_month")
    months = months.select("_key", "_from", "_own", "_before", month)
    held = F.when(F.col("_month") == F.col("_from"), F.concat("_own", F.array_compact(F.array("_before")))).otherwise(F.array(F.array_max("_own")))
    months = months.select("_key", "_month", held.alias("_entries"))

    rows = rows.withColumn("_month", F.least(_month(time), last))
    joined = rows.join(months, (F.col(key) == F.col("_key")) & (rows["_month"] == months["_month"]), "left")
    entry = F.array_max(F.filter("_entries", lambda e: e[valid_from] <= F.col(time)))
    return joined.select(*[rows[c] for c in rows.columns if c != "_month"], entry.alias("_entry")).select(
        *[c for c in rows.columns if c != "_month"], *[F.col("_entry")[c].alias(c) for c in names]
    )
