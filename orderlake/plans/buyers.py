"""How many different people bought in any period, from one small summary per day.

A day's summary is a sketch of its customer ids.  Sketches can be united, so the
buyers of a period need no order to be read again, and someone who buys on
several days counts once.  Up to 8,192 buyers the count is exact; beyond that
its standard error is 1.1%, whatever the length of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir
from orderlake.sources.stored import publish, read_catalogue, read_folders, write_folders
from orderlake.sources.tables import read_table, unique_rows

TABLE = "daily_buyers"
SUMMARY = "day date, orders bigint, buyers binary"

#: A sketch keeps at most 2 to this power hashes of 8 bytes.
SKETCH_BITS = 13

#: Days are united in blocks of 1, 2, 4, ... days, up to 2 to this power.
TOP_LEVEL = 9


def store_daily_buyers(spark: SparkSession, orders: DataFrame, location: str) -> None:
    """Summarise every day of ``orders`` and store it; the other days' summaries stay.

    The orders must be complete for each day that they hold.
    """
    rows = unique_rows(orders, "order_headers", ["order_id", "customer_id", "order_date"])
    days = rows.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    )
    seen = read_catalogue(spark, location)
    publish(spark, location, seen, {TABLE: write_folders(spark, location, TABLE, days, F.col("day"))})


def read_daily_buyers(spark: SparkSession, location: str) -> DataFrame:
    return read_folders(spark, location, SUMMARY, read_catalogue(spark, location).get(TABLE, {}))


def _blocks():
    """The fewest blocks that make up the days from ``first`` to ``last``: at most two of each size below the largest."""
    found = []
    for level in range(TOP_LEVEL + 1):
        start, end = F.ceil(F.col("first") / 2**level), F.floor((F.col("last") + 1) / 2**level)  # whole blocks, end excluded
        if level == TOP_LEVEL:
            inside = F.when(start < end, F.sequence(start, end - 1))
        else:  # all others are part of a larger block
            left = F.when((start < end) & (F.pmod(start, F.lit(2)) == 1), start)
            right = F.when((start < end) & (F.pmod(end, F.lit(2)) == 1), end - 1)
            inside = F.array_compact(F.array(left, right))
        inside = F.coalesce(inside, F.array().cast("array<bigint>"))
        found.append(F.transform(inside, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.concat(*found)


def buyers_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``period_start`` and ``period_end``, both included) with their orders and estimated different buyers.

    Each summary is united into one block of each size, and each period takes
    the few blocks that it consists of.  Equal periods give one row; one without orders has zeros.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level")
    days = summaries.select(level, F.unix_date("day").alias("day"), "orders", "buyers")
    block = F.floor(F.col("day") / F.pow(F.lit(2), F.col("level"))).alias("block")
    blocks = days.groupBy("level", block).agg(F.sum("orders").alias("orders"), F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))

    periods = periods.select("period_start", "period_end").distinct()
    wanted = periods.withColumns({"first": F.unix_date("period_start"), "last": F.unix_date("period_end")})
    wanted = wanted.select("period_start", "period_end", F.inline(_blocks()))
    found = wanted.join(blocks, ["level", "block"]).groupBy("period_start", "period_end")
    found = found.agg(F.sum("orders").alias("orders"), F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))
    return periods.join(found, ["period_start", "period_end"], "left").select(
        "period_start",
        "period_end",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.theta_sketch_estimate("buyers"), F.lit(0)).cast("bigint").alias("est_buyers"),
    )


def trailing_buyers(summaries: DataFrame, lengths: tuple[int, ...] = (1, 7, 30, 90, 365)) -> DataFrame:
    """Orders and buyers of the periods of each length that end on a day with orders."""
    days = F.explode(F.array(*map(F.lit, lengths))).alias("days")
    ends = summaries.select(F.col("day").alias("period_end"), days)
    periods = ends.select(F.date_sub("period_end", F.col("days") - 1).alias("period_start"), "period_end")
    found = buyers_in_periods(summaries, periods)
    return found.select("period_end", (F.date_diff("period_end", "period_start") + 1).alias("days"), "orders", "est_buyers")


def run_period_buyers(spark, data_dir):
    """Store the summaries of all days, then answer from them alone."""
    location = f"{new_work_dir(spark, 'period_buyers')}/tables"
    store_daily_buyers(spark, read_table(spark, data_dir, "order_headers"), location)
    return trailing_buyers(read_daily_buyers(spark, location))


# Reference SQL (DuckDB) with exact counts, which the estimates equal for up to 8,192 buyers.
PERIOD_BUYERS_SQL = """
WITH orders AS (SELECT DISTINCT order_id, customer_id, CAST(order_date AS DATE) AS day FROM order_headers),
     periods AS (SELECT DISTINCT day AS period_end, UNNEST([1, 7, 30, 90, 365]) AS days FROM orders)
SELECT period_end, days, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS est_buyers
FROM periods JOIN orders ON day > period_end - days AND day <= period_end
GROUP BY ALL
"""
