"""The order-line report kept as a stored table and brought up to date from changed rows.

Every folder of the stored report holds rows of one month of ``order_date``.
After a batch of changes, only the report rows that it can touch are computed
again: the changed lines, all lines of orders whose payments changed, and all
lines of changed products.  They get folders of their own.  Only the months
that held such rows before are written anew, in one pass that sets those rows aside.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.report import REPORT_COLUMNS, report_lines
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.stored import publish, read_catalogue, read_folders, write_folders

TABLE = "order_report"
#: A month with so many folders is written anew as one.
MAX_FOLDERS = 10
LINE_COLUMNS = ["item_id", "order_id", "product_id", "quantity", "unit_price"]
STORED_REPORT = (
    "item_id bigint, customer_name string, email string, order_id bigint, order_date timestamp_ntz, product_name string, "
    "quantity bigint, price decimal(18,2), total_amount_paid decimal(28,2), last_batch int"
)


def _write(spark: SparkSession, location: str, rows: DataFrame) -> dict[str, str]:
    """Write report rows into a new folder for each month; no shuffle, so every task adds a file to the months that it has."""
    folders = write_folders(spark, location, TABLE, rows, F.date_format("order_date", "yyyy-MM"))
    return {folder: folder for folder in folders.values()}


def _month(folder: str) -> str:
    return folder.partition("/_part=")[2]


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """The stored report, in no particular order; ``last_batch`` is the batch that last added or changed the row."""
    return read_folders(spark, location, STORED_REPORT, read_catalogue(spark, location).get(TABLE, {}))


def store_report(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> None:
    """Compute the whole report and store it, replacing an earlier one; ``last_batch`` is 0."""
    seen = read_catalogue(spark, location)
    publish(spark, location, seen, {TABLE: _write(spark, location, report_lines(tables).withColumn("last_batch", F.lit(0)))}, whole=True)


def _touched_lines(lines: DataFrame, changed: dict[str, DataFrame]) -> DataFrame:
    """The lines whose report rows may differ: one pass over the lines, whatever changed."""
    keys = {"order_items": "item_id", "payments": "order_id", "products": "product_id"}
    if unknown := changed.keys() - keys.keys():
        raise ValueError(f"the report isn't refreshed from changes of {', '.join(sorted(unknown))}")
    found = F.lit(False)
    for table, rows in changed.items():
        flag = f"_{table}"
        lines = lines.join(rows.select(keys[table]).distinct().withColumn(flag, F.lit(True)), keys[table], "left")
        found |= F.col(flag).isNotNull()
    return lines.where(found).drop(*[f"_{table}" for table in changed])


def refresh_report(spark: SparkSession, tables: dict[str, DataFrame], location: str, changed: dict[str, DataFrame], batch: int) -> None:
    """Bring the stored report up to date with ``tables``, in which the rows of ``changed`` are new, different or gone.

    ``changed`` holds rows by table name: of ``order_items`` with their
    ``item_id``, of ``payments`` with their ``order_id`` (if a payment has moved,
    both orders), of ``products`` with their ``product_id``.  A row whose values
    all stay as they were keeps its ``last_batch``.  A repeated refresh changes
    nothing more.
    """
    ensure_checkpoint_dir(spark)
    seen = read_catalogue(spark, location)
    folders = seen.get(TABLE, {})

    lines = _touched_lines(tables["order_items"].select(*LINE_COLUMNS), changed).checkpoint()
    touched = lines.select("item_id")
    if "order_items" in changed:  # deleted lines are in no table any more
        touched = touched.union(changed["order_items"].select("item_id"))
    touched = touched.distinct().checkpoint()

    month = F.regexp_extract("_metadata.file_path", "/_part=([^/]*)/", 1)
    held = read_folders(spark, location, STORED_REPORT, folders).select("item_id", month.alias("month")) if folders else None
    months = {r[0] for r in held.join(touched, "item_id", "left_semi").select("month").distinct().collect()} if folders else set()
    months |= {m for m, n in Counter(map(_month, folders)).items() if n >= MAX_FOLDERS}
    old = [folder for folder in folders if _month(folder) in months]
    kept = {}
    if old:
        rows = read_folders(spark, location, STORED_REPORT, {f: f for f in old}).join(touched.withColumn("_touched", F.lit(True)), "item_id", "left")
        part = F.when(F.col("_touched"), F.lit("touched")).otherwise(F.date_format("order_date", "yyyy-MM"))
        kept = write_folders(spark, location, TABLE, rows, part)
    aside = kept.pop("touched", None)
    before = read_folders(spark, location, STORED_REPORT, {"": aside} if aside else {})

    if lines.isEmpty():  # all touched rows are gone, and there is nothing to compute
        publish(spark, location, seen, {TABLE: dict.fromkeys(old) | {folder: folder for folder in kept.values()}})
        return

    # The other tables are cut down to what these lines need before anything is shuffled for the report's joins.
    orders = lines.select("order_id").distinct()
    headers = tables["order_headers"].select("order_id", "customer_id", "order_date").join(orders, "order_id", "left_semi").checkpoint()
    needed = tables | {
        "order_items": lines,
        "order_headers": headers,
        "payments": tables["payments"].join(orders, "order_id", "left_semi"),
        "customers": tables["customers"].join(headers.select("customer_id").distinct(), "customer_id", "left_semi"),
    }
    now = report_lines(needed).alias("now")
    # Equal rows of one line come from versions of its buyer, and always change together.
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in REPORT_COLUMNS]
    joined = now.join(before.distinct().alias("before"), [F.col("now.item_id") == F.col("before.item_id"), *same], "left")
    fresh = joined.select("now.*", F.coalesce("before.last_batch", F.lit(batch)).alias("last_batch"))
    new = _write(spark, location, fresh)
    publish(spark, location, seen, {TABLE: dict.fromkeys(old) | {folder: folder for folder in kept.values()} | new})
