"""Loading the raw tables into typed stored tables behind the shop schema's checks, and CSV export.

The load runs every check first; a single violation refuses the whole load
and the stored tables stay as they were.  Only the 32-row audit reaches the
driver, to decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.keys import orphans
from orderlake.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW, REQUIRED, TABLES, UNIQUE
from orderlake.sources.csv import read_csv, write_csv
from orderlake.sources.stored import rebuild_tables, to_stored
from orderlake.sources.tables import read_tables

AUDIT_SCHEMA = "check_name string, subject string, n bigint"


def _rows(check: str, subject: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(check).alias("check_name"), F.lit(subject).alias("subject"), "n")


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """All load checks as ``(check_name, subject, n)``: 32 rows, zeros included.

    Per table, the row count and the NULL counts come from one aggregation
    (one scan); key and unique checks are grouped counts with map-side partial
    aggregation; orphans are left anti joins on the key.
    """
    parts = []
    for t in TABLES:
        cols = REQUIRED[t]
        stats = tables[t].agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = stats.unpivot([], ["row_count", *cols], "column_name", "n")
        is_count = F.col("column_name") == "row_count"
        parts.append(
            long.select(
                F.when(is_count, F.lit("row_count")).otherwise(F.lit("null_required")).alias("check_name"),
                F.when(is_count, F.lit(t)).otherwise(F.concat(F.lit(f"{t}."), "column_name")).alias("subject"),
                F.col("n").cast("bigint").alias("n"),
            )
        )
    for t in TABLES:
        key = PRIMARY_KEYS[t]
        counts = tables[t].groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        bad = counts.where((F.col("c") > 1) | F.col(key).isNull()).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
        parts.append(bad.select(F.lit("duplicate_key").alias("check_name"), F.lit(t).alias("subject"), F.col("n").cast("bigint")))
    for t, c in UNIQUE:
        counts = tables[t].where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("c"))
        bad = counts.where(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
        parts.append(bad.select(F.lit("duplicate_unique").alias("check_name"), F.lit(f"{t}.{c}").alias("subject"), F.col("n").cast("bigint")))
    for rel, child, key, _cid, parent, pk in FOREIGN_KEYS:
        parts.append(_rows("orphan", rel, orphans(tables[child].select(key), key, tables[parent], pk)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_dataset(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> tuple[DataFrame, bool]:
    """Check the five tables and, only if every check passes, replace the stored tables at ``location``.

    Returns the audit and whether the load was accepted.
    """
    rows = load_audit(tables).collect()
    # Every column must also read and convert: hashing the converted rows makes Spark do so before anything is written.
    reduce(DataFrame.unionAll, [to_stored(tables[t], t).agg(F.max(F.xxhash64("*"))) for t in TABLES]).collect()
    accepted = all(r["n"] == 0 for r in rows if r["check_name"] != "row_count")
    if accepted:
        rebuild_tables(spark, tables, location)
    return spark.createDataFrame(rows, AUDIT_SCHEMA), accepted


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as a CSV folder with a header (replacing earlier output); count rows read back."""
    parts = []
    for t in TABLES:
        path = f"{folder.rstrip('/')}/{t}"
        write_csv(tables[t], path)
        parts.append(
            read_csv(spark, path, RAW[t]).agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(t).alias("table_name"), "rows_written")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_load_dataset(spark, data_dir):
    """Audit of a load of the landing tables into a fresh stored location."""
    from orderlake.session import new_work_dir

    audit, _accepted = load_dataset(spark, read_tables(spark, data_dir), f"{new_work_dir(spark, 'load_dataset')}/tables")
    return audit


def run_table_rebuild(spark, data_dir):
    """Rebuild the stored tables from the landing tables and count their rows."""
    from orderlake.session import new_work_dir

    location = f"{new_work_dir(spark, 'table_rebuild')}/tables"
    return rebuild_tables(spark, read_tables(spark, data_dir), location)


def run_export_tables_csv(spark, data_dir):
    """Export the landing tables as CSV and count the rows in the files."""
    from orderlake.session import new_work_dir

    folder = f"{new_work_dir(spark, 'export_tables_csv')}/csv"
    return export_tables_csv(spark, read_tables(spark, data_dir), folder)


def read_csv_tables(
    spark: SparkSession, csv_dir: str, folders: dict[str, str] | None = None, absent: dict[str, tuple[str, ...]] | None = None
) -> dict[str, DataFrame]:
    """The five tables from CSV folders below ``csv_dir`` under their declared raw schemas.

    ``folders`` maps a table name to its folder name when they differ (the
    generator names the order headers folder ``orders``).  ``absent`` names the
    columns that a table's files lack, such as ``recorded_at`` in a payments
    export; they are NULL.
    """
    folders = folders or {}
    return {t: read_csv(spark, f"{csv_dir.rstrip('/')}/{folders.get(t, t)}", RAW[t], (absent or {}).get(t, ())) for t in TABLES}


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue from CSV files under its declared typed schema (money as decimals)."""
    from orderlake.schemas import TYPED

    return read_csv(spark, path, TYPED["products"])


# Reference SQL (DuckDB) over the raw tables registered as views.
LOAD_DATASET_SQL = " UNION ALL ".join(
    [f"SELECT 'row_count' AS check_name, '{t}' AS subject, COUNT(*) AS n FROM {t}" for t in TABLES]
    + [
        f"SELECT 'duplicate_key', '{t}', COALESCE(SUM(c), 0) FROM (SELECT {k}, COUNT(*) AS c FROM {t} GROUP BY {k} "
        f"HAVING COUNT(*) > 1 OR {k} IS NULL)"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [f"SELECT 'null_required', '{t}.{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {t}" for t in TABLES for c in REQUIRED[t]]
    + [
        f"SELECT 'duplicate_unique', '{t}.{c}', COALESCE(SUM(n), 0) FROM (SELECT {c}, COUNT(*) AS n FROM {t} "
        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
        for t, c in UNIQUE
    ]
    + [
        f"SELECT 'orphan', '{rel}', COUNT(*) FROM {child} WHERE {key} IS NOT NULL AND {key} NOT IN "
        f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
        for rel, child, key, _cid, parent, pk in FOREIGN_KEYS
    ]
)

TABLE_REBUILD_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS stored_rows FROM {t}" for t in TABLES)

EXPORT_TABLES_CSV_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS rows_written FROM {t}" for t in TABLES)
