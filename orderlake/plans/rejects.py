"""Loading what is sound: faulty rows are set aside with a reason instead of stopping the load.

Tables load parents first, so a row that names a rejected parent is rejected
too.  Every table's sound rows are written first, to folders that no reader
sees yet; its children are checked against those.  Only when all tables and all
rejected rows are written do readers switch to them, all at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW, REQUIRED, STORED, TABLES, UNIQUE
from orderlake.session import new_work_dir
from orderlake.sources.stored import publish, read_catalogue, read_folders, read_stored, to_stored, write_folders
from orderlake.sources.tables import read_tables

#: Why a key was not loaded, in the order in which reasons are looked for.
REASONS = ("null_required", "orphan", "duplicate_unique")


def rejects_table(table: str) -> str:
    """The name of the stored table that keeps the rejected rows of ``table``."""
    return f"{table}_rejects"


def rejects_schema(table: str) -> StructType:
    return StructType([*RAW[table].fields, StructField("reason", StringType())])


def later_holders(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Keys whose non-NULL ``column`` a smaller key holds as well."""
    held = rows.where(F.col(column).isNotNull()).select(key, column)
    shared = held.groupBy(column).agg(F.min(key).alias("_first"), F.max(key).alias("_last")).where("_first < _last")
    return held.join(shared, column).where(F.col(key) > F.col("_first")).select(key)


def load_with_rejects(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Replace the stored tables at ``location`` by the sound rows of ``tables``; return the keys that were not loaded.

    A key is loaded as one row.  It is rejected as ``null_required`` if each of its
    rows lacks a required value (a NULL key counts as one), as ``orphan`` if it
    names a row that was not loaded, and as ``duplicate_unique`` if a smaller
    sound key holds the same unique value.  Its rows are kept with the reason in
    a table of their own, see :func:`rejects_table`.  If anything fails, all
    stored tables stay as they were.
    """
    seen, changes, loaded = read_catalogue(spark, location), {}, {}
    work = new_work_dir(spark, "load_with_rejects")

    def noted(rows: DataFrame, name: str) -> DataFrame:
        """Rows written once; Spark then knows their size, and sends few of them to the tables instead of shuffling those."""
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    for table in TABLES:
        key, rows = PRIMARY_KEYS[table], tables[table]
        parents = [(column, loaded[parent].select(F.col(pk).alias(column))) for _, child, column, _, parent, pk in FOREIGN_KEYS if child == table]
        lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (key, *REQUIRED[table])])

        # One row of each key: only keys that come again are compared as whole rows.
        again = noted(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), f"{table}_again")
        complete = rows.where(~lacking)
        chosen = noted(complete.join(again, key, "left_semi").dropDuplicates([key]), f"{table}_chosen")
        sound = complete.join(again, key, "left_anti").unionByName(chosen)

        # Keys that aren't loaded are found from the columns that decide it.
        placed, marked, faulty = sound, sound, []
        marks = [f"_missing{number}" for number in range(len(parents))]
        for mark, (column, keys) in zip(marks, parents):
            missing = noted(sound.select(column).distinct().join(keys, column, "left_anti"), f"{table}{mark}")
            marked = marked.join(missing.withColumn(mark, F.lit(True)), column, "left")
            placed = placed.join(missing, column, "left_anti")
        if parents:  # one pass finds the orphans of all parents
            faulty.append(marked.where(F.coalesce(*marks)).select(key, F.lit(REASONS[1]).alias("reason")))
        for column in [c for t, c in UNIQUE if t == table]:
            faulty.append(later_holders(placed, key, column).select(key, F.lit(REASONS[2]).alias("reason")))
        kept, left = sound, rows.withColumn("reason", F.lit(None).cast("string"))
        if faulty:
            found = noted(reduce(DataFrame.unionByName, faulty).distinct(), f"{table}_faulty")
            kept = sound.join(found, key, "left_anti")
            left = rows.join(found, key, "left")
        # A row that lacks a value is no reject of its own if another row of its key is complete.
        left = left.where(F.col("reason").isNotNull() | lacking).join(chosen.select(key, F.lit(True).alias("_chosen")), key, "left")
        left = left.where(F.col("reason").isNotNull() | F.col("_chosen").isNull())
        left = left.select(*rows.columns, F.coalesce("reason", F.lit(REASONS[0])).alias("reason"))
        changes[table] = write_folders(spark, location, table, to_stored(kept, table))
        loaded[table] = read_folders(spark, location, STORED[table], changes[table])
        changes[rejects_table(table)] = write_folders(spark, location, rejects_table(table), left.distinct())
    publish(spark, location, seen, changes, whole=True)
    return rejected_keys(spark, location)


def rejected_keys(spark: SparkSession, location: str) -> DataFrame:
    """``table_name``, ``key_value`` and ``reason`` of every key that the last load at ``location`` rejected."""
    parts = []
    for table in TABLES:
        rows = read_stored(spark, location, rejects_table(table), rejects_schema(table))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("key_value"), "reason").distinct())
    return reduce(DataFrame.unionByName, parts)


def run_load_with_rejects(spark, data_dir):
    """Load the landing tables into a fresh location, setting faulty rows aside."""
    return load_with_rejects(spark, read_tables(spark, data_dir), f"{new_work_dir(spark, 'load_with_rejects')}/tables")


def _verdicts(table: str) -> str:
    """Reference SQL for one table: its keys with their first reason, and those that are loaded."""
    key = PRIMARY_KEYS[table]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED[table])
    orphan = " OR ".join(
        f"{column} NOT IN (SELECT {pk} FROM {parent}_loaded)" for _, child, column, _, parent, pk in FOREIGN_KEYS if child == table
    )
    unique = next((c for t, c in UNIQUE if t == table), None)
    first = f"QUALIFY {unique} IS NULL OR {key} = MIN({key}) OVER (PARTITION BY {unique})" if unique else ""
    return f"""
{table}_sound AS (SELECT * FROM {table} WHERE {complete} QUALIFY ROW_NUMBER() OVER (PARTITION BY {key}) = 1),
{table}_placed AS (SELECT * FROM {table}_sound WHERE NOT ({orphan or 'FALSE'})),
{table}_loaded AS (SELECT * FROM {table}_placed {first}),
{table}_out AS (
    SELECT DISTINCT '{table}' AS table_name, {key} AS key_value,
           CASE WHEN {key} NOT IN (SELECT {key} FROM {table}_sound) THEN 'null_required'
                WHEN {key} NOT IN (SELECT {key} FROM {table}_placed) THEN 'orphan' ELSE 'duplicate_unique' END AS reason
    FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {table}_loaded))"""


# Reference SQL (DuckDB) over the raw tables registered as views.
LOAD_WITH_REJECTS_SQL = f"WITH {','.join(map(_verdicts, TABLES))}\n" + " UNION ALL ".join(f"SELECT * FROM {t}_out" for t in TABLES)
