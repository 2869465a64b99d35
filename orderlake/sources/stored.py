"""Stored shop tables: typed Parquet tables below one location.

A catalogue file, ``_tables-<number>.json``, names the folders that make up each
table; readers follow the one with the highest number.  Every write puts its
rows into new folders and then publishes the next catalogue, so a write that
fails midway leaves the earlier tables as they were, and several tables switch
at once.  A writer whose table somebody else has changed meanwhile is refused
(:class:`ConcurrentWrite`) and can start again.  Earlier folders stay for
readers that still use them.

Writes cast every column to the stored schema by name, so a batch whose
columns arrive in another order is never bound by position.  The five tables
are written parents first (customers, products, orders, lines, payments).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import FLAG_COLUMNS, PRIMARY_KEYS, STORED, TABLES

#: The folders of every table, by the part of the table that they hold.
Catalogue = dict[str, dict[str, str]]


class RefusedBatch(ValueError):
    """A write that would break a key constraint; nothing was written."""


class ConcurrentWrite(RuntimeError):
    """Another writer has changed the table since this one read it; the table is as that writer left it."""


def _files(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as Hadoop takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _names(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """The names below ``path`` that match ``pattern`` as a whole; they come as one string, as a call for each would take long."""
    files, where = _files(spark, path)
    if not files.exists(where):
        return []
    found = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(where))
    return re.findall(rf"/({pattern})(?=,|}}$)", spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(found))


def _newest(spark: SparkSession, location: str) -> tuple[int, Catalogue]:
    """The newest catalogue and its number; 0 and no tables before the first write."""
    numbers = [int(re.sub(r"\D", "", name)) for name in _names(spark, location, r"_tables-\d+\.json")]
    if not numbers:
        return 0, {}
    files, newest = _files(spark, f"{location}/_tables-{max(numbers):08d}.json")
    stream = files.open(newest)
    try:
        return max(numbers), json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_catalogue(spark: SparkSession, location: str) -> Catalogue:
    """The folders of all tables at ``location`` now; what a writer reads before it starts."""
    return _newest(spark, location.rstrip("/"))[1]


def write_folders(spark: SparkSession, location: str, table: str, rows: DataFrame, part: Column | None = None) -> dict[str, str]:
    """Write rows into new folders that no reader sees yet: one, or one for each value of ``part``.

    Returns the folders by part, for :func:`publish`.
    """
    folder = f"{table}/{uuid.uuid4().hex}"
    path = f"{location.rstrip('/')}/{folder}"
    if part is None:
        rows.write.parquet(path)
        return {"": folder}
    rows.withColumn("_part", part_name(part)).write.partitionBy("_part").parquet(path)
    return {name.removeprefix("_part="): f"{folder}/{name}" for name in _names(spark, path, "_part=[0-9A-Za-z_-]+")}


def part_name(part: Column) -> Column:
    """``part`` as the name of a folder; values that differ only in other characters share one."""
    return F.coalesce(F.regexp_replace(part.cast("string"), "[^0-9A-Za-z-]", "_"), F.lit("none"))


def publish(spark: SparkSession, location: str, seen: Catalogue, changes: dict[str, dict[str, str | None]], whole: bool = False) -> Catalogue:
    """Switch readers to the changed folders of each table, all at once; a part whose folder is None goes.  Returns the new catalogue.

    ``seen`` is the catalogue that the changes are based on.  With ``whole``, the
    given folders replace all earlier ones of their tables.
    """
    location = location.rstrip("/")
    jvm, context = spark._jvm, spark._jvm.org.apache.hadoop.fs.FileContext
    while True:
        number, now = _newest(spark, location)
        if changed := [table for table in changes if now.get(table) != seen.get(table)]:
            raise ConcurrentWrite(f"{', '.join(changed)} at {location} changed during this write")
        tables = now | {t: {p: f for p, f in (({} if whole else now.get(t, {})) | new).items() if f} for t, new in changes.items()}
        # Readers see the file only once it is complete: it gets its name last, and only if no one else has taken it.
        files, draft = _files(spark, f"{location}/_draft-{uuid.uuid4().hex}.json")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(tables).encode()))
        stream.close()
        target = _files(spark, f"{location}/_tables-{number + 1:08d}.json")[1]
        keep = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration()).rename(files.makeQualified(draft), files.makeQualified(target), keep)
            return tables
        except Exception:
            files.delete(draft, False)
            if not files.exists(target):
                raise


def read_folders(spark: SparkSession, location: str, schema: StructType | str, folders: dict[str, str]) -> DataFrame:
    """The rows in the given folders of a table."""
    paths = [f"{location.rstrip('/')}/{folder}" for folder in folders.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def to_stored(df: DataFrame, table: str) -> DataFrame:
    """``df``'s columns, matched by name, cast to the stored types of ``table``.

    Money becomes ``decimal(18,2)`` rounded half-up, discounts ``decimal(5,2)``
    and activity flags 1/0.
    """
    cols = []
    for field in STORED[table].fields:
        c = F.col(field.name)
        if field.name in FLAG_COLUMNS.get(table, ()):
            c = c.cast("boolean")
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_stored(spark: SparkSession, location: str, table: str, schema: StructType | None = None) -> DataFrame:
    """The stored ``table`` under its declared schema, or another table under the given one."""
    folders = read_catalogue(spark, location).get(table)
    if folders is None:
        raise ValueError(f"no table {table} is stored at {location}")
    return read_folders(spark, location, schema or STORED[table], folders)


def rebuild_tables(spark: SparkSession, tables: dict[str, DataFrame], location: str) -> DataFrame:
    """Replace all five stored tables with the given tables; return ``(table_name, stored_rows)``.

    Earlier stored rows are dropped, so a repeated rebuild never duplicates
    rows; an empty given table yields an empty typed table.  If a write fails,
    all five tables stay as they were.
    """
    seen = read_catalogue(spark, location)
    publish(spark, location, seen, {t: write_folders(spark, location, t, to_stored(tables[t], t)) for t in TABLES}, whole=True)
    return stored_row_counts(spark, location)


def stored_row_counts(spark: SparkSession, location: str) -> DataFrame:
    from functools import reduce

    parts = [
        read_stored(spark, location, t).agg(F.count(F.lit(1)).alias("stored_rows")).select(F.lit(t).alias("table_name"), "stored_rows")
        for t in TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def append_batch(spark: SparkSession, batch: DataFrame, location: str, table: str) -> None:
    """Append ``batch`` to a stored table, refusing keys repeated in the batch or already stored.

    Both checks run before anything is written, so a refused batch leaves the
    table unchanged.  Only the key column is shuffled for the checks.
    """
    key = PRIMARY_KEYS[table]
    typed = to_stored(batch, table)
    repeated = typed.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).count()
    if repeated:
        raise RefusedBatch(f"batch for {table} repeats {key} values (or has NULL keys)")
    seen = read_catalogue(spark, location)
    stored = read_folders(spark, location, STORED[table], seen.get(table, {}))
    if typed.select(key).join(stored.select(key), key, "left_semi").limit(1).count():
        raise RefusedBatch(f"batch for {table} holds {key} values that are already stored")
    folder = write_folders(spark, location, table, typed)[""]
    publish(spark, location, seen, {table: {folder: folder}})


def merge_by_key(
    spark: SparkSession,
    batch: DataFrame,
    location: str,
    table: str,
    partition_by: Column | None = None,
    key_stays_in_partition: bool = False,
) -> None:
    """Upsert ``batch`` into a stored table: new keys are inserted, stored keys replaced.

    Copies of a key inside the batch are reduced to one first, so re-sent and
    re-run batches never add rows.

    The batch is computed once: it is written first, and the rest of the merge
    reads it back.

    Without ``partition_by`` the whole table is rewritten.  With it (for
    example the date of ``recorded_at``), every value has a folder of its own;
    a merge reads only the keys of the stored table to find the folders holding
    the batch's keys, and rewrites only those and the batch's own, so a daily
    batch costs about one day of data rather than the whole history.  With
    ``key_stays_in_partition`` (every version of a key has the same partition
    value, as when versions are identical copies) only the batch's own
    partitions are read and rewritten, and the stored keys need no scan.  A
    table that also has folders written without ``partition_by``, as by
    :func:`append_batch`, is rewritten whole, and is in parts from then on.
    """
    seen = read_catalogue(spark, location)
    _merge_written(spark, location, table, seen, _write_batch(spark, batch, location, table, partition_by), partition_by, key_stays_in_partition)


def merge_batches_by_key(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    location: str,
    table: str,
    partition_by: Column | None = None,
    key_stays_in_partition: bool = False,
    ahead: int = 8,
) -> None:
    """Upsert several batches one after another, each as :func:`merge_by_key` does.

    Readers see the table after every batch, in the given order.  Up to ``ahead``
    batches are written to their new folders at the same time, before their turn
    comes: a small batch alone would leave most of a cluster idle.  If another
    writer changes the table meanwhile, the batches merged so far stay, and the
    call can be repeated.
    """
    seen = read_catalogue(spark, location)
    with ThreadPoolExecutor(ahead) as pool:
        written = [pool.submit(_write_batch, spark, batch, location, table, partition_by) for batch in batches]
        try:
            for new in written:
                seen = _merge_written(spark, location, table, seen, new.result(), partition_by, key_stays_in_partition)
        finally:
            pool.shutdown(wait=False, cancel_futures=True)


def _write_batch(spark: SparkSession, batch: DataFrame, location: str, table: str, partition_by: Column | None) -> dict[str, str]:
    """One row of each of the batch's keys, in new folders."""
    return write_folders(spark, location, table, to_stored(batch, table).dropDuplicates([PRIMARY_KEYS[table]]), partition_by)


def _merge_written(
    spark: SparkSession, location: str, table: str, seen: Catalogue, new: dict[str, str], partition_by: Column | None, key_stays_in_partition: bool
) -> Catalogue:
    """Merge a batch that stands in the folders ``new`` into the table as ``seen``, and return the new catalogue."""
    key, schema = PRIMARY_KEYS[table], STORED[table]
    folders = seen.get(table, {})
    incoming = read_folders(spark, location, schema, new)
    in_parts = partition_by is not None and all("/_part=" in folder for folder in folders.values())
    touched = set(new) if in_parts else set(folders)
    if in_parts and folders and not key_stays_in_partition:
        part = F.regexp_extract("_metadata.file_path", "/_part=([^/]*)/", 1)  # one name per partition value, such as a day
        held = read_folders(spark, location, schema, folders).select(key, part.alias("_part")).join(incoming.select(key), key, "left_semi")
        touched |= {r[0] for r in held.select("_part").distinct().collect()}
    old = {part: folder for part, folder in folders.items() if part in touched}
    if old:  # the batch's rows in parts that are new to the table stay where they are
        shared = {part: folder for part, folder in new.items() if part in old or not in_parts}
        kept = read_folders(spark, location, schema, old).join(incoming.select(key), key, "left_anti")
        rows = kept.unionByName(read_folders(spark, location, schema, shared))
        new |= write_folders(spark, location, table, rows, partition_by)
    return publish(spark, location, seen, {table: dict.fromkeys(old) | new})


def read_merged(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A table written by :func:`merge_by_key`, under its stored schema."""
    return read_stored(spark, location, table)
