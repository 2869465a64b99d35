"""Reading the raw landing tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Reading always applies the declared schema, so a producer that changes
a column type fails loudly instead of silently re-typing the column downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import PRIMARY_KEYS, RAW, TABLES


#: A landing file is read however old it is; Spark's own default passes over those older than a week.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw landing table under its declared schema."""
    return spark.read.schema(RAW[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, tables=TABLES) -> dict[str, DataFrame]:
    """The named raw tables, keyed by table name."""
    return {t: read_table(spark, data_dir, t) for t in tables}


def unique_rows(df: DataFrame, table: str, columns: list[str] | tuple[str, ...] | None = None, by: str | None = None) -> DataFrame:
    """Rows of ``table`` with exact repeats reduced to one, projected on ``columns``.

    With ``by``, one of ``columns``, the rows are shuffled by it alone, so a join
    or aggregation on that column needs no shuffle of its own.  This suits a
    column whose values are spread evenly, such as ``order_id``.

    The order system re-sends whole rows: in ``order_headers``, ``order_items``
    and ``payments`` two rows with the same primary key are identical copies, so
    a distinct over the key plus the needed columns equals a distinct over full
    rows while hashing and shuffling only the projected columns.  ``products``
    has a unique key and no copies.  ``customers`` can carry several differing
    versions of one id, so there the distinct runs over full rows before the
    projection and every version is kept.
    """
    if table == "products":
        return df if columns is None else df.select(*columns)
    if table == "customers":
        out = df.distinct()
        return out if columns is None else out.select(*columns)
    if columns is None:
        return df.distinct()
    key = PRIMARY_KEYS[table]
    cols = list(columns) if key in columns else [key, *columns]
    out = df.select(*cols)
    out = (out.repartition(by) if by else out).distinct()
    return out if key in columns else out.select(*columns)


def stream_table(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of arriving files under its declared schema.

    A table kept as a folder of part files is streamed as it grows.  A table
    kept as a single file is streamed from its folder, filtered to that file
    name (a streaming source must be a folder).
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(RAW[table]).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile():
        return reader.option("pathGlobFilter", where.getName()).parquet(where.getParent().toString())
    return reader.parquet(path)


def register_views(tables: dict[str, DataFrame], prefix: str = "") -> None:
    """Register each table as a temporary view named ``prefix + table`` for Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"{prefix}{name}")


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str, prefix: str = "") -> DataFrame:
    """Run SQL text over the given tables, registered as views under their names."""
    register_views(tables, prefix)
    return spark.sql(sql)
