"""CSV files that lose nothing.

Spark's CSV defaults are lossy for shop data: without ``multiLine`` a quoted
newline splits a record, without ``escape='"'`` doubled quotes are misread, the
writer trims spaces and cuts timestamps to milliseconds, and a supplied schema
binds by position.  These options keep text, NULLs, codes and times intact and
make a malformed record or a reordered header an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser hands back this marker for unquoted empty fields only.
    "nullValue": "\u0000",
    "emptyValue": "",
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV part files with a header, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, absent: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV files written by :func:`write_csv` (or any RFC 4180 export) under a declared schema.

    The header must name the schema's columns in the schema's order; a
    different order or a malformed record fails the read.  Quoted fields may
    span lines, so each file is parsed whole by one task: export many
    moderately sized files rather than one large one.  Columns named in
    ``absent`` are not in the files and come back as NULL.
    """
    present = StructType([field for field in schema.fields if field.name not in absent])
    rows = spark.read.schema(present).options(**READ_OPTIONS).csv(path)
    return rows.select([F.col(f.name) if f in present.fields else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
