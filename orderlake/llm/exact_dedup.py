"""Finding equal texts by radix partitioning, most significant bytes first.

All documents start in one group per text length.  Every level splits the
groups by more of the texts' leading bytes; a document leaves when it is alone
in its group or its text has ended, so equality is decided on the bytes
themselves and needs no digest.  Levels grow by a fixed factor, so their number
is the logarithm of the longest text's length.

Group sizes are aggregated before they are shuffled, and adaptive execution
splits the join partitions of large groups, so a text that makes up much of the
corpus does not gather in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents, stored, whole_text

FIRST_BYTES = 64
GROWTH = 32


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``document`` (a struct of its columns) with ``keep_id`` and ``group_size``.

    ``keep_id`` is the largest id among the rows whose text is the same, and
    ``group_size`` their number.  A NULL text equals an empty one.  A NULL id is
    smaller than any other, so ``keep_id`` is NULL only if the whole group's is.
    """
    text = whole_text(f"document.{text_col}").cast("binary")
    own = F.col("document").getField(id_col)
    level = docs.select(F.struct("*").alias("document"))
    width, settled = FIRST_BYTES, []
    while True:
        split = level.select("document", F.octet_length(text).alias("size"), F.substring(text, 1, width).alias("prefix"))
        groups = split.groupBy("size", "prefix").agg(F.count(F.lit(1)).alias("n"), F.max(own).alias("largest")).where("n > 1")
        split = stored(split.join(groups, ["size", "prefix"], "left").select("document", "size", "n", "largest"), "equal_texts")
        divisible = F.col("n").isNotNull() & (F.col("size") > width)
        settled.append(split.where(~divisible))
        level = split.where(divisible)
        if level.isEmpty():
            break
        width *= GROWTH
    every = reduce(DataFrame.unionAll, settled)
    return every.select(
        "document",
        F.when(F.col("n").isNull(), own).otherwise(F.col("largest")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
    )


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every text: the one with the largest id.

    If several rows of a text share that id, one of them stays.
    """
    marked = equal_texts(docs, id_col, text_col)
    own = F.col("document").getField(id_col)
    alone = marked.where("group_size = 1").select("document.*")
    kept = marked.where((F.col("group_size") > 1) & own.eqNullSafe(F.col("keep_id"))).select("document.*")
    text = "kept text"
    return alone.unionByName(kept.withColumn(text, whole_text(text_col)).dropDuplicates([text]).drop(text))


def run_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, how many there are, and the text's SHA-256."""
    own = F.col("document.doc_id")
    return equal_texts(read_documents(spark, data_dir)).select(
        own.alias("doc_id"),
        "keep_id",
        "group_size",
        own.eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2(whole_text("document.text").cast("binary"), 256).alias("text_sha256"),
    )
