"""Reading the documents table and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a document; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column of the input can clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder that every executor can reach, and read back.

    Cuts the lineage: later steps reread the files instead of computing the
    rows again, also after executors are lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
