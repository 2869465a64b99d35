"""From raw documents to packed training sequences, in five stages.

Low-quality documents go first, then all but one of equal texts, then all but
one of near copies, then passages that repeat across what is left; the rest is
packed.  Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents
from orderlake.llm.exact_dedup import drop_equal_texts
from orderlake.llm.packing import pack_sequences, read_definition
from orderlake.llm.quality import drop_low_quality
from orderlake.llm.repeats import cut_passages
from orderlake.llm.simhash import drop_near_copies
from orderlake.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_equal_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 400 bytes or of over 50 words that occur elsewhere too; those with nothing left go.

    A cut may fall inside a character; what is left of it goes as well.
    """
    cut = cut_passages(docs).where(~F.col("changed") | (F.length(F.trim("text")) > 0))
    cut = cut.withColumn("text", F.when(F.col("changed"), F.col("text")).otherwise(F.col("document.text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select([new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    return pack_sequences(docs, read_definition("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; every stage's result is kept in the shared folder."""
    docs = read_documents(spark, sf_dir)
    folder = new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
