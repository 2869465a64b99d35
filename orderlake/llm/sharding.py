"""Placing documents in shards through a lookup table that the shards fill in turn.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns claiming their next free slot until the
table is full (Eisenbud et al., "Maglev", NSDI 2016).  Shards get almost equal
numbers of slots, and adding or removing one moves few documents besides its
own.  A document's slot is the hash of its id, so placing it is one lookup in
the broadcast table, whose size is fixed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents, whole_text

#: A prime; at least a hundred slots for each shard keep the shards within a percent of each other.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that claimed it."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    slots = [int.from_bytes(d[:8], "big") % size for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 if size > 2 else 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            while table[slots[shard]] >= 0:
                slots[shard] = (slots[shard] + step) % size
            table[slots[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def slot_of(key: Column, text: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a document; without an id its text decides, so such documents spread too."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)), F.lit(size)).cast("int")


def place_in_shards(docs: DataFrame, shards: list[str], size: int = TABLE_SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``document`` (a struct of its columns) with its ``slot`` and ``shard``.

    Rows that repeat an id go to the same shard.
    """
    table = docs.sparkSession.createDataFrame([(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))], "slot int, shard string")
    placed = docs.select(F.struct("*").alias("document"), slot_of(F.col(id_col), whole_text(text_col), size).alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("document", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], **columns: str) -> None:
    """Write ``docs`` to the new folder ``path``, one sub-folder ``shard=<name>`` for each shard."""
    placed = place_in_shards(docs, shards, **columns)
    placed.hint("rebalance", "shard").select("document", "shard").write.partitionBy("shard").parquet(path)


def run_shard_placement(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Slot and shard of every document, with the size of its text for balance reports."""
    names = [f"shard-{n:05d}" for n in range(shards)]
    placed = place_in_shards(read_documents(spark, data_dir), names)
    return placed.select("document.doc_id", "slot", "shard", F.octet_length(whole_text("document.text")).alias("n_bytes"))
