"""Token ids kept in ORC files: compact, splittable by stripe, and searchable by document id.

ORC run-length encodes the integers.  Its row indexes and the Bloom filters on
``doc_id`` let a reader of a few documents skip whole stripes, and a full read
runs one task per group of stripes.  Files hold ascending ranges of document
ids, so the ids form one long sequence in which every document has a place.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents
from orderlake.llm.packing import read_definition
from orderlake.llm.word_cache import BYTE_CHARACTERS
from orderlake.session import new_work_dir

ORC_OPTIONS = {
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

FILE_SCHEMA = "part int, before long, doc_id long, n_tokens long, ids array<int>"


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoder(definition: str):
    """A function from text to ids, as the tokenizers library gives them for a byte-level BPE tokenizer's JSON definition.

    A faster encoder with the same vocabulary does the work.  The library itself
    takes over texts that are too much for it, such as a million spaces in a row.
    """
    import tiktoken

    content = json.loads(definition)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    byte = {chr(character): bytes([b]) for b, character in BYTE_CHARACTERS.items()}
    ranks = {b"".join(map(byte.__getitem__, token)): n for token, n in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    @lru_cache(maxsize=1)
    def library():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = 0) -> None:
    """Encode all documents and write their ids to ORC files in the new folder ``path``, by ascending id.

    ``definition`` is the tokenizer's JSON text.  Every document ends
    with ``end_id``, so an empty or NULL text has one id.  A NULL id comes
    first; rows that repeat an id stay, ordered by text.  ``before`` counts the
    ids of earlier documents in the same ``part``; the parts follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        encode = byte_encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = [np.append(encode(text), np.uint32(end_id)) for text in batch.column(1).to_pylist()]
                counts = np.array([len(x) for x in ids])
                ends = np.r_[0, np.cumsum(counts)]
                flat = pa.array(np.concatenate(ids).view(np.int32))
                columns = [np.full(len(ids), part, np.int32), before + ends[:-1], batch.column(0), counts, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["part", "before", "doc_id", "n_tokens", "ids"])

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from the files in ``path``.

    A filter on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    tokens = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per part, so the running total stays small however many documents there are.
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return tokens.join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with each document's ids replaced by their unsigned CRC-32, taken as little-endian 32-bit integers."""

    def checksums(batches):
        import pyarrow as pa

        for batch in batches:
            lists = batch.column(3)
            ids = memoryview(lists.values.to_numpy().astype("<i4").tobytes())
            ends = lists.offsets.to_pylist()
            sums = pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files and read back: every document's place, length and checksum."""
    path = new_work_dir(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), read_definition("byte_bpe_50k.json"), path)
    return with_checksums(read_token_files(spark, path))
