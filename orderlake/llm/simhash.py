"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits, transitively.

Fingerprints are cut into blocks, two more than the allowed distance.  By the
pigeonhole principle a close pair agrees on at least two blocks, so fingerprints
meet in a bucket for every pair of blocks.  Only distinct fingerprints take
part, so copies cost nothing.  Within a bucket a breadth-first search over the
Hamming distance links each fingerprint to the one that found it: the links
hold the bucket together without listing all of its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents, stored, whole_text
from orderlake.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is 1 if it is set in more than half of the shingles' XXH64 hashes."""
    import xxhash

    words = text.encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.r_[0, ends][: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def bucket_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two of the distinct ``prints`` which small steps within the bucket join."""
    found, finder, waiting = [], [], prints
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            one = queue.pop()
            close = np.bitwise_count(waiting ^ one) <= max_distance
            if close.any():
                new = waiting[close]
                found.append(new)
                finder.append(np.full(len(new), one))
                queue.extend(new)
                waiting = waiting[~close]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *found]), np.concatenate([none, *finder])


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``u``, ``v`` between distinct values of ``fingerprint`` that connect all close ones."""
    blocks = max_distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) | ((1 << edges[j + 1]) - (1 << edges[j])) for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    mask = F.explode(F.array([F.struct(F.lit(n).alias("n"), F.lit(m).cast("long").alias("bits")) for n, m in enumerate(signed)]))
    keyed = prints.select("fingerprint").distinct().select("fingerprint", mask.alias("mask"))
    keyed = keyed.select("fingerprint", F.col("mask.n").alias("n"), F.col("fingerprint").bitwiseAND(F.col("mask.bits")).alias("bits"))
    buckets = keyed.groupBy("n", "bits").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def link(batches):
        import pyarrow as pa

        for batch in batches:
            pairs = [bucket_links(one.values.to_numpy().view(np.uint64), max_distance) for one in batch.column(0)]
            u, v = (np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in (list(zip(*pairs)) or [(), ()]))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return buckets.select("prints").mapInArrow(link, "u long, v long").distinct()


def fingerprint_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For every value of ``fingerprint``: its ``near_group`` and the group's smallest ``id`` as ``component_id``.

    ``prints`` has columns ``id`` and ``fingerprint``.
    """
    own = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    linked = connected_components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    own = own.join(linked, "fingerprint", "left").withColumn("near_group", F.coalesce("component", "fingerprint"))
    groups = own.groupBy("near_group").agg(F.min("smallest").alias("component_id"))
    return own.select("fingerprint", "near_group").join(groups, "near_group")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of every group of near copies: the one with the smallest id.

    Texts without words are near copies of each other.  A NULL text has no
    words.  A NULL id is passed over if the group has another.  If several rows
    of a group share the smallest id, one of them stays.

    Only ids, fingerprints and row keys are stored between the steps; the
    documents are read again at the end.
    """
    own, text = F.col(id_col), whole_text(text_col)
    # Two hashes of id and text, so that even billions of rows do not share a key by chance.
    key = [F.xxhash64(own, text).alias("row"), F.xxhash64(F.lit(1), own, text).alias("check")]
    prints = docs.select(F.struct(own.isNull().alias("missing"), own.alias("own"), *key).alias("id"), fingerprint(text, shingle_words).alias("fingerprint"))
    groups = fingerprint_groups(stored(prints, "near_copies"), max_distance)
    kept = groups.select("component_id.row", "component_id.check").distinct()
    rows = docs.select(F.struct("*").alias("document"), *key).dropDuplicates(["row", "check"])
    return rows.join(kept, ["row", "check"], "left_semi").select("document.*")


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document; a group goes by its smallest document id."""
    docs = id_and_text(read_documents(spark, data_dir))
    prints = stored(docs.select(F.col("doc_id").alias("id"), fingerprint(F.col("text")).alias("fingerprint")), "near_copies")
    groups = fingerprint_groups(prints)
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
