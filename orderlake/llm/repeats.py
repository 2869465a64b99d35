"""Removing passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else.  The strings are judged as follows.

1. Every string has an anchor: of the shorter strings inside it, the leftmost
   with the smallest hash.  Equal strings have equal anchors in the same place,
   so only texts around anchors that occur twice can repeat.  Neighbouring
   strings share their anchor, and with it one stretch of text.
2. Stretches are counted by content.  Those that occur twice as a whole repeat
   throughout.  So copies need no further work, however many there are.
3. Different stretches around equal anchors meet in shards.  Each shard builds
   a suffix array of its stretches, and neighbours with a long enough common
   prefix give the repeated strings.  An anchor with very many stretches is
   spread over several shards, which are merged by searching each one's sorted
   strings for those of the others.
4. The repeated strings of a document are joined into spans and cut out.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents, stored, whole_text
from orderlake.llm.suffixes import common_prefixes, suffix_array

LENGTH = 400
#: Words of a passage that goes even if it has fewer bytes.
PASSAGE_WORDS = 51
#: Bytes of the hash that stands for a word when passages are compared.
WORD_BYTES = 5
#: Texts are searched for anchors in segments of so many starts.
SEGMENT = 1 << 18
#: Different stretches with one anchor that a shard takes.
MAX_STRETCHES = 8_000
#: Bytes of text in one suffix array.
SHARD_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15
_POSITION = np.uint64((1 << 20) - 1)
#: White space as Python's ``str.split`` has it: single bytes, and the longer characters in UTF-8.
_SPACES = np.array([chr(byte).isspace() and byte < 128 for byte in range(256)])
_WIDE_SPACE = re.compile("|".join(chr(c) for c in range(128, 0x3001) if chr(c).isspace()).encode())


@lru_cache(maxsize=2)
def _tables(length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of the factor and of its inverse."""
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(SEGMENT + 2 * max(length, LENGTH) + 64, f, np.uint64)]) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64))]
    return values, *powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches of a segment: first start, number of starts, anchor hash and hash of the whole stretch."""
    values, powers, inverse = _tables(length)
    n, inner = len(text), length * 5 // 16
    window = length - inner + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[text] * powers[:n], out=sums[1:])
    hashes = _mixed((sums[inner:] - sums[:-inner]) * inverse[: n - inner + 1])
    keys = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(keys) // window) * window, np.iinfo(np.uint64).max)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    anchor = np.minimum(behind[:starts], ahead[window - 1 :][:starts]) & _POSITION
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, starts])
    anchor = anchor[first].astype(np.int64)
    whole = (sums[first + count + length - 1] - sums[first]) * inverse[first]
    whole = _mixed(whole + (anchor - first).astype(np.uint64) * np.uint64(0xA24BAED4963EE407) + count.astype(np.uint64))
    return first, count, hashes[anchor], whole


def _all_stretches(docs: DataFrame, length: int, words: bool = False) -> DataFrame:
    def find(batches):
        import pyarrow as pa

        for batch in batches:
            found = []

            def table():
                columns = [np.concatenate(c) for c in zip(*found)]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["document", "first", "starts", "anchor", "stretch"])

            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer() or b""
                text = np.frombuffer(word_hashes(bytes(text)) if words else text, np.uint8)
                for at in range(0, len(text) - length + 1, SEGMENT):
                    first, count, anchor, whole = stretches(text[at : at + SEGMENT + length - 1], length)
                    found.append((np.full(len(first), document), first + at, count, anchor.view(np.int64), whole.view(np.int64)))
                if len(found) >= 2000:
                    yield table()
                    found.clear()
            if found:
                yield table()

    return docs.select("document", "bytes").mapInArrow(find, "document long, first long, starts long, anchor long, stretch long")


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which starts have their next ``length`` bytes at another start too."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(text, length)
    valid = (np.arange(len(text)) + length <= np.repeat(ends, sizes))[order]  # the others reach into the next text
    # Neighbours with a long common prefix form runs; a run with two valid starts repeats.
    run = np.cumsum(common_prefixes(text, order, length) < length)
    repeated = np.zeros(len(text), bool)
    repeated[order] = valid & (np.bincount(run, weights=valid)[run] >= 2)
    return np.split(repeated, ends[:-1])


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last-plus-one position of each run of true values."""
    return np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).reshape(-1, 2)


SHARD_SCHEMA = "anchor long, stretch long, low long, high long, shard long, mark long"


def _search_shards(length: int):
    """Search the stretches of each shard, which come in order of ``anchor`` and ``shard``.

    Gives ranges of repeated starts.  An anchor that has several shards also
    gives its other starts one by one, with the hash of their string as ``mark``.
    """

    def rows(waiting):
        out = []
        for (anchor, stretch, text, shard, shards), repeated in zip(waiting, repeated_starts([w[2] for w in waiting], length)):
            out += [(anchor, stretch, low, high, shard, None) for low, high in _runs(repeated).tolist()]
            if shards > 1:
                values, powers, inverse = _tables(length)
                sums = np.r_[np.uint64(0), np.cumsum(values[np.frombuffer(text, np.uint8)] * powers[: len(text)])]
                marks = _mixed((sums[length:] - sums[:-length]) * inverse[: len(text) - length + 1]).view(np.int64).tolist()
                out += [(anchor, stretch, at, at + 1, shard, mark) for at, mark in enumerate(marks)]
        return out

    def search(batches):
        import pyarrow as pa

        def table(waiting):
            columns = list(zip(*rows(waiting))) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "stretch", "low", "high", "shard", "mark"])

        waiting, size, group = [], 0, None
        for batch in batches:
            for anchor, shard, shards, stretch, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and (anchor, shard) != group:
                    yield table(waiting)
                    waiting, size = [], 0
                group = (anchor, shard)
                waiting.append((anchor, stretch, text, shard, shards))
                size += len(text)
        if waiting:
            yield table(waiting)

    return search


def _merge_shards(counts: pd.DataFrame) -> pd.DataFrame:
    """Of one anchor's marks, with their counts ``n`` in several shards, those that binary search finds more than once."""
    counts = counts.sort_values("mark")
    marks, before = counts["mark"].to_numpy(), np.r_[0, np.cumsum(counts["n"])]
    found = before[np.searchsorted(marks, marks, "right")] - before[np.searchsorted(marks, marks, "left")]
    return counts.loc[found > 1, ["anchor", "mark"]].drop_duplicates()


def shard_counts(strings: DataFrame) -> DataFrame:
    """How often each shard has a mark; a passage that many texts share is one row a shard, and combined before the shuffle."""
    return strings.groupBy("anchor", "shard", "mark").agg(F.count(F.lit(1)).alias("n"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, max_stretches: int = MAX_STRETCHES, words: bool = False) -> DataFrame:
    """``document`` and ``spans``, its sorted ranges of starts whose next ``length`` bytes occur at another start too.

    ``docs`` has ``document``, a key of its rows, and ``bytes``.  Documents without such a start are missing.
    With ``words``, the hashes of a text's words are searched in place of its
    bytes.  They are made where they are searched, so that no task needs two
    Python processes at once.
    """

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(word_hashes)

    every = stored(_all_stretches(docs, length, words), "stretches")
    kinds = every.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("document", "first", "starts")).alias("place"))
    kinds = stored(kinds, "stretches")
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")

    shards = F.ceil(F.col("different") / max_stretches)
    wanted = kinds.join(shared, "anchor").select("place.*", "anchor", "stretch", F.pmod("stretch", shards).alias("shard"), shards.alias("shards"))
    wanted = wanted.groupBy("document").agg(F.collect_list(F.struct("anchor", "shard", "shards", "stretch", "first", "starts")).alias("wanted"))
    texts = docs.join(wanted, "document").select((hashed("bytes") if words else F.col("bytes")).alias("bytes"), "wanted")
    texts = texts.select("bytes", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.shard", "w.shards", "w.stretch", F.substring("bytes", F.col("w.first").cast("int") + 1, (F.col("w.starts") + length - 1).cast("int")).alias("text")
    )
    texts = texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    found = stored(texts.mapInArrow(_search_shards(length), SHARD_SCHEMA), "stretches")
    strings = found.where("mark IS NOT NULL")
    repeated = shard_counts(strings).groupBy("anchor", F.shiftright("mark", 52)).applyInPandas(_merge_shards, "anchor long, mark long")
    merged = strings.join(repeated, ["anchor", "mark"]).select("anchor", "stretch", "low", "high")

    ranges = (
        kinds.where("n > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("low"), F.col("place.starts").alias("high"))
        .unionAll(found.where("mark IS NULL").drop("shard", "mark"))
        .unionAll(merged)
    )
    spans = every.join(ranges, ["anchor", "stretch"]).select("document", F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")).alias("span"))
    return spans.groupBy("document").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def _cut(text: bytes, ranges) -> tuple[bytes, int]:
    """``text`` without the given ranges, which are sorted, and the number of runs cut out."""
    parts, end, n = [], 0, 0
    for low, high in ranges:
        if low > end or not n:
            parts.append(text[end:low])
            n += 1
        end = max(end, high)
    return b"".join([*parts, text[end:]]), n


def _byte_ranges(spans, length: int) -> list[tuple[int, int]]:
    return [] if spans is None else [(span["low"], span["high"] + length - 1) for span in spans]


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end, in bytes; they are those of ``str.split``."""
    space = _SPACES[np.frombuffer(text, np.uint8)]
    if not text.isascii():
        for found in _WIDE_SPACE.finditer(text):
            space[found.start() : found.end()] = True
    return tuple(_runs(~space).T)


def word_hashes(text: bytes) -> bytes:
    """The text's words as hashes of ``WORD_BYTES`` bytes each."""
    from xxhash import xxh64_intdigest

    words = text.decode("utf-8", "replace").split()
    return np.fromiter(map(xxh64_intdigest, words), "<u8", len(words)).view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES].tobytes()


def _word_ranges(text: bytes, spans, words: int) -> list[tuple[int, int]]:
    """The bytes of the passages that start in ``spans``, ranges of starts in the text's word hashes."""
    if spans is None:
        return []
    first, end = word_places(text)
    # First and last start at a whole word.
    starts = ((-(-span["low"] // WORD_BYTES), (span["high"] - 1) // WORD_BYTES) for span in spans)
    return [(int(first[low]), int(end[high + words - 1])) for low, high in starts if low <= high]


def _rows(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Column]:
    """``docs`` as ``row``, with ``document``, a key of id and text; and the text's bytes."""
    text = whole_text(f"row.{text_col}").cast("binary")
    return docs.select(F.struct("*").alias("row")).withColumn("document", F.xxhash64(F.col("row").getField(id_col), text)), text


def cut_repeats(
    docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", max_stretches: int = MAX_STRETCHES, as_text: bool = False
) -> DataFrame:
    """Every row of ``docs`` as ``document`` (a struct of its columns) with ``kept``, the bytes that stay, and ``n_spans``, the runs cut out.

    An empty or NULL text stays empty.  A row that repeats another in id and
    text is a second place of all its strings.  With ``as_text``, ``kept`` is a
    string, without what is left of characters that a cut went through.
    """

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_spans long")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        cut = pd.DataFrame([_cut(text, _byte_ranges(one, length)) for text, one in zip(texts, spans)], columns=["kept", "n_spans"])
        return cut.assign(kept=[kept.decode("utf-8", "ignore") for kept in cut["kept"]]) if as_text else cut

    rows, text = _rows(docs, id_col, text_col)
    spans = repeated_spans(rows.select("document", text.alias("bytes")), length, max_stretches)
    cut = rows.join(spans, "document", "left").select("row", without(text, F.col("spans")).alias("cut"))
    return cut.select(F.col("row").alias("document"), "cut.kept", "cut.n_spans")


def cut_passages(docs: DataFrame, length: int = LENGTH, words: int = PASSAGE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts out strings of ``length`` bytes and passages of ``words`` words that occur elsewhere too, both judged on the whole input.

    Gives every row of ``docs`` as ``document``, with ``kept`` and ``n_spans`` as
    :func:`cut_repeats` does for the strings alone, and with ``text``, what
    stays once the passages are out as well; ``changed`` tells if anything is.
    Whole characters stay or go in ``text``.

    Words are compared by hashes of one length, so that passages of so many words
    are strings of one length, and the same search finds them.  The texts meet
    the results of both searches in one join.
    """

    @F.pandas_udf("kept binary, n_spans long, text string, changed boolean")
    def without(texts: pd.Series, spans: pd.Series, passages: pd.Series) -> pd.DataFrame:
        rows = []
        for text, strings, more in zip(texts, spans, passages):
            ranges = _byte_ranges(strings, length)
            every = sorted(ranges + _word_ranges(text, more, words)) if text else []
            kept, n = _cut(text, ranges) if ranges else (None, 0)
            rows.append((kept, n, _cut(text, every)[0].decode("utf-8", "ignore") if every else None, bool(every)))
        return pd.DataFrame(rows, columns=["kept", "n_spans", "text", "changed"])

    rows, text = _rows(docs, id_col, text_col)
    texts = rows.select("document", text.alias("bytes"))
    strings = repeated_spans(texts, length)
    passages = repeated_spans(texts, WORD_BYTES * words, words=True).withColumnRenamed("spans", "passages")
    found = rows.join(strings.join(passages, "document", "full"), "document", "left")
    # Only texts that lose something pass through Python.
    cut = found.select("row", without(F.when(F.col("spans").isNotNull() | F.col("passages").isNotNull(), text), F.col("spans"), F.col("passages")).alias("cut"))
    return cut.select(
        F.col("row").alias("document"),
        F.when(F.col("cut.n_spans") > 0, F.col("cut.kept")).otherwise(text).alias("kept"),
        "cut.n_spans",
        F.when(F.col("cut.changed"), F.col("cut.text")).otherwise(whole_text(f"row.{text_col}")).alias("text"),
        "cut.changed",
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats strings of 400 bytes, and a checksum of what is left.

    ``text`` is the document as training would use it: repeated passages of over
    50 words are out as well.
    """
    size = F.octet_length(whole_text("document.text")).cast("long")
    return cut_passages(read_documents(spark, data_dir)).select(
        "document.doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )
