"""Packing tokenised documents into training sequences of fixed length, by minimum bin slack.

Documents longer than a window give whole windows first.  What remains of each
document waits in a pool.  For every window a subset-sum dynamic program over
the pool's lengths, kept as a bitset of reachable sums, finds the pieces whose
total comes closest to the capacity, and backtracking tells which they are.  If
the best total leaves slack, the next piece is cut to fill it.

Each Spark task packs its own documents, so nothing is shuffled and no task or
driver sees more than its part.  What is left at a task's end is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents
from orderlake.llm.word_cache import WordBpe

#: Pieces kept waiting between batches, so that later windows have a choice.
WAITING = 256

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: One piece: document number, first id, number of ids.
Piece = tuple[int, int, int]


def closest_fill(lengths: Iterable[int], capacity: int) -> list[int]:
    """Positions of the ``lengths`` whose sum is the largest that does not exceed ``capacity``.

    Bit ``s`` of a reachability set is 1 if some of the lengths seen so far add
    up to ``s``.  The search ends early once the capacity itself is reachable.
    """
    keep = (1 << capacity + 1) - 1
    reach, seen = [1], []
    for n in lengths:
        seen.append(n)
        reach.append((reach[-1] | reach[-1] << n) & keep)
        if reach[-1] >> capacity:
            break
    total, chosen = reach[-1].bit_length() - 1, []
    for i in range(len(reach) - 2, -1, -1):
        if not reach[i] >> total & 1:
            chosen.append(i)
            total -= seen[i]
    return chosen[::-1]


def fill_windows(pool: list[Piece], capacity: int, keep: int) -> Iterator[list[Piece]]:
    """Full windows of pieces taken from ``pool``, until ``keep`` pieces or less than a window remain in it."""
    total = sum(n for _, _, n in pool)
    while total >= capacity and len(pool) > keep:
        doc, start, n = pool.pop()
        if n >= capacity:
            window = [(doc, start, capacity)]
            if n > capacity:
                pool.append((doc, start + capacity, n - capacity))
        else:
            window = [(doc, start, n)]
            chosen = closest_fill((p[2] for p in reversed(pool)), capacity - n)
            at = len(pool) - 1
            window += [pool[at - i] for i in chosen]
            for i in chosen:
                del pool[at - i]
            slack = capacity - sum(p[2] for p in window)
            while slack:
                doc, start, n = pool.pop()
                window.append((doc, start, min(n, slack)))
                if n > slack:
                    pool.append((doc, start + slack, n - slack))
                slack -= min(n, slack)
        total -= capacity
        yield window


def powers_of_two(pool: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces of ``pool`` cut into sequences whose lengths are falling powers of two."""
    total = sum(n for _, _, n in pool)
    while total:
        size = 1 << total.bit_length() - 1
        yield from fill_windows(pool, size, 0) if total == size else [_cut(pool, size)]
        total -= size


def _cut(pool: list[Piece], size: int) -> list[Piece]:
    window = []
    while size:
        doc, start, n = pool.pop()
        window.append((doc, start, min(n, size)))
        if n > size:
            pool.append((doc, start + size, n - size))
        size -= min(n, size)
    return window


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordBpe:
    return WordBpe(definition)


def pack_sequences(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Every id of every document, placed in sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``; ``start``, the document's ids before it;
    ``length``; ``ids``, as packed little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id``; and ``offset``, its place in the sequence.
    ``definition`` is the tokenizer's JSON text.  A document's ids are its
    tokens and then ``end_id``, so an empty or NULL text has one id.  Rows that
    repeat an id are packed as separate documents; a NULL id stays NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        tokenizer = _tokenizer(shared.value)
        end = end_id.to_bytes(4, "little")
        texts: dict[int, tuple[int | None, bytes]] = {}
        pool: list[Piece] = []
        sequence, number = TaskContext.get().partitionId() << 40, 0

        def rows(windows):
            nonlocal sequence
            columns = [[] for _ in range(7)]
            for window in windows:
                offset = 0
                for doc, start, n in window:
                    doc_id, ids = texts[doc]
                    for column, value in zip(columns, (doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, sequence, offset)):
                        column.append(value)
                    offset += n
                sequence += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts[number] = (doc_id, tokenizer.encode(text) + end)
                    pool.append((number, 0, len(texts[number][1]) // 4))
                    number += 1
                pool.sort(key=lambda piece: piece[2])
                yield rows(fill_windows(pool, capacity, WAITING))
                texts = {doc: texts[doc] for doc, _, _ in pool}
        tokenizer.forget()  # the worker process goes on to other stages
        yield rows(fill_windows(pool, capacity, 0))
        yield rows(powers_of_two(pool))

    return id_and_text(docs).mapInArrow(pack, SCHEMA)


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 ids; a checksum stands for each piece's ids."""
    packed = pack_sequences(read_documents(spark, data_dir), read_definition("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
