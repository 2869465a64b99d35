"""SentencePiece BPE encoding and decoding with numpy, for many texts at once.

A text's space-separated parts are encoded apart, since no piece continues
across the start of a part.  The symbols of all new parts lie in one flat
array.  Every round finds the best-ranked adjacent pair of each part by a
segmented minimum, merges its occurrences from the left in all parts at once,
and compacts the array; parts without a mergeable pair leave it.  The rounds
give what merging one pair at a time gives: a pair's later occurrences wait if
an earlier one makes a pair that ranks as high or higher.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents
from orderlake.llm.word_cache import MAX_PARTS

#: A mergeable pair is kept as its rank, then in so many bits the piece that it makes; other pairs are NONE.
ID_BITS = 24
NONE = np.iinfo(np.int64).max

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceBpe:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback that keeps texts as they are."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        self.begin, self.end = library.bos_id(), library.eos_id()
        special = [library.is_control(i) or library.is_unknown(i) for i in range(self.size)]
        coded = [library.is_byte(i) for i in range(self.size)]
        pieces = [library.id_to_piece(i) for i in range(self.size)]
        known = {p: i for i, p in enumerate(pieces) if not special[i] and not coded[i]}
        scores = sorted({library.get_score(i) for i in known.values()}, reverse=True)
        ranks = {score: rank for rank, score in enumerate(scores)}
        self.byte_ids = np.array([i for i in range(self.size) if coded[i]])
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have a piece for every byte")

        self.characters = np.arange(self.size, self.size + 0x110000)  # characters without a piece get ids beyond the pieces'
        for p, i in known.items():
            if len(p) == 1:
                self.characters[ord(p)] = i
        self.characters[ord(" ")] = self.characters[ord("▁")]
        pairs = {known[p[:n]] * self.size + known[p[n:]]: i for p, i in known.items() for n in range(1, len(p)) if p[:n] in known and p[n:] in known}
        self.pairs = np.array(sorted(pairs))
        made = [pairs[k] for k in self.pairs.tolist()]
        self.results = np.array([ranks[library.get_score(i)] << ID_BITS | i for i in made])

        spelled = [b"" if s else bytes([int(p[3:5], 16)]) if c else p.replace("▁", " ").encode() for p, s, c in zip(pieces, special, coded)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.widths = np.array([len(s) for s in spelled])
        self.places = np.cumsum(self.widths) - self.widths
        self.spaced = np.array([p.startswith("▁") for p in pieces])
        self.parts: dict[str, bytes] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair and the piece that it makes, or NONE."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.results[at], NONE)

    def _pairs_at(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The pairs that start at the positions ``at``; NONE at the end of a part."""
        after = np.minimum(at + 1, len(symbol) - 1)
        return np.where((after > at) & (part[at] == part[after]), self._merged(symbol[at], symbol[after]), NONE)

    def _safe(self, symbol: np.ndarray, part: np.ndarray, at: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Which merges of several in a part can be made now: those up to the first that makes a pair to merge before the rest."""
        own, last = part[at], len(symbol) - 1
        rank, new = pair >> ID_BITS, pair & (1 << ID_BITS) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        follows = np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(follows, np.r_[new[:1], new[:-1]], symbol[before])
        better = (at > 0) & (part[before] == own) & (self._merged(left, new) >> ID_BITS <= rank)
        better |= (at + 2 <= last) & (part[after] == own) & (self._merged(new, symbol[after]) >> ID_BITS <= rank)
        earlier = np.cumsum(better) - better
        first = np.r_[True, own[1:] != own[:-1]]
        return earlier == earlier[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all parts, each with a space before it, and each symbol's part."""
        symbol = self.characters[np.frombuffer(" ".join(["", *parts]).encode("utf-32-le"), np.uint32)]
        part = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
        pair = self._pairs_at(symbol, part, np.arange(len(symbol)))
        finished = []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            rank = pair >> ID_BITS
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbol)]))
            going = best < NONE >> ID_BITS
            if not going.all():
                finished.append((symbol[~going], part[~going]))
                symbol, part, pair, rank, best = symbol[going], part[going], pair[going], rank[going], best[going]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            run = np.maximum.accumulate(np.where(np.r_[True, at[1:] != at[:-1] + 1], np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # overlapping pairs: every second one
            same = part[at[1:]] == part[at[:-1]]
            several = np.r_[False, same] | np.r_[same, False]
            if several.any():
                take = ~several
                take[several] = self._safe(symbol, part, at[several], pair[at[several]])
                at = at[take]
            symbol[at] = pair[at] & (1 << ID_BITS) - 1
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            symbol, part, pair = symbol[stay], part[stay], pair[stay]
            at -= np.arange(len(at))
            pair[at] = self._pairs_at(symbol, part, at)
            at = at[at > 0] - 1
            pair[at] = self._pairs_at(symbol, part, at)
        symbol, part = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(part, kind="stable")
        return symbol[order], part[order]

    def _learn(self, parts: list[str]) -> None:
        symbol, part = self._merge(parts)
        rare = symbol >= self.size  # characters without a piece: a piece for each of their bytes
        code = symbol[rare] - self.size
        width = np.ones(len(symbol), np.int64)
        width[rare] += (code >= 0x80).astype(int) + (code >= 0x800) + (code >= 0x10000)
        symbol, part = np.repeat(symbol, width), np.repeat(part, width)
        symbol[np.repeat(rare, width)] = self.byte_ids[np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        ids = symbol.astype("<u4").tobytes()
        ends = (4 * np.searchsorted(part, np.arange(len(parts)), "right")).tolist()
        self.parts.update(zip(parts, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids with begin and end ids, as packed little-endian unsigned 32-bit integers."""
        if len(self.parts) > MAX_PARTS:
            self.parts.clear()
        split = [_parts(text) for text in texts]
        new = sorted(set().union(*split).difference(self.parts), key=len)
        for at in range(0, len(new), 20_000):
            self._learn(new[at : at + 20_000])
        begin, end = (int(i).to_bytes(4, "little") for i in (self.begin, self.end))
        out = [b"".join([begin, *map(self.parts.__getitem__, parts), end]) for parts in split]
        while new and len(new[-1]) > 100:
            del self.parts[new.pop()]
        return out

    def decode(self, packed: list[bytes]) -> list[str]:
        """The texts of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        spelled = self.spelled[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.places[ids] - ends + widths, widths)].tobytes()
        texts, at, first = [], 0, 0
        ends = np.r_[0, ends]
        for one in packed:
            n = len(one) // 4
            start, stop = int(ends[at]), int(ends[at + n])
            first = at
            while first < at + n and not widths[first]:
                first += 1
            texts.append(spelled[start + (first < at + n and bool(self.spaced[ids[first]])) : stop].decode("utf-8", "each_byte"))
            at += n
        return texts


_CHUNKS = re.compile(" +[^ ]*|[^ ]+").findall


def _parts(text: str) -> list[str]:
    """The parts of a text, each without one space before it."""
    if text[:1] == " " or "  " in text or "▁" in text:
        return [chunk[1:] for chunk in _CHUNKS(" " + text.replace("▁", " "))]
    return text.split(" ") if text else []


@lru_cache(maxsize=2)
def _model(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def _small_batches(batches, rows: int = 500):
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: begin id, pieces, end id, as packed little-endian unsigned 32-bit integers.

    An empty or NULL text has the begin and end ids only.  Rows that repeat, and NULL ids, come back as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        import pyarrow as pa

        for batch in _small_batches(batches):
            ids = _model(shared.value).encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that each row's packed ``ids`` stand for; other columns are left out."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        import pyarrow as pa

        for batch in _small_batches(batches):
            texts = _model(shared.value).decode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).mapInArrow(decode, "doc_id long, ids binary, text string")


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded into pieces and decoded again, as counts and checksums."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decode_pieces(encode_pieces(read_documents(spark, data_dir), model), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
