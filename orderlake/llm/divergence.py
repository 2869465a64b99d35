"""How far the sources of a language differ in the terms they use, and by which terms.

A term is a run of letters.  A language keeps the terms of at least ten of its
documents.  Every source gives each kept term a smoothed share of its text, in
billionths, and two shares ``p`` and ``q`` differ by ``(p - q)² / (p + q)``.
All of it is integer arithmetic, so results don't depend on the order of sums.

For pairs of sources, the kept terms are numbered and cut into blocks.  A
source's counts in a block are one sorted array of (term number, count).  Two
sources' arrays are merged by searching the shorter one's terms in the longer
one: that prices the terms of both, of either one, and, all at once, those
that neither has.  Sources are dealt into small tiles, and one task merges the
pairs of two tiles within a block, so that an array is sent once per tile
instead of once per source.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents, stored
from orderlake.operators.topk import top_n_per_group

MIN_DOCS = 10
TOP_TERMS = 10
#: Kept terms in a block, on average.
BLOCK_TERMS = 16_384
#: Sources in a tile, on average.
TILE_SOURCES = 8
#: Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 500_000

#: Byte -> itself if it is a small letter or not ASCII, capital letters made small, else a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``in_docs`` documents of every ``term``, per ``lang`` and ``source``; in partial sums."""

    def count(batches):
        import pyarrow as pa

        groups = defaultdict(lambda: (Counter(), Counter()))

        def taken():
            for (lang, source), (n, in_docs) in groups.items():
                terms = pa.array(list(n), pa.binary())
                numbers = [pa.array(x, pa.int64()) for x in (list(n.values()), [in_docs[term] for term in n])]
                columns = [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), terms, *numbers]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "in_docs"])
            groups.clear()

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                for lang, source, text in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns)):
                    n, in_docs = groups[lang, source]
                    terms = text.translate(LETTERS).split()
                    n.update(terms)
                    in_docs.update(set(terms))
                if sum(len(n) for n, _ in groups.values()) > HELD_TERMS:
                    yield from taken()
        yield from taken()

    columns = [F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")]
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    counts = docs.select(*columns, text).mapInArrow(count, "lang string, source string, term binary, n long, in_docs long")
    return counts.withColumn("term", F.col("term").cast("string"))


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``n`` of every kept term per ``lang`` and ``source`` that has it, with ``lang_n``, its occurrences in the language."""
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("in_docs").over(term).alias("in_docs"))
    return counts.where(F.col("in_docs") >= min_docs).drop("in_docs")


def source_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """For every occurring ``lang`` and ``source``: ``total`` and ``lang_total``, their kept terms' occurrences, and ``n_terms``, the language's kept terms."""
    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang")
    langs = langs.agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    return groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * n_terms)")


def marked_terms(kept: DataFrame, sizes: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms of every source that it uses more than its language does, by the difference ``value``."""
    shares = kept.join(sizes, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    more = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return top_n_per_group(more, ["lang", "source"], [F.desc("value"), F.asc("item")], top, "item")


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """``1 + floor(10⁹ (count + 2) / (total + 2 n_terms))`` by long division, three digits at a time, within 64 bits."""
    size = total + 2 * n_terms
    value, rest = np.divmod(counts + 2, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        value = value * 1000 + digits
    return value + 1


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def merged(one: tuple, other: tuple, n_terms: int) -> int:
    """The summed difference of two sources over a block of ``n_terms`` terms.

    A source is its sorted term numbers, their shares, and the share of a term it lacks.
    """
    (terms, p, p_absent), (more_terms, q, q_absent) = sorted((one, other), key=lambda side: len(side[0]))
    at = np.searchsorted(more_terms, terms)
    both = np.zeros(len(terms), bool)
    inside = at < len(more_terms)
    both[inside] = more_terms[at[inside]] == terms[inside]
    alone = np.ones(len(more_terms), bool)
    alone[at[both]] = False
    absent = n_terms - len(more_terms) - int((~both).sum())
    total = difference(p[both], q[at[both]]).sum() + difference(p[~both], q_absent).sum() + difference(p_absent, q[alone]).sum()
    return int(total) + absent * int(difference(p_absent, q_absent))


def source_pairs(kept: DataFrame, sizes: DataFrame, block_terms: int = BLOCK_TERMS, tile_sources: int = TILE_SOURCES) -> DataFrame:
    """The summed difference ``value`` of every two sources of a language, both ways round, as ``source`` and ``item``."""
    blocks = F.greatest(F.ceil(F.col("n_terms") / block_terms), F.lit(1))
    langs = sizes.groupBy("lang").agg(F.first("n_terms").alias("n_terms"), F.ceil(F.count(F.lit(1)) / tile_sources).alias("tiles"))
    langs = langs.select("lang", "tiles", blocks.alias("blocks"))

    terms = kept.select("lang", "term").distinct().join(langs, "lang")
    terms = terms.select("lang", "term", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
    block = Window.partitionBy("lang", "block")
    terms = terms.select("lang", "term", "block", F.row_number().over(block.orderBy("term")).alias("number"))
    block_sizes = terms.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("in_block"))
    arrays = kept.join(terms, ["lang", "term"]).groupBy("lang", "source", "block")
    arrays = arrays.agg(F.array_sort(F.collect_list(F.struct("number", "n"))).alias("counts"))

    sides = sizes.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = sides.join(arrays, ["lang", "source", "block"], "left").join(block_sizes, ["lang", "block"], "left")
    sides = sides.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles")).select(
        "lang", "block", "tile", "tiles", "source", "total", "n_terms", F.coalesce("in_block", F.lit(0)).alias("in_block"), "counts"
    )
    sides = stored(sides, "source_pairs")
    first = sides.withColumn("other", F.explode(F.sequence("tile", F.col("tiles") - 1))).withColumnsRenamed({"tile": "a", "other": "b"})
    second = sides.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tile")))).withColumnsRenamed({"other": "a", "tile": "b"})

    def sources(table):
        for row in range(table.num_rows):
            name, total, n_terms, counts = (table[c][row] for c in ("source", "total", "n_terms", "counts"))
            numbers, n = (x.to_numpy() for x in counts.values.flatten()) if counts.is_valid else (np.zeros(0, np.int32), np.zeros(0, np.int64))
            size = total.as_py(), n_terms.as_py()
            yield name.as_py(), (numbers, shares(n, *size), int(shares(np.zeros(1, np.int64), *size)[0]) if size[1] else 1)

    def merge(first, second):
        import pyarrow as pa

        in_block, same = first["in_block"][0].as_py() if first.num_rows else 0, first.num_rows and first["a"][0] == first["b"][0]
        others = list(sources(second))
        found = [(one, other, merged(x, y, in_block)) for one, x in sources(first) for other, y in others if not same or one < other]
        one, other, value = zip(*found) if found else ((), (), ())
        lang = [first["lang"][0].as_py()] * len(found) if found else []
        return pa.table({"lang": pa.array(lang, pa.string()), "one": pa.array(one, pa.string()), "other": pa.array(other, pa.string()), "value": pa.array(value, pa.int64())})

    key = ["lang", "block", "a", "b"]
    parts = first.groupBy(*key).cogroup(second.groupBy(*key)).applyInArrow(merge, "lang string, one string, other string, value long")
    sums = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    return sums.select("lang", ways.alias("way"), "value").select("lang", "way.*", "value")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Every source of ``docs`` beside the other sources of its language, and its most telling terms.

    ``docs`` has ``lang``, ``source`` and ``text``; NULL counts as the empty
    string in all three.  Part ``pair`` ranks all other sources of the language
    by how much they differ, part ``term`` up to ``top`` terms that the source
    uses more than the language as a whole.  Ties go by the item's bytes.  A
    source without terms has its pairs, and without kept terms all pairs differ
    by 0.  Repeated rows count as often as they occur, a text of any length is
    counted whole, other columns are ignored, and no documents give no rows.
    """
    kept = stored(kept_terms(docs, min_docs), "kept_terms")
    sizes = stored(source_sizes(docs, kept), "source_sizes")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = source_pairs(kept, sizes).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(marked_terms(kept, sizes, top).withColumn("part", F.lit("term")).select(columns))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of all documents compared, language by language."""
    return source_divergence(read_documents(spark, data_dir))
