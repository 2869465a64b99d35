"""Quality rules for documents: too short, and too much repeated text.

Repetition is measured by rolling hashes of word n-grams of several lengths:
how many of a document's characters lie inside n-grams, or lines, that occur
more than once in it.  The measures follow the rules of the MassiveText corpus (Rae
et al., "Scaling Language Models", 2021).  The limits are wider, so that one
repeated line does not fail a short text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents, whole_text

MIN_WORDS = 50
#: Words of a document in repeated 3-word windows, in percent.
MAX_REPEATED_WORDS = 50
#: Length of an n-gram in words -> share of characters that may lie in repeated ones.
MAX_REPEATED_CHARS = {5: 0.45, 7: 0.40, 10: 0.35}
MAX_REPEATED_LINE_CHARS = 0.30
#: Symbols per word.
MAX_SYMBOLS = 0.10

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
    "dup_line_chars long, dup_ngram_chars double"
)


def _in_repeats(grams: np.ndarray, length: int) -> np.ndarray | None:
    """Which words lie in an n-gram that occurs more than once; None if there is none."""
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return None
    starts = np.isin(grams, again).astype(np.int64)
    edges = np.zeros(len(grams) + length, np.int64)
    edges[: len(grams)] += starts
    edges[length:] -= starts
    return np.cumsum(edges)[:-1] > 0


def measure(text: str) -> tuple:
    """The measures of one text in the order of ``SCHEMA``."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines, n_lines, line_chars, seen_chars = set(), 0, 0, 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            n_lines += 1
            line_chars += len(line)
            if line not in lines:
                lines.add(line)
                seen_chars += len(line)

    n_repeat_words, worst, too_repetitive = 0, 0.0, False
    hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    grams, sizes = hashes, None
    for length in range(2, min(n_words, max(MAX_REPEATED_CHARS)) + 1):
        grams = grams[:-1] * _FACTOR + hashes[length - 1 :]
        if length != 3 and length not in MAX_REPEATED_CHARS:
            continue
        repeated = _in_repeats(grams, length)
        if repeated is None:  # then no longer n-gram repeats either
            break
        if length == 3:
            n_repeat_words = int(repeated.sum())
            sizes = np.fromiter(map(len, words), np.int64, n_words)
        else:
            share = float(sizes[repeated].sum() / sizes.sum())
            worst = max(worst, share)
            too_repetitive |= share > MAX_REPEATED_CHARS[length]

    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_WORDS * n_words
    kept = not (
        base_failed
        or too_repetitive
        or line_chars - seen_chars > MAX_REPEATED_LINE_CHARS * line_chars
        or n_symbols > MAX_SYMBOLS * n_words
    )
    return n_words, word_chars, n_symbols, n_lines - len(lines), n_repeat_words, base_failed, kept, line_chars - seen_chars, worst


def quality(text: Column) -> Column:
    """A struct of a text's measures and the verdict ``kept``; an empty or NULL text fails."""

    @F.pandas_udf(SCHEMA)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(measure, texts), columns=[field.split()[0] for field in SCHEMA.split(", ")])

    return measures(text)


def drop_low_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, unchanged."""
    return docs.where(quality(whole_text(text_col)).getField("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = id_and_text(read_documents(spark, data_dir))
    return docs.select("doc_id", quality(F.col("text")).alias("measures")).select("doc_id", "measures.*")
