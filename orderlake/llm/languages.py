"""Languages of words and documents, by a linear-chain conditional random field.

Every word of a text has a language, and neighbouring words tend to share it.
A word speaks for a language by its affixes, its inner n-grams and the
lexicons that hold it; learned transitions say how readily a text switches.
Forward-backward gives each word's probability of every language, given the
whole text, so the foreign words of code-switched text are labelled in
context.  A document's language is that of most of its words.

The model learns from a bounded sample of labelled documents.  Those are in
one language each, so training strings together pieces of several.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.documents import read_documents
from orderlake.operators.topk import top_n_per_group

#: Labelled documents that the model learns from, per language, and the pieces and words taken of each, from all over its text.
FITTED_DOCS = 400
PIECES = 24
PIECE_WORDS = 12
#: Most frequent words of a language that make up its lexicon.
LEXICON_WORDS = 2000
FEATURES = 1 << 16
NO_LANGUAGE = "und"
#: Probabilities that are computed at a time (words times languages), unless one text needs more.
HELD = 4_000_000
#: Words whose scores a worker keeps, times languages.
KNOWN = 4_000_000

find_words = re.compile(r"[^\W\d_]+").findall


def features(word: str, lexicons: dict[str, int]) -> list[int]:
    """Numbers of the word's features: prefixes, suffixes, inner n-grams, and the lexicons it is in."""
    edged = f"^{word}$"
    grams = {edged[:2], edged[:3], edged[:4], edged[-2:], edged[-3:], edged[-4:]}
    grams.update(word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1))
    grams.add(f"in {lexicons.get(word, 0)}")
    return [crc32(gram.encode()) % FEATURES for gram in grams]


def forward_backward(scores: np.ndarray, starts: np.ndarray, switch: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of each word's language, given its whole text.

    Texts are sorted by falling length and their words laid out by position:
    the first words of all texts, then all second words, and so on.  ``active``
    counts the texts that reach each position and ``scores`` has a row per word.
    Also returns the two messages that the probabilities are made of.
    """
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    ends = np.cumsum(active)
    ahead, back = np.empty_like(likely), np.ones_like(likely)
    at, before = 0, None
    for end, n in zip(ends.tolist(), active.tolist()):
        here = (starts if before is None else before[:n] @ switch) * likely[at:end]
        before = here / here.sum(axis=1, keepdims=True)
        ahead[at:end] = before
        at = end
    for step in range(len(active) - 1, 0, -1):
        n, at = active[step], ends[step - 1]
        here = (likely[at : at + n] * back[at : at + n]) @ switch.T
        first = at - active[step - 1]
        back[first : first + n] = here / here.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), ahead, likely * back


def laid_out(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts in a row: where ``forward_backward`` wants each word from, whose it is, and how many texts reach each position."""
    order = np.argsort(-lengths, kind="stable")
    text = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    take = np.lexsort((rank[text], position))
    return take, text[take], np.bincount(position)


@dataclass
class LanguageModel:
    """What was learned: languages, lexicons, feature weights, and the first word's and each next word's probabilities."""

    languages: list[str]
    lexicons: dict[str, int]
    weights: np.ndarray
    starts: np.ndarray
    switch: np.ndarray

    def __post_init__(self):
        self.numbers, self.known = {}, np.zeros((0, len(self.languages)), np.float32)

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of scores per word; those of words met before are kept."""
        if len(self.numbers) * len(self.languages) > KNOWN:
            self.__post_init__()
        numbers = self.numbers
        new = [word for word in dict.fromkeys(words) if word not in numbers]
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            lists = [features(word, self.lexicons) for word in part]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            flat = np.fromiter((f for one in lists for f in one), np.int64, int(sizes.sum()))
            self.known = np.concatenate([self.known, np.add.reduceat(self.weights[flat], np.cumsum(sizes) - sizes)])
            numbers.update(zip(part, range(len(numbers), len(numbers) + len(part))))
        return self.known[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]

    def of_words(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, a row per word with the probability of every language."""
        lengths = np.array([len(words) for words in texts])
        if not lengths.sum() or not self.languages:
            return [np.zeros((len(words), len(self.languages))) for words in texts]
        take, _, active = laid_out(lengths)
        scores = self.scores([word for words in texts for word in words])
        chances = np.empty(scores.shape)
        chances[take] = forward_backward(scores[take].astype(float), self.starts, self.switch, active)[0]
        return np.split(chances, np.cumsum(lengths)[:-1])


def train(pieces: list[tuple[str, list[str]]], steps: int = 250, texts: int = 256, length: int = 40, seed: int = 1) -> LanguageModel:
    """Fit a model to pieces of text, given as (language, words), by gradient steps on made-up code-switched texts.

    Each text strings together pieces of random languages, half of the time
    staying with the last one.
    """
    languages = sorted({language for language, words in pieces if words})
    counts = {language: Counter() for language in languages}
    of = {language: [] for language in languages}
    for language, words in pieces:
        if words:
            counts[language].update(words)
            of[language].append(words)
    lexicons = Counter()
    for bit, language in enumerate(languages):
        for word, _ in counts[language].most_common(LEXICON_WORDS):
            lexicons[word] |= 1 << bit
    many = len(languages)
    model = LanguageModel(languages, dict(lexicons), np.zeros((FEATURES, many), np.float32), np.full(many, 1 / max(many, 1)), np.zeros((many, many)))
    if many < 2:
        model.switch = np.ones((many, many))
        return model

    words = sorted(set().union(*counts.values()))
    number = {word: n for n, word in enumerate(words)}
    lists = [features(word, lexicons) for word in words]
    sizes = np.array([len(x) for x in lists])
    flat, first = np.concatenate(lists), np.cumsum(sizes) - sizes
    pools = [[np.array([number[w] for w in piece]) for piece in of[language]] for language in languages]
    random = np.random.default_rng(seed)
    transitions = np.zeros((many, many))
    squares, more_squares = np.full(FEATURES, 1e-3), np.full((many, many), 1e-3)
    active = np.full(length, texts)
    for _ in range(steps):
        chosen, labels = np.empty((texts, length), np.int64), np.empty((texts, length), np.int64)
        for text in range(texts):
            at, language = 0, random.integers(many)
            while at < length:
                piece = pools[language][random.integers(len(pools[language]))][: random.integers(1, PIECE_WORDS + 1)][: length - at]
                chosen[text, at : at + len(piece)], labels[text, at : at + len(piece)] = piece, language
                at += len(piece)
                language = language if random.random() < 0.5 else random.integers(many)
        chosen, labels = chosen.T.ravel(), labels.T.ravel()  # by position, as forward_backward has it
        present, inverse = np.unique(chosen, return_inverse=True)
        own = np.repeat(np.arange(len(present)), sizes[present])
        used = flat[np.arange(len(own)) - np.repeat(np.cumsum(sizes[present]) - sizes[present], sizes[present]) + np.repeat(first[present], sizes[present])]
        scores = np.add.reduceat(model.weights[used], np.r_[0, np.cumsum(sizes[present])[:-1]])[inverse].astype(float)
        model.switch = np.exp(transitions - transitions.max(axis=1, keepdims=True))
        model.switch /= model.switch.sum(axis=1, keepdims=True)
        chances, ahead, behind = forward_backward(scores, model.starts, model.switch, active)

        error = np.eye(many)[labels] - chances
        per_word = np.array([np.bincount(inverse, error[:, l], len(present)) for l in range(many)]).T / texts
        slope = np.array([np.bincount(used, per_word[own, l], FEATURES) for l in range(many)]).T
        squares += (slope**2).sum(axis=1)
        model.weights += (0.5 * slope / np.sqrt(squares)[:, None]).astype(np.float32)

        pairs = ahead[:-texts, :, None] * model.switch * behind[texts:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        seen = np.bincount(labels[:-texts] * many + labels[texts:], minlength=many * many).reshape(many, many)
        slope = (seen - expected) / texts
        more_squares += slope**2
        transitions += 0.5 * slope / np.sqrt(more_squares)
    return model


def pieces_of(text: str) -> list[str]:
    """Up to ``PIECES`` pieces of ``PIECE_WORDS`` words each, evenly spread over the whole text, as strings."""
    words = find_words(text.lower())
    starts = sorted({int(x) for x in np.linspace(0, max(0, len(words) - PIECE_WORDS), PIECES)})
    return [" ".join(words[at : at + PIECE_WORDS]) for at in starts] if words else []


def fit_languages(docs: DataFrame, fitted_docs: int = FITTED_DOCS) -> LanguageModel:
    """Learn the languages of ``docs``, which has ``text`` and ``lang``.

    Takes ``fitted_docs`` different texts of each language, chosen by a hash of
    the text; rows with a NULL in either column are left out.
    """

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series) -> pd.Series:
        return texts.map(pieces_of)

    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = top_n_per_group(docs.select("lang", "hash").distinct(), ["lang"], [F.asc("hash")], fitted_docs, "hash")
    sample = docs.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    rows = sample.orderBy("lang", "hash").select("lang", pieces("text").alias("pieces")).collect()
    return train([(row.lang, piece.split(" ")) for row in rows for piece in row.pieces])


def _has_letter(words: list[str]) -> bool:
    return any(c.isalpha() for word in words for c in word)


def _taken(model: LanguageModel, texts):
    """The words of every text and their probabilities, several texts at a time."""
    held, size = [], 0
    for text in texts:
        words = find_words((text or "").lower())
        held.append(words if _has_letter(words) else [])
        size += len(words) * len(model.languages)
        if size > HELD:
            yield from zip(held, model.of_words(held))
            held, size = [], 0
    yield from zip(held, model.of_words(held) if held else [])


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of a text's language and its share of the words, ``lang_pred`` and ``score``, and ``n_words`` and ``n_switches``.

    The share is the mean probability over the words.  ``n_switches`` counts the
    neighbouring words whose languages differ.  A NULL text, one without letters,
    and any text if the model knows no language, is ``und`` with score 0.
    Languages that are equally likely go by name.
    """

    @F.pandas_udf("lang_pred string, score double, n_words long, n_switches long")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words, chances in _taken(model, texts):
            if not chances.size:
                rows.append((NO_LANGUAGE, 0.0, len(words), 0))
                continue
            shares, best = chances.mean(axis=0), chances.argmax(axis=1)
            rows.append((model.languages[shares.argmax()], min(1.0, float(shares.max())), len(words), int((best[1:] != best[:-1]).sum())))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "n_words", "n_switches"])

    return of(text)


def word_languages(text: Column, model: LanguageModel) -> Column:
    """The words of a text in lower case, each with its language, as an array of structs; empty without letters."""

    @F.pandas_udf("array<struct<word string, lang string>>")
    def of(texts: pd.Series) -> pd.Series:
        best = ((words, chances.argmax(axis=1) if chances.size else []) for words, chances in _taken(model, texts))
        return pd.Series([[{"word": w, "lang": model.languages[l]} for w, l in zip(words, labels)] for words, labels in best], dtype=object)

    return of(text)


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out for measuring accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
