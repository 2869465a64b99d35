"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word of a document from the two words on each
side of it.  The sum of the log-probabilities of all words, each given its
neighbours, is the document's score; fluent text of the corpus's kind scores
high per word, shuffled or foreign text low.

The vocabulary comes from the word counts of the whole corpus.  The network
knows frequent words one by one and rare words in groups; the probability of a
rare word is that of its group times the word's share of the group's
occurrences.  Scored documents are always among the counted ones, so no share
is zero.

Training reads
all documents once per round: every task masks its share of the positions,
starts from the shared weights and trains its own copy, and Spark averages the
copies, weighted by their number of examples.  Each round masks other
positions, and all rounds together mask every position once.  Only the weights, whose size is fixed,
pass through the driver.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import id_and_text, read_documents, stored

#: Words are ranked by frequency and predicted in two steps: a class of 64, then a word in it.
CLASS = 64
CLASSES = 64
#: Ids at the end, each for a group of rare words, by hash.
RARE = 4 * CLASS
SIZE = CLASS * CLASSES
#: Id 0 stands before and after every document.
EDGE = 0

WIDTH, HIDDEN = 16, 32
SHAPES = {
    "words": (SIZE, WIDTH),
    "mix": (4 * WIDTH, HIDDEN),
    "mix_bias": (HIDDEN,),
    "class": (HIDDEN, CLASSES),
    "class_bias": (CLASSES,),
    "member": (CLASSES, HIDDEN, CLASS),
    "member_bias": (CLASSES, CLASS),
}
ROUNDS = 2
RATE = 0.1
#: Training steps for each lot of documents; more if a step would have over EXAMPLES words.
STEPS = 8
#: Trained copies of the weights that are averaged at once.
MERGED = 64
#: Words scored or trained on at once.
EXAMPLES = 16_384
#: Words after which a lot of documents with a dictionary of its own ends.
LOT = 1 << 21

Weights = dict[str, np.ndarray]


def first_weights(seed: int = 1) -> Weights:
    random = np.random.default_rng(seed)
    return {name: random.normal(0, 0 if "bias" in name else 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}


def _softmax(inputs: np.ndarray, matrix: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's log-probability of its chosen column, with the exponentials of all columns and their sums.

    The inputs lie between -1 and 1, so the weights tell whether an exponential could overflow.
    """
    x = inputs @ matrix
    x += bias
    if np.abs(matrix).sum(axis=0).max() + np.abs(bias).max() > 80:
        x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), chosen]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    return picked - np.log(sums), x, sums


def _error(exponentials: np.ndarray, sums: np.ndarray, chosen: np.ndarray, examples: int) -> np.ndarray:
    """The gradient of the mean negative log-probability over ``examples``, in place of the exponentials."""
    exponentials /= sums[:, None]
    exponentials[np.arange(len(sums)), chosen] -= 1
    exponentials /= examples
    return exponentials


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each column; as a product it is faster."""
    return np.ones(len(rows), rows.dtype) @ rows


def log_probabilities(weights: Weights, context: np.ndarray, words: np.ndarray, gradient: Weights | None = None) -> np.ndarray:
    """The log-probability of each word given its four neighbours.

    With ``gradient``, adds the gradient of the mean negative log-probability to it.
    """
    order = np.argsort((words // CLASS).astype(np.uint8), kind="stable")  # so that each class is one slice
    context, words = context.take(order, axis=0), words.take(order)
    inputs = weights["words"].take(context, axis=0).reshape(len(words), -1)
    hidden = np.tanh(inputs @ weights["mix"] + weights["mix_bias"])
    group, member = words // CLASS, words % CLASS
    found, *classes = _softmax(hidden, weights["class"], weights["class_bias"], group)
    if gradient is not None:
        error = _error(*classes, group, len(words))
        gradient["class"] += hidden.T @ error
        gradient["class_bias"] += _sums(error)
        back = error @ weights["class"].T
    ends = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
    for g, own in enumerate(map(slice, ends, ends[1:])):
        if own.start == own.stop:
            continue
        each, *members = _softmax(hidden[own], weights["member"][g], weights["member_bias"][g], member[own])
        found[own] += each
        if gradient is not None:
            error = _error(*members, member[own], len(words))
            gradient["member"][g] += hidden[own].T @ error
            gradient["member_bias"][g] += _sums(error)
            back[own] += error @ weights["member"][g].T
    if gradient is not None and len(words):
        back *= 1 - hidden * hidden
        gradient["mix"] += inputs.T @ back
        gradient["mix_bias"] += _sums(back)
        near = context.ravel().astype(np.uint16)
        places = np.argsort(near, kind="stable")
        near = near.take(places)
        starts = np.flatnonzero(np.r_[True, near[1:] != near[:-1]])
        gradient["words"][near[starts]] += np.add.reduceat((back @ weights["mix"].T).reshape(-1, WIDTH).take(places, axis=0), starts)
    result = np.empty_like(found)
    result[order] = found
    return result


def train(weights: Weights, batches, rate: float = RATE) -> int:
    """Train ``weights`` in place on pairs of contexts and words; steps shrink for weights that moved much. Gives the number of examples."""
    moved = {name: np.full(shape, 1e-6, np.float32) for name, shape in SHAPES.items()}
    gradient = {name: np.zeros(shape, np.float32) for name, shape in SHAPES.items()}
    examples = 0
    for context, words in batches:
        log_probabilities(weights, context, words, gradient)
        for name, g in gradient.items():
            moved[name] += g * g
            weights[name] -= rate * g / np.sqrt(moved[name])
            g[...] = 0
        examples += len(words)
    return examples


def contexts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours, word and document number for every word of some documents."""
    edge = np.full(2, EDGE, np.int64)
    flat = np.concatenate([edge, *(part for ids in documents for part in (ids, edge))])
    sizes = np.array([len(ids) for ids in documents], np.int64)
    number = np.repeat(np.arange(len(documents)), sizes)
    at = np.arange(sizes.sum()) + 2 * number + 2
    return np.stack([flat[at - 2], flat[at - 1], flat[at + 1], flat[at + 2]], axis=1), flat[at], number


def _numbered_words(docs: DataFrame) -> DataFrame:
    """The documents in lots, each with a dictionary of its own.

    A row is either a document, with the numbers of its words as packed 32-bit
    integers, or a word of the lot, with its number and how often it occurs there.
    """

    def number(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        schema = pa.schema([("lot", pa.int64()), ("doc_id", pa.int64()), ("numbers", pa.binary()), ("word", pa.string()), ("number", pa.int32()), ("n", pa.int64())])

        def tables(lot, numbers, ids, documents):
            counts = np.bincount(np.frombuffer(b"".join(documents), np.uint32), minlength=len(numbers))
            for size, columns in (len(ids), {"doc_id": ids, "numbers": documents}), (len(numbers), {"word": list(numbers), "number": range(len(numbers)), "n": counts}):
                columns["lot"] = [lot] * size
                if size:
                    yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

        lot, size, numbers, ids, documents = TaskContext.get().partitionId() << 32, 0, defaultdict(count().__next__), [], []
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = array("I", map(numbers.__getitem__, text.lower().split()))
                ids.append(doc_id)
                documents.append(words.tobytes())
                size += len(words)
                if size >= LOT:
                    yield from tables(lot, numbers, ids, documents)
                    lot, size, numbers, ids, documents = lot + 1, 0, defaultdict(count().__next__), [], []
        yield from tables(lot, numbers, ids, documents)

    return docs.select("doc_id", "text").mapInArrow(number, "lot long, doc_id long, numbers binary, word string, number int, n long")


def word_ids(words: DataFrame) -> DataFrame:
    """``words_lot``, ``number``, ``id`` and ``log_share`` for every ``word`` of every ``lot``, which has it ``n`` times.

    The most frequent words have ids of their own, by falling frequency from 1
    on; the others share ids by hash.  ``log_share`` is the logarithm of a
    word's part in all occurrences of its id, so 0 for the frequent ones.
    """
    same = Window.partitionBy("word")
    first = F.row_number().over(same.orderBy("lot")) == 1
    counted = stored(words.select("lot", "number", "word", F.sum("n").over(same).alias("n"), first.alias("first")), "pseudo_likelihood")
    top = counted.where("first").orderBy(F.desc("n"), "word").select("word").limit(SIZE - RARE - 1).collect()
    known = words.sparkSession.createDataFrame([(row.word, at) for at, row in enumerate(top, 1)], "word string, known int")
    shared = SIZE - RARE + F.crc32(F.col("word").cast("binary")) % RARE
    ids = counted.join(F.broadcast(known), "word", "left").withColumn("id", F.coalesce("known", shared).cast("int"))
    totals = ids.where("first").groupBy("id").agg(F.sum("n").alias("total"))
    return ids.join(F.broadcast(totals), "id").select(F.col("lot").alias("words_lot"), "number", "id", F.log(F.col("n") / F.col("total")).alias("log_share"))


def encode_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, the word ids of each document as packed 16-bit integers, and ``log_share``, the sum over its words."""
    lots = stored(_numbered_words(docs), "pseudo_likelihood")
    words = word_ids(lots.where("word IS NOT NULL"))

    def encode(documents, words):
        import pyarrow as pa

        number = words.column("number").to_numpy()
        ids, shares = np.zeros(len(number), np.uint16), np.zeros(len(number))
        ids[number], shares[number] = words.column("id").to_numpy(), words.column("log_share").to_numpy()
        numbers = [np.frombuffer(packed, np.uint32) for packed in documents.column("numbers").to_pylist()]
        columns = [documents.column("doc_id"), pa.array([ids[n].tobytes() for n in numbers], pa.binary()), pa.array([shares[n].sum() for n in numbers], pa.float64())]
        return pa.table(columns, ["doc_id", "ids", "log_share"])

    documents = lots.where("numbers IS NOT NULL").select("lot", "doc_id", "numbers")
    return documents.groupBy("lot").cogroup(words.groupBy("words_lot")).applyInArrow(encode, "doc_id long, ids binary, log_share double")


def _documents(batch, rows: int = 200):
    """The documents of an Arrow batch in small lots."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part, [np.frombuffer(ids, np.uint16).astype(np.int64) for ids in part.column("ids").to_pylist()]


def masked(documents: list[np.ndarray], turn: int, rounds: int) -> np.ndarray:
    """The places, among all words of some documents, that a round masks: in each document every ``rounds``-th word."""
    return np.flatnonzero(np.concatenate([np.zeros(0, bool), *(np.arange(len(ids)) % rounds == turn for ids in documents)]))


def _train_round(encoded: DataFrame, weights: Weights, seed: int, turn: int, rounds: int) -> Weights:
    """One round of training: the mean of the weights that the tasks arrive at."""
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def examples_of(batches, random):
        for batch in batches:
            for _, documents in _documents(batch):
                context, words, _ = contexts(documents)
                chosen = masked(documents, turn, rounds)
                random.shuffle(chosen)
                for some in np.array_split(chosen, max(STEPS, -(-len(chosen) // EXAMPLES))):
                    if len(some):
                        yield context[some], words[some]

    def local(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        own, task = {name: values.copy() for name, values in shared.value.items()}, TaskContext.get().partitionId()
        examples = train(own, examples_of(batches, np.random.default_rng([seed, turn, task])))
        if examples:
            yield pa.RecordBatch.from_pydict({"task": [task] * len(own), "name": list(own), "examples": [examples] * len(own), "values": [v.tobytes() for v in own.values()]})

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(n * np.frombuffer(values, np.float32).astype(np.float64) for n, values in zip(rows["examples"], rows["values"]))
        examples = rows["examples"].sum()
        return pd.DataFrame({"task": rows["task"].min(), "name": rows["name"].iloc[0], "examples": examples, "values": [(total / examples).astype(np.float32).tobytes()]})

    schema = "task long, name string, examples long, values binary"
    trained = encoded.select("ids").mapInArrow(local, schema)
    # However many tasks there are, no group takes more than MERGED copies.
    copies = encoded.rdd.getNumPartitions()
    while copies > 1:
        copies = -(-copies // MERGED)
        trained = trained.withColumn("task", F.col("task") % copies).groupBy("task", "name").applyInPandas(mean, schema)
    return weights | {part["name"]: np.frombuffer(part["values"], np.float32).reshape(SHAPES[part["name"]]) for part in trained.collect()}


def fit(encoded: DataFrame, rounds: int = ROUNDS, seed: int = 1) -> Weights:
    """Weights trained on all documents of ``encoded``; without a word in them, the first weights."""
    weights = first_weights(seed)
    for turn in range(rounds):
        weights = _train_round(encoded, weights, seed, turn, rounds)
    return weights


def score(encoded: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_likelihood``, the sum over all words; 0 for a document without words."""
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def scores(batches):
        import pyarrow as pa

        for batch in batches:
            for part, documents in _documents(batch):
                context, words, number = contexts(documents)
                each = [log_probabilities(shared.value, context[at : at + EXAMPLES], words[at : at + EXAMPLES]) for at in range(0, len(words), EXAMPLES)]
                total = np.bincount(number, np.concatenate([np.zeros(0), *each]), len(documents)) + part.column("log_share").to_numpy()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(d) for d in documents]), pa.array(total)], ["doc_id", "n_words", "log_likelihood"])

    return encoded.select("doc_id", "ids", "log_share").mapInArrow(scores, "doc_id long, n_words long, log_likelihood double")


def score_documents(docs: DataFrame, rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on ``docs`` and score them; ``mean_log_likelihood`` is the score per word, NULL without words.

    Repeated rows and NULL ids come back with their scores like any others.
    """
    docs = id_and_text(docs, id_col, text_col)
    encoded = stored(encode_words(docs), "pseudo_likelihood")
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return score(encoded, fit(encoded, rounds)).withColumn("mean_log_likelihood", mean)


def run_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model trained on them."""
    return score_documents(read_documents(spark, data_dir))
