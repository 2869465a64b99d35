"""Languages of documents and of single words."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import languages


@pytest.fixture(scope="module")
def speech():
    """Two languages made up for the test, with a few words in common: ``speech(language, n)`` gives n words."""
    choose = random.Random(2)
    vocabulary = {
        name: ["".join(choose.choice(parts) for _ in range(choose.randint(1, 4))) for _ in range(800)] + ["la", "no", "me"]
        for name, parts in {"aa": ["ka", "tto", "ri", "su", "né"], "bb": ["schr", "ing", "elf", "om", "ü"]}.items()
    }
    return lambda language, n: [choose.choice(vocabulary[language]) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark, speech):
    rows = [(lang, " ".join(speech(lang, 60)).title() + ". 12", 1) for lang in ["aa", "bb"] * 150]
    odd = [(None, "nothing", 1), ("aa", None, 1), ("aa", "", 1), ("bb", "123", 1), rows[0], rows[0]]
    return languages.fit_languages(spark.createDataFrame([*rows, *odd], "lang string, text string, hash int"), 100)


def test_words_are_labelled_where_a_text_switches(spark, speech, model):
    right = total = 0
    texts = []
    for n in range(60):
        labels = [l for part in range(5) for l in ["ab"[(part + n) % 2] * 2] * 8]
        words = [w for part in range(5) for w in speech(labels[8 * part], 8)]
        texts.append((n, " ".join(words), labels))
    df = spark.createDataFrame(texts, "n int, text string, labels array<string>")
    for row in df.select("labels", languages.word_languages(F.col("text"), model).alias("found")).collect():
        total += len(row.labels)
        right += sum(a == b.lang for a, b in zip(row.labels, row.found, strict=True))
    assert right / total > 0.97


def test_documents_and_odd_texts(spark, speech, model, monkeypatch):
    monkeypatch.setattr(languages, "HELD", 500)
    long = " ".join(speech("bb", 60_000))
    rows = [(" ".join(speech("aa", 30)), "aa"), (" ".join(speech("bb", 3)), "bb"), (long, "bb"), (None, "und"), ("", "und"), ("12 _ ² ½", "und")] * 2
    df = spark.createDataFrame(rows, "text string, lang string").repartition(1)
    found = df.select("lang", languages.language(F.col("text"), model).alias("found")).select("lang", "found.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.lang == "und"} == {0.0}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("word", None)], "text string, lang string")
    none = languages.fit_languages(docs)
    assert docs.select(languages.language(F.col("text"), none).alias("f")).first().f.lang_pred == "und"
    one = languages.fit_languages(docs.withColumn("lang", F.lit("xx")))
    assert docs.select(languages.language(F.col("text"), one).alias("f")).first().f[:2] == ("xx", 1.0)
    assert docs.limit(0).select(languages.language(F.col("text"), one).alias("f")).count() == 0


def test_probabilities_match_a_sum_over_all_labellings():
    numbers = np.random.default_rng(3)
    lengths, many = np.array([2, 4, 1, 3]), 3
    scores, starts, switch = numbers.normal(size=(lengths.sum(), many)), np.array([0.2, 0.5, 0.3]), numbers.dirichlet(np.ones(many), many)
    take, text, active = languages.laid_out(lengths)
    chances = np.empty_like(scores)
    chances[take] = languages.forward_backward(scores[take], starts, switch, active)[0]
    assert (text == np.repeat(np.arange(4), lengths)[take]).all()
    at = 0
    for n in lengths:
        wanted = np.zeros((n, many))
        for labels in itertools.product(range(many), repeat=int(n)):
            weight = starts[labels[0]] * np.exp(sum(scores[at + i, l] for i, l in enumerate(labels)))
            weight *= np.prod([switch[a, b] for a, b in zip(labels, labels[1:])])
            for i, l in enumerate(labels):
                wanted[i, l] += weight
        assert np.allclose(chances[at : at + n], wanted / wanted.sum(axis=1, keepdims=True))
        at += n


def test_held_out_documents_are_recognised(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = languages.run_document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right / total > 0.97
