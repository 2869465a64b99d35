"""Quality rules, licences, shards and language-model scores on small documents."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.licenses import NOTICES, PHRASES, scan_licences
from orderlake.llm.pseudo_likelihood import first_weights, fit, masked, score_documents, word_ids
from orderlake.llm.quality import drop_low_quality, measure, quality
from orderlake.llm.sharding import lookup_table, place_in_shards, write_shards


def test_quality_measures(rows):
    for _, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        found = measure(text)
        assert found[:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert not (failed and found[6])


def test_low_quality_goes(spark, docs, no_docs):
    random.seed(4)
    clean = " ".join(str(random.random()) for _ in range(200))
    frame = spark.createDataFrame([(1, clean), (2, clean + "\n" + "one line again\n" * 80), (3, "short"), (4, None), (5, clean.replace(" ", " # "))], "doc_id long, text string")
    assert [r.doc_id for r in drop_low_quality(frame).collect()] == [1]
    assert drop_low_quality(docs).columns == docs.columns
    assert no_docs.select(quality(F.col("text")).alias("q")).count() == 0


def test_licence_phrases(docs, rows, no_docs):
    def places(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())

    expected = Counter()
    for doc_id, text, *_ in rows:
        n, found = places(text)
        expected[doc_id, n, len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({label for _, label in found}))] += 1
    found = scan_licences(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, found.collect())) == expected
    assert scan_licences(no_docs).count() == 0


def test_changed_notices_are_found(spark):
    notice = next(iter(NOTICES)).split()
    changed = " ".join(["before", *notice[:8], "an", "added", "word", *notice[8:], "after"])
    frame = spark.createDataFrame([(1, changed), (2, " ".join(sorted(notice))), (3, "MIT LiKense, MIT Lİcense"), (4, "MIT License")], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licences(frame).collect()}
    assert found[1].labels == "mit" and found[1].base_labels == "" and 0.6 <= found[1].score < 1
    assert found[2].labels == "" and found[3].labels == "" and found[2].score == 0
    assert found[4].labels == "mit" and found[4].score == 1


def test_lookup_table_is_even_and_stable():
    names = [f"s{n}" for n in range(20)]
    table = lookup_table(names, 2003)
    counts = Counter(table)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(names[:-1], 2003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.15 * 2003


def test_shards_keep_every_row(spark, docs, rows, no_docs, scratch):
    placed = place_in_shards(docs, ["a", "b", "c"], 101)
    assert placed.count() == len(rows)
    assert placed.groupBy("document.doc_id").agg(F.count_distinct("shard").alias("n")).where("doc_id IS NOT NULL AND n > 1").count() == 0
    write_shards(docs, f"{scratch}/shards", ["a", "b", "c"])
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
    assert place_in_shards(no_docs, ["a"]).count() == 0


def test_scores_tell_order_from_disorder(spark, docs, rows, no_docs):
    """Sentences with a fixed order of words, held out from training by their last words, score above shuffled ones."""
    random.seed(6)
    cycle = [f"word{n}" for n in range(30)]

    def text(shuffled=False):
        start = random.randrange(30)
        words = [cycle[(start + n) % 30] for n in range(80)]
        if shuffled:
            random.shuffle(words)
        return " ".join(words)

    data = [(n, text()) for n in range(400)] + [(1000 + n, text(shuffled=True)) for n in range(10)]
    scores = {r.doc_id: r.mean_log_likelihood for r in score_documents(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert min(scores[n] for n in range(400)) > max(scores[1000 + n] for n in range(10)) + 0.5
    found = score_documents(docs, rounds=1)
    assert found.count() == len(rows)
    assert found.where("n_words = 0 AND log_likelihood = 0 AND mean_log_likelihood IS NULL").count() == sum(not (r[1] or "").split() for r in rows)
    assert score_documents(no_docs).count() == 0


def test_rare_words_score_below_frequent_ones(spark):
    """Texts of words that occur nowhere else score below ordinary texts, though the network knows rare words only in groups."""
    random.seed(7)
    ordinary = [f"word{n}" for n in range(3000)]
    data = [(n, " ".join(random.choices(ordinary, k=100))) for n in range(2000)]
    # Words made up for the test.
    data += [(2000 + n, " ".join(f"x{random.getrandbits(60):x}" for _ in range(100))) for n in range(1000)]
    scores = {r.doc_id: r.mean_log_likelihood for r in score_documents(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert min(scores[n] for n in range(2000)) > max(scores[2000 + n] for n in range(1000))


def test_shares_of_rare_words_add_up(spark):
    """Every frequent word has an id of its own; the shares of the words behind any other id add up to 1."""
    lots = [(lot, n, f"word{n}", 1 + 9000 // (n + 1)) for lot in range(2) for n in range(9000)]
    found = word_ids(spark.createDataFrame(lots, "lot long, number int, word string, n long")).where("words_lot = 1")
    found = found.groupBy("id").agg(F.count("*").alias("words"), F.sum(F.exp("log_share")).alias("share")).collect()
    assert sum(r.words for r in found) == 9000 and all(abs(r.share - 1) < 1e-9 for r in found)
    assert sum(r.words == 1 for r in found) >= 3839 and 0 not in {r.id for r in found}


def test_training_masks_every_word_once(spark):
    """All rounds together reach every position, so the vectors of all words move, each being next to a masked one."""
    documents = [np.arange(n) for n in (0, 1, 7, 50)]
    for rounds in 1, 2, 3:
        assert sorted(np.concatenate([masked(documents, turn, rounds) for turn in range(rounds)])) == list(range(58))
    ids = np.arange(1, 3001, dtype=np.uint16)
    weights = fit(spark.createDataFrame([(1, bytearray(ids.tobytes()))], "doc_id long, ids binary"))
    assert (weights["words"] != first_weights()["words"])[ids].any(axis=1).all()
