"""Equal texts, near copies and repeated passages against brute force."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import repeats
from orderlake.llm.exact_dedup import drop_equal_texts, equal_texts
from corpus_pipeline import repeated_passages
from orderlake.llm.repeats import _merge_shards, cut_passages, cut_repeats, repeated_starts, shard_counts
from orderlake.llm.simhash import bucket_links, drop_near_copies, fingerprint_groups, fingerprint_of
from orderlake.llm.suffixes import common_prefixes, suffix_array


def biggest(ids):
    return max((i for i in ids if i is not None), default=None)


def test_equal_texts(docs, rows, no_docs):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = Counter((doc_id, biggest(groups[text or ""]), len(groups[text or ""])) for doc_id, text, *_ in rows)
    assert Counter(map(tuple, equal_texts(docs).select("document.doc_id", "keep_id", "group_size").collect())) == expected
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((biggest(ids), text) for text, ids in groups.items())
    assert equal_texts(no_docs).count() == drop_equal_texts(no_docs).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else [0]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def components(prints, distance):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


def test_near_copies(docs, rows, no_docs):
    prints = {text: plain_fingerprint(text) for _, text, *_ in rows}
    assert all(fingerprint_of(text or "") == value for text, value in prints.items())
    group = components(set(prints.values()), 3)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = {}
    for doc_id, text, *_ in rows:
        ids.setdefault(group[prints[text]], []).append(doc_id)
    expected = Counter(min((i for i in own if i is not None), default=None) for own in ids.values())
    assert Counter(r.doc_id for r in kept.collect()) == expected
    assert drop_near_copies(no_docs).count() == 0


def test_close_fingerprints_are_never_missed(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 12, dtype=np.int64)
    prints = {int(c) ^ sum(1 << int(b) for b in random.choice(63, random.integers(0, 6), replace=False)) for c in centres for _ in range(15)}
    frame = spark.createDataFrame([(n, p) for n, p in enumerate(prints)], "id long, fingerprint long")
    found = {r.fingerprint: r.near_group for r in fingerprint_groups(frame).collect()}
    expected = components(prints, 3)
    assert {frozenset(p for p in found if found[p] == g) for g in found.values()} == {frozenset(p for p in prints if expected[p] == g) for g in expected.values()}


def test_bucket_links_join_chains():
    chain = np.array([0, 7, 63, 511, 0xFFFF0000FFFF0000], np.uint64)  # each three bits from the last, but for one far away
    u, v = bucket_links(chain, 3)
    assert len(u) == len(v) == 3 and 0xFFFF0000FFFF0000 not in [*u, *v]


def without_repeats(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(c for c, g in zip(text, gone) if not g), len([run for run in bytes(gone).split(b"\0") if run])


def test_repeated_passages(docs, rows, no_docs):
    texts = [(text or "").encode() for _, text, *_ in rows]
    for length, stretches in ((400, 20_000), (100, 2)):  # the second spreads most anchors over several shards
        found = cut_repeats(docs, length=length, max_stretches=stretches).select("document.doc_id", "kept", "n_spans")
        expected = Counter((row[0], *one) for row, one in zip(rows, without_repeats(texts, length)))
        assert Counter((r.doc_id, bytes(r.kept), r.n_spans) for r in found.collect()) == expected
    assert cut_repeats(no_docs).count() == 0


def test_shared_strings_are_merged_as_counts(spark):
    """However many texts share a string, the merge of shards gets one row for it from each shard."""
    strings = spark.range(10_000).selectExpr("1L AS anchor", "id % 2 AS shard", "IF(id < 9990, 5, id) AS mark")
    counts = shard_counts(strings).toPandas()
    assert len(counts) == 12 and counts["n"].sum() == 10_000
    assert _merge_shards(counts).values.tolist() == [[1, 5]]


def test_repeated_passages_of_short_words_go(spark):
    """A passage of 51 words goes from both texts though it is under 400 bytes; one of 50 words stays."""
    short = [f"{n:x}" for n in range(101)]
    shared, kept = " ".join(short[:51]), " ".join(short[51:])
    texts = [f"one {shared} two", f"three\n{shared} four", f"five {kept} six", f"seven {kept} eight", "é nine", None]
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in repeated_passages(spark, docs, "").collect()}
    expected = {0: "one  two", 1: "three\n four", 2: texts[2], 3: texts[3], 4: texts[4], 5: None}
    assert found == {n: (text, text and len(text)) for n, text in expected.items()}


def test_cut_characters_go_from_texts(spark):
    shared = "ab" * 250
    docs = spark.createDataFrame([(1, "é" + shared), (2, "è" + shared), (3, None)], "doc_id long, text string")
    assert {r.document.doc_id: r.kept for r in cut_repeats(docs, as_text=True).collect()} == {1: "é", 2: "è", 3: ""}
    docs = spark.createDataFrame([(1, "é" + shared), (2, "ũ" + shared)], "doc_id long, text string")  # C3 A9 and C5 A9
    assert {r.document.doc_id: r.kept for r in cut_repeats(docs, as_text=True).collect()} == {1: "", 2: ""}


def test_repeated_starts_in_any_order():
    random = np.random.default_rng(1)
    for _ in range(300):
        period = bytes(random.integers(97, 100, random.integers(1, 4)).astype(np.uint8)) * 30
        texts = [bytes(random.integers(97, 100, 2).astype(np.uint8)) + period[: random.integers(10, 40)] for _ in range(random.integers(1, 6))]
        seen = Counter(t[i : i + 12] for t in texts for i in range(len(t) - 11))
        expected = [[i for i in range(len(t) - 11) if seen[t[i : i + 12]] > 1] for t in texts]
        assert [np.flatnonzero(r).tolist() for r in repeated_starts(texts, 12)] == expected


def test_suffix_array_and_common_prefixes():
    random = np.random.default_rng(0)
    for size in (0, 1, 2, 50, 2000):
        text = random.integers(0, 2, size).astype(np.uint8) * 255
        text[size // 3 : size // 2] = 0
        raw = text.tobytes()
        order = suffix_array(text, size)
        assert order.tolist() == sorted(range(size), key=lambda i: raw[i:])
        shared = common_prefixes(text, order, 40)
        for k in range(1, size):
            a, b = raw[order[k - 1] :], raw[order[k] :]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(n, 40)


def test_strings_and_passages_are_cut_in_one_go(spark):
    """Strings go by bytes and passages by words; both lengths of a text are those of the whole input."""
    random.seed(9)
    word = lambda: "".join(random.choices("abcdeé", k=9))
    long, short = " ".join(word() for _ in range(60)), " ".join("ab" + chr(97 + n % 26) for n in range(60))
    texts = {1: f"é one {long} end", 2: f"two {long}", 3: f"three ü {short} tail", 4: f"{short}", 5: "own words only", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.document.doc_id: r for r in cut_passages(docs).collect()}
    strings = {r.document.doc_id: (r.kept, r.n_spans) for r in cut_repeats(docs).collect()}
    assert {n: (r.kept, r.n_spans) for n, r in found.items()} == strings
    assert {n: r.text.split() for n, r in found.items()} == {1: ["é", "one", "end"], 2: ["two"], 3: ["three", "ü", "tail"], 4: [], 5: ["own", "words", "only"], 6: []}
    assert [n for n, r in sorted(found.items()) if r.changed] == [1, 2, 3, 4]
    assert strings[3][1] == strings[4][1] == 0


def test_long_strings_in_long_texts(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300_000))
    docs = spark.createDataFrame([(1, text), (2, text[1000:3000] + "x")], "doc_id long, text string")
    assert {r.document.doc_id: len(r.kept) for r in cut_repeats(docs, length=1000).collect()} == {1: 298_000, 2: 1}


def test_no_task_needs_two_python_processes(spark, monkeypatch):
    """Each process takes memory beside the executor's heap, so every stage of the search has one Python step at most."""
    plans, keep = [], repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, job: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, job))
    docs = spark.createDataFrame([(1, "some words"), (2, "other words")], "doc_id long, text string")
    cut = cut_passages(docs)
    plans.append(cut._jdf.queryExecution().executedPlan().toString())
    steps = [stage.count("MapInArrow") + stage.count("ArrowEvalPython") for plan in plans for stage in plan.split("Exchange")]
    assert max(steps) == 1


def test_words_are_those_of_python():
    """Made-up texts with every kind of white space."""
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    for text in ("", "  ", "é", "one two  one\n", "".join(f"w{n % 7}é{space}" for n, space in enumerate(spaces)), "a\u200bb \u3000c"):
        raw = text.encode()
        assert [raw[a:b].decode() for a, b in zip(*repeats.word_places(raw))] == text.split()
        hashes = repeats.word_hashes(raw)
        hashes = [hashes[at : at + 5] for at in range(0, len(hashes), 5)]
        assert len(hashes) == len(text.split()) and len(set(hashes)) == len(set(text.split()))
        assert len(set(zip(hashes, text.split()))) == len(set(hashes))
