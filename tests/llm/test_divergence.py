"""Sources compared by their terms, against a plain computation over whole dictionaries."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlake.llm import divergence


def plain(rows, min_docs, top):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms]
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    out = set()
    for lang in in_docs:
        kept = sorted(t for t, n in in_docs[lang].items() if n >= min_docs)
        sources = [s for one, s in counts if one == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(n):
            total = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in kept}

        def ranked(part, found, most):
            found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
            out.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found, 1))

        p = {s: shares(counts[lang, s]) for s in sources} | {None: shares(whole)}
        f = lambda x, y: (x - y) ** 2 // (x + y)
        for source in sources:
            ranked("pair", [(o, sum(f(p[source][t], p[o][t]) for t in kept)) for o in sources if o != source], None)
            more = [(t, f(p[source][t], p[None][t])) for t in kept if counts[lang, source][t] and p[source][t] > p[None][t]]
            ranked("term", more, top)
    return out


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, with odd ones among them."""
    random.seed(3)
    words = ["".join(random.choices("abcdéßñ", k=random.randint(1, 3))) for _ in range(120)]
    rows = []
    for n in range(400):
        source = random.choice(["s1", "s2", "s3", "s4", "s5", "ü", None])
        chosen = words[10 * len(source or "") + ord((source or "a")[-1]) % 20 :] if n % 2 else words
        rows.append((random.choice(["x", "x", "x", "y", None]), source, " ".join(random.choices(chosen, k=random.randint(0, 60)))))
    odd = [("x", "silent", None), ("x", "s1", ""), ("z", "one", "A-B_c9É"), ("z", "two", "12"), ("alone", "s1", "word " * 20), ("x", "s2", "Ab " * 30_000)]
    return [*rows, *odd, *odd[:2]]


@pytest.mark.parametrize("block_terms,tile_sources,held", [(7, 2, 20), (16_384, 8, 500_000)])
def test_sources_match_a_plain_computation(spark, texts, monkeypatch, block_terms, tile_sources, held):
    monkeypatch.setattr(divergence.source_pairs, "__defaults__", (block_terms, tile_sources))
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "lang string, source string, text string, n long, term string").repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(texts, 10, 10)


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_stay_exact_for_counts_beyond_billions():
    import numpy as np

    n, total, terms = 3_123_456_789_012, 7_000_000_000_123, 987_654_321
    assert divergence.shares(np.array([n]), total, terms)[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)
