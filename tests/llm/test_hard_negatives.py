"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives


def plain(rows, step, positives=5, negatives=3):
    rows = {i: (label, vector) for i, label, vector in rows if None not in (i, label, vector) and None not in vector}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = set()
    for a in rows:
        if a % step:
            continue
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for p, positive in [(-s, b) for s, b in ranked if rows[b][0] == rows[a][0]][:positives]:
            fits = [(-s, b) for s, b in ranked if rows[b][0] != rows[a][0] and 50 * p <= -100 * s <= 95 * p]
            out.update((a, positive, rank, b, p, n) for rank, (n, b) in enumerate(fits[:negatives], 1))
    return out


@pytest.fixture(scope="module")
def vectors():
    """Rows made up for the test: clusters, equal vectors, zeros, short ones and NULLs."""
    random = np.random.default_rng(4)
    centres = random.integers(-40, 40, (6, 8))
    rows = [(n, n % 3, (centres[n % 6] + random.integers(-20, 20, 8)).tolist()) for n in range(700)]
    rows += [(700 + n, n % 4, centres[0].tolist()) for n in range(150)]
    rows += [(900, 1, [0] * 8), (905, 2, [0] * 8), (910, 1, [3, 4]), (915, None, [1] * 8), (None, 1, [1] * 8), (920, 1, None), (925, 1, [None] * 8), (930, 77, [9] * 8)]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"TILE_ANCHORS": 20, "TILE_CANDIDATES": 90, "STEP": 16, "CLUSTERS": 9}])
def test_hard_negatives_match_a_plain_search(spark, vectors, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = [*vectors, *vectors[:40]]  # repeated rows
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, label int, vector array<long>, place int, score string").repartition(4)
    found = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("id") % 5 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(vectors, 5)


def test_walk_stops_early_when_the_rest_cannot_matter():
    """Members of a narrow cluster need only the start of their list."""
    random = np.random.default_rng(1)
    towards, away = np.eye(8)[0] * 1000, np.eye(8)[1] * 1000
    near, far = (np.rint(c + random.normal(0, 5, (2000, 8))) for c in (towards, away))
    bounds = hard_negatives.candidate_bounds(near[:50], np.concatenate([near, far]))
    assert bounds[2000:].max() * np.linalg.norm(near[:50], axis=1).max() < (near[:50] @ near[50:].T).min()


def test_no_rows_give_none(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(empty, F.col("id") % 5 == 0).count() == 0
    lonely = spark.createDataFrame([(5, 1, [1, 2])], "id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(lonely, F.col("id") % 5 == 0).count() == 0
