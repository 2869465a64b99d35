"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Anchors are clustered by direction.  For each cluster, all candidates are
sorted once by an upper bound of the score that any member can reach with
them: no member is farther from the cluster's centre than its widest one, so
the angle between member and candidate is at least the difference of the two.
Every member walks that one list and stops as soon as the bound of what is left
is below the last result it still needs, which proves its results complete (as
in MAXIMUS: Abuzaid et al., "To Index or Not to Index: Optimizing Exact Maximum
Inner Product Search", ICDE 2019).

Anchors and candidates are dealt into tiles, and one task walks the lists of
one tile of each, so a task's memory is bounded however many rows there are.
The results are exact.  How much of a list a member walks depends on the data:
vectors without common directions leave little to skip.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.documents import stored

POSITIVES = 5
NEGATIVES = 3
#: Least and greatest score of a negative, in percent of the positive's score.
SCORE_RANGE = (50, 95)
CLUSTERS = 32
#: Anchors that the cluster centres are fitted on; every anchor is then put into a cluster.
FITTED_ANCHORS = 4096
TILE_ANCHORS = 16_384
TILE_CANDIDATES = 8192
#: Candidates that a cluster's members score at a time.
STEP = 512

FOUND = "anchor_id long, place int, id long, score long"


def fit_centres(vectors: np.ndarray, clusters: int = CLUSTERS, steps: int = 5) -> np.ndarray:
    """Unit vectors in the main directions of ``vectors``, by spherical k-means."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    centres = units[:clusters]
    for _ in range(steps):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.array([units[nearest == c].sum(axis=0) for c in range(len(centres))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def candidate_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, the most that its score with any member can be, per unit of the member's length."""

    def angles(vectors, lengths):
        return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-12), -1, 1))

    member_lengths, lengths = np.linalg.norm(members, axis=1), np.linalg.norm(candidates, axis=1)
    centre = (members / np.maximum(member_lengths, 1e-12)[:, None]).sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-12)
    widest = angles(members, member_lengths).max()
    # The small terms outweigh rounding.
    return lengths * (np.cos(np.maximum(angles(candidates, lengths) - widest - 1e-6, 0)) + 1e-9)


def best(found: list[np.ndarray], most: int) -> np.ndarray:
    """Of rows (anchor, place, id, score): the ``most`` with the highest scores for each anchor and place, ties by smaller id."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[3], rows[1], rows[0]))]
    first = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.shape[1] else np.zeros(0, int)
    rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.r_[first, rows.shape[1]]))
    return rows[:, rank < most]


def walk(anchors: tuple, candidates: tuple, low: np.ndarray, high: np.ndarray, most: int, same_label: bool) -> np.ndarray:
    """The best candidates of each anchor of one cluster, within each of its score ranges ``low`` to ``high``.

    ``anchors`` and ``candidates`` are their ids, labels and vectors; the ranges
    have a row per anchor and a column per place.  Returns rows as ``best``.
    """
    ids, labels, vectors = anchors
    bounds = candidate_bounds(vectors, candidates[2])
    order = np.argsort(-bounds, kind="stable")
    bounds, (other_ids, other_labels, others) = bounds[order], (x[order] for x in candidates)
    lengths = np.linalg.norm(vectors, axis=1)
    least, top = low.astype(float), np.full((*low.shape, most), -np.inf)
    walking, found, held = np.arange(len(ids)), [np.zeros((4, 0), np.int64)], 0
    for at in range(0, len(others), STEP):
        walking = walking[bounds[at] * lengths[walking] >= least[walking].min(axis=1)]
        if not len(walking):
            break
        part = slice(at, at + STEP)
        scores = vectors[walking] @ others[part].T
        fits = ((labels[walking, None] == other_labels[part]) == same_label) & (ids[walking, None] != other_ids[part])
        for place in range(low.shape[1]):
            inside = fits & (scores >= least[walking, place, None]) & (scores <= high[walking, place, None])
            inside = np.where(inside, scores, -np.inf)
            top[walking, place] = np.partition(np.concatenate([top[walking, place], inside], axis=1), -most, axis=1)[:, -most:]
            least[walking, place] = np.maximum(low[walking, place], top[walking, place].min(axis=1))
            row, column = np.nonzero(np.isfinite(inside) & (inside >= least[walking, place, None]))
            found.append(np.array([walking[row], np.full(len(row), place), other_ids[part][column], inside[row, column]], dtype=np.int64))
            held += len(row)
        if held > 500_000:  # many equal scores
            found = [best(found, most)]
            held = found[0].shape[1]
    return best(found, most)


def _matrix(lists, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to ``width``."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, candidates: DataFrame, anchor_tiles: int, candidate_tiles: int, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best candidates of each anchor and place over all tiles, with their ``rank``.

    ``anchors`` has its score ranges in ``low`` and ``high``.
    """

    def of_tiles(anchors, candidates):
        import pyarrow as pa

        width = max([0, *(max(map(len, t["vector"]), default=0) for t in (anchors, candidates))])
        sides = []
        for table in (anchors, candidates):
            ids, first = np.unique(table["id"].to_numpy(), return_index=True)  # copies of a row count once
            sides.append((ids, table["label"].to_numpy()[first], _matrix(table["vector"], width)[first], first))
        *anchor, first = sides[0]
        low, high = (np.array(table.take(first).to_pylist(), dtype=float).reshape(len(first), -1) for table in (anchors["low"], anchors["high"]))
        clusters, found = anchors["cluster"].to_numpy()[first], []
        for cluster in np.unique(clusters) if len(sides[1][0]) else []:
            own = np.flatnonzero(clusters == cluster)
            rows = walk(tuple(x[own] for x in anchor), sides[1][:3], low[own], high[own], most, same_label)
            rows[0] = anchor[0][own[rows[0]]]
            found.append(rows)
        rows = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)
        return pa.table([pa.array(r).cast(t) for r, t in zip(rows, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor_id", "place", "id", "score"])

    key = ["tile", "other_tile"]
    left = anchors.withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.lit(candidate_tiles - 1))))
    right = candidates.withColumn("other_tile", F.pmod(F.xxhash64("id"), F.lit(candidate_tiles)).cast("int"))
    right = right.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(anchor_tiles - 1))))
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(of_tiles, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, score_range: tuple[int, int] = SCORE_RANGE
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` within the score range.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers.
    The score of two rows is their inner product.  Equal scores go by the smaller
    id.  An anchor with fewer positives or negatives has fewer rows, one with
    none has none.  Rows with a NULL in ``id``, ``label`` or ``vector`` take no
    part, copies of a row count once, a shorter vector is filled up with zeros,
    other columns are ignored and an empty table gives no rows.  Scores
    beyond 2**53 are rounded to a double's precision.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = rows.where(usable).select("id", "label", F.col("vector").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = stored(rows, "hard_negatives")
    candidates = rows.select("id", "label", "vector")
    anchors = rows.where("anchor").dropDuplicates(["id"]).drop("anchor")

    sample = [r[0] for r in anchors.orderBy(F.xxhash64("id"), "id").limit(FITTED_ANCHORS).select("vector").collect()]
    width = max(map(len, sample), default=0)
    centres = fit_centres(np.array([v + [0.0] * (width - len(v)) for v in sample]).reshape(len(sample), width)) if sample else np.zeros((1, 0))

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series([int(np.argmax(centres[:, : len(v)] @ v[:width])) for v in vectors], dtype="int32")

    anchors = stored(anchors.withColumn("cluster", nearest("vector")), "hard_negatives")
    sizes = dict(anchors.groupBy("cluster").count().collect())
    first, tiles, room = [], 0, 0  # small clusters share a tile, large ones fill several
    for cluster in range(len(centres)):
        size = sizes.get(cluster, 0)
        if size > room:
            tiles, room = tiles + 1, TILE_ANCHORS
        first.append(tiles - 1 if tiles else 0)
        tiles += max(0, math.ceil(size / TILE_ANCHORS) - 1)
        room = max(0, room - size)
    tiles = max(1, tiles)
    parts = F.array(*[F.lit(math.ceil(sizes.get(c, 0) / TILE_ANCHORS) or 1) for c in range(len(centres))])
    tile = F.array(*map(F.lit, first))[F.col("cluster")] + F.pmod(F.xxhash64("id"), parts[F.col("cluster")])
    anchors = anchors.withColumn("tile", tile.cast("int"))
    candidate_tiles = max(1, math.ceil(candidates.count() / TILE_CANDIDATES))

    def ranges(low, high):
        return {"low": low.cast("array<double>"), "high": high.cast("array<double>")}

    every = ranges(F.array(F.lit("-Infinity")), F.array(F.lit("Infinity")))
    near = _search(anchors.withColumns(every), candidates, tiles, candidate_tiles, positives, True)
    near = stored(near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")

    low, high = score_range
    places = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("places"))
    scores = F.concat(F.col("places.positive_score"), F.array_repeat(F.lit(None).cast("long"), F.lit(positives) - F.size("places")))
    within = ranges(
        F.transform(scores, lambda s: F.coalesce(F.ceil(s * F.lit(low) / 100).cast("double"), F.lit(float("inf")))),
        F.transform(scores, lambda s: F.coalesce(F.floor(s * F.lit(high) / 100).cast("double"), F.lit(float("-inf")))),
    )
    far = _search(anchors.join(places, "id").withColumns(within).drop("places"), candidates, tiles, candidate_tiles, negatives, False)
    return far.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding, searched among all of them.

    Vectors are scaled by 256 and rounded down.  Every seventh row takes the next
    label first, so that labels also divide rows that lie close together.
    """
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), vector.alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)
