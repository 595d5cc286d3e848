"""Hard negatives by a vertical scan of vectors, dimension by dimension.

Rows are dealt into blocks and anchors into groups; every block meets every group in
one task, which holds one of each.  A block is stored by dimension.  For an anchor
its dimensions are read from the largest magnitude down, a few at a time.  What the
unread ones can still add, at least and at most, bounds every candidate's score, and
candidates that can no longer matter leave the scan.  A first scan finds each
anchor's positives, a second one the negatives inside each positive's score window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.scratch import Scratch

BLOCK_ROWS, GROUP_ANCHORS = 4096, 1024
STEP = 8  # dimensions read before candidates are dropped
POSITIVES, NEGATIVES = 5, 3
LEAST, MOST = 50, 95  # percent of the positive's score

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]  # least and most possible scores -> who stays


def vertical_scan(columns: np.ndarray, extremes: tuple[np.ndarray, np.ndarray], anchor: np.ndarray, left: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
    """Rows among ``left`` that ``keep`` never dropped, and their scores.

    ``columns`` holds one array per dimension, ``extremes`` each dimension's smallest and largest value.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * extremes[0], anchor * extremes[1]], axis=0)[:, order]
    slack = 1e-12 * np.abs(ends).max(axis=0).sum()  # rounding of fractional scores
    rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1)), axis=1)
    scores = np.zeros(len(left))
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        scores += anchor[read] @ columns[read][:, left]
        least, most = rest[:, min(at + STEP, len(order))]
        stays = keep(scores + least - slack, scores + most + slack)
        left, scores = left[stays], scores[stays]
    return left, scores


def best(count: int) -> Keep:
    """Keeps all rows that can be among the ``count`` highest."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= count:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -count)[-count]

    return keep


def best_in_windows(positives: np.ndarray, count: int) -> Keep:
    """Keeps all rows that can be among the ``count`` highest inside the score window of any positive."""
    low, high = LEAST * positives[:, None], MOST * positives[:, None]

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stays = (100 * most >= low) & (100 * least <= high)
        if len(least) > count:
            certain = np.where((100 * least >= low) & (100 * most <= high), least, -np.inf)
            stays &= most >= np.partition(certain, -count, axis=1)[:, [-count]]
        return stays.any(axis=0)

    return keep


def matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    return pa.concat_arrays(vectors.chunks).flatten().to_numpy().reshape(rows, -1)


def highest(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties by smaller id."""
    return np.lexsort((ids[rows], -scores))[:count]


def scan_block(block: pa.Table, anchors: pa.Table, count: int, windows: bool) -> pa.Table:
    """Each anchor's ``count`` best rows of a block: of its own label or, with ``windows``, of other labels for each of its positives."""
    found = []
    if block.num_rows and anchors.num_rows:
        columns = np.ascontiguousarray(matrix(block["vector"], block.num_rows).T)
        extremes = columns.min(axis=1), columns.max(axis=1)
        row, ids, labels = (block[c].to_numpy() for c in ("row", "vec_id", "label"))
        wanted = anchors["scores"].to_pylist() if windows else [None] * anchors.num_rows
        for at, label, anchor, scores in zip(anchors["row"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], anchors.num_rows), wanted):
            if not windows:
                left, got = vertical_scan(columns, extremes, anchor, np.flatnonzero((labels == label) & (row != at)), best(count))
                found += [(at, 0, ids[left[i]], got[i]) for i in highest(left, got, ids, count)]
                continue
            positives = np.array(scores)
            left, got = vertical_scan(columns, extremes, anchor, np.flatnonzero(labels != label), best_in_windows(positives, count))
            for place, positive in enumerate(positives):
                inside = (100 * got >= LEAST * positive) & (100 * got <= MOST * positive)
                rows, kept = left[inside], got[inside]
                found += [(at, place, ids[rows[i]], kept[i]) for i in highest(rows, kept, ids, count)]
    kinds = [("row", pa.int64()), ("place", pa.int32()), ("found_id", pa.int64()), ("score", pa.float64())]
    return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(kinds)})


def search(rows: DataFrame, anchors: DataFrame, count: int, windows: bool, sizes: tuple[int, int]) -> DataFrame:
    """``row`` and ``place`` of anchors with their ``count`` best ``found_id``, ``score`` and ``rank`` over all blocks."""
    n_blocks, n_groups = sizes
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = rows.withColumn("block", place(n_blocks)).withColumn("group", every(n_groups))
    groups = anchors.withColumn("group", place(n_groups)).withColumn("block", every(n_blocks))
    key = ["dims", "block", "group"]
    found = blocks.groupBy(*key).cogroup(groups.groupBy(*key)).applyInArrow(
        lambda block, group: scan_block(block, group, count, windows), "row long, place int, found_id long, score double"
    )
    ranked = Window.partitionBy("row", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores (inner products with the anchor).

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``.  An
    anchor's positives are the ``positives`` best other rows of its label; each
    gets the ``negatives`` best rows of other labels that score ``LEAST`` to
    ``MOST`` percent as high as it does.  Ties go to the smaller id.  Rows with a
    NULL label or id, or with a vector that is NULL, empty, or has a NULL or
    infinite component, take no part.  Vectors meet only vectors of their own
    length.  Repeated ids are rows of their own.  Positives without negatives,
    and so empty tables, give no rows.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        vector.alias("vector"), F.size(vector).alias("dims"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = scratch.write(rows.where("vec_id is not null and label is not null and dims > 0").where(finite), "rows")
    anchors = rows.where("anchor").drop("anchor", "vec_id")
    sizes = -(-rows.count() // BLOCK_ROWS) or 1, -(-anchors.count() // GROUP_ANCHORS) or 1
    rows = rows.drop("anchor")
    pairs = scratch.write(search(rows, anchors, positives, False, sizes), "positives")
    scores = pairs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))  # at most `positives`
    found = search(rows, scratch.write(anchors.join(scores, "row"), "anchors"), negatives, True, sizes)
    named = pairs.select("row", (F.col("rank") - 1).alias("place"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    answered = found.join(named, ["row", "place"]).join(rows.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return answered.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
