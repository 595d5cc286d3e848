"""Mined negatives against a full comparison of all rows."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from crashlens.llm import hard_negatives


def expected(rows, anchors) -> collections.Counter:
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and abs(x) < float("inf") for x in r[2])]
    found = collections.Counter()
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for n, (i, y, v) in enumerate(rows) if n != at and len(v) == len(vector))
        for positive, pid in [(-s, i) for s, i, y in scored if y == label][:5]:
            inside = [(i, -s) for s, i, y in scored if y != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            found.update((anchor, pid, rank, i, positive, s) for rank, (i, s) in enumerate(inside, 1))
    return found


@pytest.mark.parametrize("dims", [3, 20])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, dims):
    # Small blocks, so that results are merged; few distinct values, so that scores tie.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 10)
    pick = random.Random(dims)
    rows = [(i, pick.randint(0, 3), [float(pick.randint(-3, 6)) for _ in range(dims)]) for i in range(400)]
    rows += [(400, 1, None), (401, None, rows[0][2]), (None, 1, rows[0][2]), (402, 1, []), (403, 1, [None] * dims), (404, 2, [float("nan")] * dims), (405, 2, [1.0]), (406, 1, [1.0]), (7, 1, rows[7][2])]
    anchors = [*range(0, 400, 9), 7, 405, 406]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, row int, dims string")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id").isin(anchors)).collect()
    assert collections.Counter(map(tuple, got)) == expected(rows, anchors) and got


def test_an_empty_table_gives_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") > 0).count() == 0
