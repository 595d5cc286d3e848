"""Order analytics and clustering on small invented inputs."""

from __future__ import annotations

import datetime as dt
import itertools
import math

from pyspark.sql import functions as F

from crashlens.operators import clustering, orders


def test_whole_days_are_elapsed_days(spark):
    prices = spark.createDataFrame([("apple", 2.0, "r")], "fruit string, price double, region string")
    o = spark.createDataFrame([
        (1, dt.datetime(2021, 1, 1, 23), "apple", "ann", 1),
        (2, dt.datetime(2021, 1, 2, 1), "apple", "ann", None),
        (3, dt.datetime(2021, 1, 2, 1), "apple", "ann", 3),
        (4, dt.datetime(2021, 3, 5, 1), "Apple", "ann", 3),
        (5, dt.datetime(2021, 3, 5, 2), "apple", "ann", 3),
    ], "order_id long, time timestamp_ntz, fruit string, name string, kilogram long")
    priced = orders.priced_orders(o, prices)
    gaps = {r.order_id: r.repurchase_cycle for r in orders.repurchase_cycle(priced).collect()}
    assert gaps == {2: 0, 3: 0, 5: 62}
    rfm = orders.customer_rfm(priced, F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz")).first()
    assert (rfm.frequency, rfm.monetary, rfm.recency) == (4, 14.0, 301)


def test_cluster_assignment_tie_goes_to_first(spark):
    pts = spark.createDataFrame([(1, [1.75, 1.75, 1.75]), (2, [0.0, 0.0, 0.0])], "point_id long, whitened array<double>")
    got = {r.point_id: (r.cluster, r.distance) for r in clustering.assign_clusters(pts, [[1.0] * 3, [2.5] * 3]).collect()}
    assert got[1][0] == 0 and math.isclose(got[1][1], math.sqrt(3 * 0.75 ** 2))
    assert got[2][0] == 0


def test_kmeans_matches_brute_force_optimum(spark):
    points = [[0.1, 0.2, 0.0], [0.0, 0.1, 0.2], [0.2, 0.0, 0.1], [0.1, 0.1, 0.1],
              [3.1, 3.0, 2.9], [2.9, 3.2, 3.0], [3.0, 2.8, 3.1], [5.0, 5.0, 5.0]]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "point_id long, whitened array<double>")
    centroids = clustering.fit_centroids(df)

    def sse(groups):
        total = 0.0
        for g in groups:
            if not g:
                continue
            mean = [sum(p[j] for p in g) / len(g) for j in range(3)]
            total += sum(sum((p[j] - mean[j]) ** 2 for j in range(3)) for p in g)
        return total

    best = min(sse([[p for p, b in zip(points, mask) if b], [p for p, b in zip(points, mask) if not b]])
               for mask in itertools.product([0, 1], repeat=len(points)))
    assigned = [[], []]
    for p in points:
        d = [sum((p[j] - c[j]) ** 2 for j in range(3)) for c in centroids]
        assigned[0 if d[0] <= d[1] else 1].append(p)
    assert sse(assigned) <= best * 1.01 + 1e-12
    for c, g in zip(centroids, assigned):
        mean = [sum(p[j] for p in g) / len(g) for j in range(3)]
        assert all(abs(c[j] - mean[j]) < 1e-3 for j in range(3))


def test_whitening_skips_incomplete_points_and_keeps_constant_dimension(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 5.0]), (2, [3.0, 2.0, 5.0]), (3, [1.0, None, 1.0]), (4, [1.0, 2.0]),
                                (5, [float("nan"), 1.0, 1.0])], "point_id long, features array<double>")
    got = {r.point_id: r.whitened for r in clustering.whiten_features(df).collect()}
    assert sorted(got) == [1, 2]
    assert got[1] == [1.0, 2.0, 5.0] and got[2] == [3.0, 2.0, 5.0]
