"""Feature whitening, two-centroid k-means and nearest-centroid assignment."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F


def complete_points(points: DataFrame, dims: int = 3) -> DataFrame:
    """Points whose features are exactly ``dims`` non-NULL, non-NaN numbers."""
    ok = (F.size("features") == dims) & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    return points.where(F.col("features").isNotNull() & ok)


def feature_scales(points: DataFrame, dims: int = 3) -> list[float]:
    """Population standard deviation of each dimension (a zero deviation becomes 1, leaving it unchanged).

    A single aggregate row of ``dims`` numbers is returned to the driver.
    """
    row = points.agg(*[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(dims)]).first()
    scales = []
    for i in range(dims):
        s = row[f"s{i}"]
        scales.append(1.0 if s is None or s == 0 else float(s))
    return scales


def whiten(points: DataFrame, scales: list[float], col: str = "features") -> Column:
    """Features divided element-wise by the scales, without centring."""
    return F.transform(F.col(col), lambda x, i: x / F.element_at(F.array(*[F.lit(s) for s in scales]), i + 1))


def whiten_features(points: DataFrame, dims: int = 3) -> DataFrame:
    kept = complete_points(points, dims)
    scales = feature_scales(kept, dims)
    return kept.select("point_id", whiten(kept, scales).alias("whitened"))


def fit_centroids(
    whitened: DataFrame, k: int = 2, col: str = "whitened", seeds: tuple[int, ...] = (1, 2, 3, 4, 5), max_iter: int = 100
) -> list[list[float]]:
    """Fit ``k`` centroids with MLlib k-means (k-means|| start), keeping the lowest-cost of several seeds.

    Iteration runs to a tight tolerance so each centroid is the mean of the
    points nearest it.  Only the ``k`` centroids reach the driver.
    """
    data = whitened.select(array_to_vector(col).alias("v")).cache()
    best, best_cost = None, None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-12, featuresCol="v", initMode="k-means||").fit(data)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    data.unpersist()
    return [[float(x) for x in c] for c in best.clusterCenters()]


def nearest_centroid(vec: Column, centroids: list[list[float]]) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid; an exact tie goes to the lower number."""
    cands = []
    for i, c in enumerate(centroids):
        sq = F.aggregate(
            F.zip_with(vec, F.array(*[F.lit(x) for x in c]), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
        cands.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*cands))


def assign_clusters(points: DataFrame, centroids: list[list[float]], col: str = "whitened", key: list[str] | None = None) -> DataFrame:
    key = key or ["point_id"]
    best = nearest_centroid(F.col(col), centroids)
    return points.select(*key, best["cluster"].cast("int").alias("cluster"), best["distance"].alias("distance"))


def centroid_table(spark, points: DataFrame, centroids: list[list[float]], col: str = "whitened") -> DataFrame:
    """One row per centroid with the number of points nearest to it."""
    assigned = assign_clusters(points, centroids, col)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    rows = [(i, c) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(rows, "centroid_no int, centroid array<double>")
    return table.join(counts, table["centroid_no"] == counts["cluster"], "left").select(
        "centroid_no", "centroid", F.coalesce(F.col("n_points"), F.lit(0)).cast("long").alias("n_points")
    )
