"""Order analytics and point clustering jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.operators import clustering, orders
from crashlens.operators.motion import derive_peak, peak_aggs, pre_crash_extremes_aggs
from crashlens.operators.publish import write_snapshot
from crashlens.operators.summary import summarize
from crashlens.operators.episodes import merged_episodes
from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.schema import KEY
from crashlens.sources.tables import read_frames, read_table

AS_OF = _dt.datetime(2022, 1, 1)
GIVEN_CENTROIDS = [[1.0, 1.0, 1.0], [2.5, 2.5, 2.5]]


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.priced_orders(read_table(spark, tables_dir, "produce_orders"), read_table(spark, tables_dir, "produce_prices"))


def order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced order with its amount."""
    return _priced(spark, tables_dir)


def order_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and yyyyMM label of every priced order."""
    return orders.order_calendar(_priced(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity sold per month."""
    return orders.monthly_volume(_priced(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amounts per month, rounded to cents."""
    return orders.monthly_revenue(_priced(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Order count, total amount and days since the last order per customer."""
    return orders.customer_rfm(_priced(spark, tables_dir), F.lit(as_of).cast("timestamp_ntz"))


def repurchase_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the same customer's previous order, for every repeat order."""
    return orders.repurchase_cycle(_priced(spark, tables_dir))


def order_analytics(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The whole order study: each result written as its own table; returns the customer metrics.

    The priced orders are materialised once and every result reads them.
    """
    priced = write_snapshot(_priced(spark, tables_dir), "priced_orders")
    write_snapshot(orders.order_calendar(priced), "order_calendar")
    write_snapshot(orders.monthly_volume(priced), "monthly_volume")
    write_snapshot(orders.monthly_revenue(priced), "monthly_revenue")
    write_snapshot(orders.repurchase_cycle(priced), "repurchase_cycle")
    return write_snapshot(orders.customer_rfm(priced, F.lit(as_of).cast("timestamp_ntz")), "customer_rfm")


# ---------------------------------------------------------------- clustering

def _whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering.whiten_features(read_table(spark, tables_dir, "cluster_points"))


def whiten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points scaled per dimension by the population standard deviation."""
    return _whitened(spark, tables_dir)


def kmeans_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two centroids fitted to the whitened points, stored for later assignment."""
    points = write_snapshot(_whitened(spark, tables_dir), "whitened_points")
    centroids = clustering.fit_centroids(points)
    return write_snapshot(clustering.centroid_table(spark, points, centroids), "centroids")


def cluster_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of the two given centroids for every whitened point."""
    return clustering.assign_clusters(_whitened(spark, tables_dir), GIVEN_CENTROIDS)


def point_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten, fit and keep two centroids, and write the labelled points."""
    points = write_snapshot(_whitened(spark, tables_dir), "whitened_points")
    centroids = clustering.fit_centroids(points)
    write_snapshot(clustering.centroid_table(spark, points, centroids), "centroids")
    return write_snapshot(clustering.assign_clusters(points, centroids), "labelled_points")


def crash_feature_clusters(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two severity clusters of crashes by top speed, impact magnitude and braking deceleration."""
    merged = merged_episodes(read_frames(spark, tables_dir), cfg)
    wide = derive_peak(summarize(merged, [*pre_crash_extremes_aggs(cfg), *peak_aggs(cfg)]), cfg)
    feats = wide.select(
        *KEY, F.array(F.col("prev_max_speed"), F.col("magnitude"), F.abs(F.col("prev_min_lonaccr"))).alias("features")
    )
    kept = clustering.complete_points(feats)
    scales = clustering.feature_scales(kept)
    points = write_snapshot(kept.select(*KEY, clustering.whiten(kept, scales).alias("whitened")), "crash_features")
    centroids = clustering.fit_centroids(points)
    return clustering.assign_clusters(points, centroids, key=KEY)
