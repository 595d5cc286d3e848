"""Produce-order analytics: priced orders, calendar fields, monthly totals, RFM and repurchase gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


DAY_MICROS = 86_400 * 1_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (23:00 -> 01:00 is 0)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(DAY_MICROS)).cast("long")


def priced_orders(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders whose fruit has a price (exact text match), with ``amount = kilogram * price``."""
    joined = orders.join(prices.select("fruit", "price"), on="fruit", how="inner")
    return joined.select(
        "order_id", "time", "fruit", "name", "kilogram", "price",
        (F.col("kilogram") * F.col("price")).alias("amount"),
    )


def order_calendar(priced: DataFrame) -> DataFrame:
    """Calendar fields of the stored local time, and the ``yyyyMM`` month label."""
    return priced.select(
        "order_id",
        F.year("time").alias("year"),
        F.month("time").alias("month"),
        F.concat(F.lpad(F.year("time").cast("string"), 4, "0"), F.lpad(F.month("time").cast("string"), 2, "0")).alias("year_month"),
    )


def _with_month(priced: DataFrame) -> DataFrame:
    label = F.concat(F.lpad(F.year("time").cast("string"), 4, "0"), F.lpad(F.month("time").cast("string"), 2, "0"))
    return priced.withColumn("year_month", label)


def monthly_volume(priced: DataFrame) -> DataFrame:
    return _with_month(priced).groupBy("year_month").agg(F.coalesce(F.sum("kilogram"), F.lit(0)).cast("long").alias("kilogram"))


def monthly_revenue(priced: DataFrame) -> DataFrame:
    """Monthly amount rounded half away from zero to 2 places."""
    total = F.coalesce(F.sum("amount"), F.lit(0.0))
    return _with_month(priced).groupBy("year_month").agg(F.round(total, 2).cast("double").alias("amount"))


def customer_rfm(priced: DataFrame, as_of: Column) -> DataFrame:
    """Per customer: priced order count, total amount and whole days since the last order."""
    return priced.groupBy("name").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("monetary"),
        whole_days(F.max("time"), as_of).alias("recency"),
    )


def repurchase_cycle(priced: DataFrame, bucket: str = "day") -> DataFrame:
    """Whole days since the same customer's previous order (ordered by time, then order id).

    A few customers place a large share of all orders, so a window over the
    customer alone would put such a customer in one task.  The window is
    instead partitioned by customer and time bucket; the first order of each
    bucket takes its predecessor from the previous non-empty bucket's last
    order, found by a window over one summary row per customer and bucket.
    """
    orders = priced.select("order_id", "name", "time").withColumn("bucket", F.date_trunc(bucket, "time"))
    order = [F.col("time"), F.col("order_id")]
    within_bucket = Window.partitionBy("name", "bucket").orderBy(*order)
    ranked = orders.withColumn("prev", F.lag(F.struct("time", "order_id")).over(within_bucket))
    last_of_bucket = orders.groupBy("name", "bucket").agg(F.max(F.struct("time", "order_id")).alias("last"))
    carried = last_of_bucket.withColumn(
        "carry", F.lag("last").over(Window.partitionBy("name").orderBy("bucket"))
    ).select("name", "bucket", "carry")
    joined = ranked.join(carried, on=["name", "bucket"], how="left")
    prev = F.coalesce(F.col("prev"), F.col("carry"))
    return joined.where(prev.isNotNull()).select(
        "order_id", "name", "time",
        prev["time"].alias("prev_time"),
        whole_days(prev["time"], F.col("time")).alias("repurchase_cycle"),
    )
