"""Fleet percentiles of every signal for any range of dates, from one stored summary per signal and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.functions.series import is_fractional, valid
from crashlens.schema import SIGNAL_TYPES

SUMMARY_SIZE = 1000  # entries of a KLL sketch; ranks are then off by about 0.3 % of the values
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SIGNALS = [name for name in SIGNAL_TYPES if is_fractional(name)]


def daily_summaries(frames: DataFrame) -> DataFrame:
    """``crash_date``, ``day``, ``signal`` and ``summary`` of the day's valid samples; rows without a calendar date are skipped.

    Every task summarises its own rows first, so a day with many rows sends no more than others.
    """
    date = F.col("crash_date")
    day = F.when(date.between(10000101, 99991231), F.try_to_date(date.cast("string"), "yyyyMMdd"))
    sketches = [F.kll_sketch_agg_double(F.when(valid(name), F.col(name)), SUMMARY_SIZE).alias(name) for name in SIGNALS]
    days = frames.groupBy("crash_date").agg(*sketches).withColumn("day", day).where("day is not null")
    return days.unpivot(["crash_date", "day"], SIGNALS, "signal", "summary")


def _percentiles(summaries: DataFrame, parts: Column, *keys: str) -> DataFrame:
    """Count and percentiles of the values behind the summaries ``parts``."""
    listed = summaries.select(*keys, parts.alias("parts")).where(F.size("parts") > 0)
    others = F.slice("parts", F.lit(2), F.size("parts"))
    merged = listed.select(*keys, F.aggregate(others, F.element_at("parts", 1), F.kll_sketch_merge_double).alias("merged"))
    counted = merged.withColumn("n_values", F.kll_sketch_get_n_double("merged")).where("n_values > 0")
    return counted.select(*keys, "n_values", *[F.kll_sketch_get_quantile_double("merged", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def rolling_percentiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each signal and date, the percentiles over the ``days`` calendar days that end with it."""
    recent = Window.partitionBy("signal").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return _percentiles(summaries.withColumnRenamed("crash_date", "last_date"), F.collect_list("summary").over(recent), "signal", "last_date")


def range_percentiles(summaries: DataFrame, first_date: int, last_date: int) -> DataFrame:
    """Each signal's percentiles from ``first_date`` to ``last_date``, both included."""
    chosen = summaries.where(F.col("crash_date").between(first_date, last_date))
    return _percentiles(chosen.groupBy("signal").agg(F.collect_list("summary").alias("found")), F.col("found"), "signal")
