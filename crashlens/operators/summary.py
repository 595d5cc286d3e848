"""One aggregation pass over an episode's merged frames.

Every diagnostic contributes aggregate columns (evaluated inside a single
``groupBy(vin, crash_date)``) and derived columns (evaluated on the one
resulting row per crash).  A report that needs forty diagnostics therefore
still reads and shuffles the merged frames once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.schema import KEY


def summarize(merged: DataFrame, aggs: list[Column]) -> DataFrame:
    """One row per crash with the given aggregates and ``t0``.

    Grouping on the crash key alone (``t0`` is constant per key) leaves the
    result hash-partitioned by ``(vin, crash_date)``, so later per-crash
    groupings and joins on that key reuse the partitioning without a shuffle.
    """
    return merged.groupBy(*KEY).agg(F.min("t0").alias("t0"), *aggs)
