"""Plan-level properties: no Python UDFs, bounded shuffles, and results independent of input layout."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.operators import episodes, motion, safety
from crashlens.plans import crashes
from crashlens.sources.tables import read_frames
from tests.conftest import data_root


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_diagnostics_use_no_python_and_few_shuffles(spark):
    tables = os.path.join(data_root(), "sf0.01")
    for job in (crashes.vehicle_facts, crashes.driving_style, crashes.tire_health, crashes.dtc_enrich):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
        # Merge (two partial aggregates) and the per-crash aggregate; the fault
        # branch adds the mapping dedupe.
        assert plan.count("Exchange hashpartitioning") <= 4, plan


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    tables = os.path.join(data_root(), "sf0.01")
    frames = read_frames(spark, tables)
    shuffled = frames.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    for op in (motion.pre_crash_snapshot, motion.driver_assist_activity, safety.tire_health, safety.door_status):
        a = sorted(tuple(r) for r in op(episodes.merged_episodes(frames)).collect())
        b = sorted(tuple(r) for r in op(episodes.merged_episodes(shuffled)).collect())
        assert a == b, op.__name__
