"""Every collision of a vehicle, also several in one day or one across midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import present

QUIET_MS = 60_000  # a longer pause between impact frames separates collisions
APPROACH_MS = (-10_000, -900)  # before the collision's first impact frame


def vehicle_collisions(frames: DataFrame, anchors: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per collision: its first and last impact frame, top speed before it, and how many crash reports cover it.

    ``anchors`` has the first impact of every vehicle-day.  Impact frames are few,
    so ordering them per vehicle is cheap; the speed samples meet their collision
    by vehicle and time slot, so a vehicle with many collisions isn't compared
    with all of its telemetry.
    """
    impacts = frames.where("impctevntsts = 1").select("vin", "ts").distinct()
    order = Window.partitionBy("vin").orderBy("ts")
    new = F.coalesce(F.col("ts") - F.lag("ts").over(order) > QUIET_MS, F.lit(True)).cast("long")
    numbered = impacts.withColumn("new", new).withColumn("number", F.sum("new").over(order))
    collisions = numbered.groupBy("vin", "number").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_frames")).drop("number")

    low, high = APPROACH_MS
    slot = lambda ts: F.floor(ts / (high - low))
    slots = F.explode(F.sequence(slot(F.col("start_ts") + low), slot(F.col("start_ts") + high)))
    wanted = collisions.select("vin", "start_ts", slots.alias("slot"))
    samples = frames.where(present(F.col("vehspd"), True)).select("vin", "ts", "seq", "vehspd", slot(F.col("ts")).alias("slot"))
    near = samples.join(wanted, ["vin", "slot"]).where(F.col("ts").between(F.col("start_ts") + low, F.col("start_ts") + high))
    merged = near.groupBy("vin", "start_ts", "ts").agg(F.max_by("vehspd", "seq").alias("vehspd")).where(F.col("vehspd") != cfg.sentinel)
    speeds = merged.groupBy("vin", "start_ts").agg(F.max(F.abs("vehspd")).alias("max_speed"))

    covered = collisions.select("vin", "start_ts", "end_ts").join(anchors.select("vin", "t0"), "vin").where(F.col("t0").between(F.col("start_ts"), F.col("end_ts")))
    reports = covered.groupBy("vin", "start_ts").agg(F.count("*").alias("n_reports"))
    found = collisions.join(speeds, ["vin", "start_ts"], "left").join(reports, ["vin", "start_ts"], "left")
    return found.select("vin", "start_ts", "end_ts", "n_frames", "max_speed", F.coalesce("n_reports", F.lit(0).cast("long")).alias("n_reports"))
