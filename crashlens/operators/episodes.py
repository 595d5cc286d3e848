"""First impacts, crash episodes and per-timestamp frame merging.

A crash is keyed by ``(vin, crash_date)``.  Its anchor ``t0`` is the earliest
frame flagged as an impact on that vehicle-day; the episode is every frame of
the same vehicle-day from 600 s before to 60 s after ``t0``.  Telemetry often
carries several partial rows per timestamp; ``merge_frames`` folds them into
one frame per timestamp, keeping the latest (by ingest ``seq``) non-missing
value of each signal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from crashlens.config import DEFAULT_CONFIG, CrashConfig, Range
from crashlens.functions.series import is_fractional, present, valid
from crashlens.operators.plan_utils import materialize
from crashlens.schema import KEY, SIGNAL_TYPES


CRASHES_PER_TASK = 200  # when frames are merged


def first_impact(frames: DataFrame) -> DataFrame:
    """One row per vehicle-day with an impact: ``t0`` and the anchor frame's identity.

    The anchor frame is the impact frame at ``t0`` with the largest ``seq``.
    Only impact rows are read (the filter reaches the Parquet scan) and the
    aggregate is combined map-side, so the shuffle carries one partial row per
    key and task.
    """
    impacts = frames.where(F.col("impctevntsts") == 1)
    return impacts.groupBy(*KEY).agg(
        F.min("ts").alias("t0"),
        F.min_by(
            F.struct("seq", "warning_id", "vid", "impctevntsts_ts"),
            F.struct(F.col("ts"), (-F.col("seq")).alias("neg_seq")),
        ).alias("anchor"),
        F.count(F.lit(1)).alias("n_impact_rows"),
    ).select(
        *KEY,
        "t0",
        F.col("anchor.seq").alias("seq"),
        F.col("anchor.warning_id").alias("warning_id"),
        F.col("anchor.vid").alias("vid"),
        F.col("anchor.impctevntsts_ts").alias("impctevntsts_ts"),
        "n_impact_rows",
    )


def anchor_conflicts(anchors: DataFrame) -> DataFrame:
    """Anchors whose reported impact time differs from the frame time by more than 0.1 ms."""
    diff = F.col("impctevntsts_ts") - F.col("t0")
    return anchors.where(F.col("impctevntsts_ts").isNotNull() & (F.abs(diff) > 0.1)).select(
        *KEY, "t0", "impctevntsts_ts", diff.alias("diff_ms")
    )


def crash_anchors(frames: DataFrame) -> DataFrame:
    """First impacts computed once into the shared checkpoint folder (one small row per crash)."""
    return materialize(first_impact(frames), "crash_anchors")


def episode_rows(
    frames: DataFrame, anchors: DataFrame | None = None, cfg: CrashConfig = DEFAULT_CONFIG, span: Range | None = None
) -> DataFrame:
    """Every telemetry row inside its vehicle-day's episode, or within ``span`` of the impact, with ``t0`` and ``dt``.

    The anchors (one row per crash) are written once, so Spark knows their size
    when it picks the join.  While they fit its broadcast threshold, the telemetry
    is filtered where it is read; otherwise both sides meet on the crash key, by
    which the following aggregates are grouped anyway.
    """
    if anchors is None:
        anchors = crash_anchors(frames)
    lo, hi = span or cfg.episode
    rows = frames.join(anchors.select(*KEY, "t0"), on=KEY).where(F.col("ts").between(F.col("t0") + lo, F.col("t0") + hi))
    return rows.withColumn("dt", F.col("ts") - F.col("t0"))


def crash_episodes(frames: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Episode membership of every telemetry row: ``seq, vin, crash_date, ts, t0, dt``."""
    return episode_rows(frames, cfg=cfg).select("seq", *KEY, "ts", "t0", "dt")


def merge_frames(rows: DataFrame, text: bool = True, crashes: int = 0) -> DataFrame:
    """Fold episode rows sharing a timestamp into one frame.

    Each signal takes, among the rows whose value is neither NULL nor NaN,
    the value of the row with the largest ``seq`` (the sentinel counts as a
    value).  Fault-code text is split on ``/`` and united into a sorted,
    distinct ``dtc_parts`` array.

    Each row is shuffled once, as it is, to its crash, where the rows are sorted and
    every timestamp is folded in turn.  The result stays partitioned by
    crash, so what is worked out per crash needs no further shuffle.  Without
    ``text`` only the numeric signals are merged.

    Sorting wide rows takes many times the bytes they are shuffled with, and Spark joins
    partitions by those bytes.  So once there are ``crashes`` enough for every core, their
    number fixes the number of tasks, and each sorts its rows in memory however long the
    history is.
    """
    group = [*KEY, "ts", "t0"]
    in_order = Window.partitionBy(*group).orderBy("seq")
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def latest_present(name: str) -> Column:
        keep = present(F.col(name), is_fractional(name))
        return F.last(F.when(keep, F.col(name)), ignorenulls=True).over(every).alias(name)

    signals = [latest_present(n) for n, t in SIGNAL_TYPES.items() if text or not isinstance(t, T.StringType)]
    if text:
        parts = F.flatten(F.collect_set(F.split(F.col("dtc_code"), "/")).over(every))
        signals = [F.count(F.lit(1)).over(every).alias("n_rows"), *signals, F.array_remove(F.array_sort(F.array_distinct(parts)), "").alias("dtc_parts")]
    tasks = crashes // CRASHES_PER_TASK
    cores = rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.repartition(tasks, *KEY) if tasks > cores else rows.repartition(*KEY)
    folded = dealt.select(*group, *signals, F.row_number().over(in_order).alias("_row")).where("_row = 1").drop("_row")
    return folded.withColumn("dt", F.col("ts") - F.col("t0"))


def merged_episodes(
    frames: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG, anchors: DataFrame | None = None,
    ranges: tuple[Range, ...] = (), text: bool = True,
) -> DataFrame:
    """Merged episode frames, the common input of every per-crash diagnostic.

    A diagnostic that looks only at some ``ranges`` gets the frames from the
    first to the last of them, the impact frame included, so no crash is lost.
    """
    span = (min(0, *(lo for lo, _ in ranges)), max(0, *(hi for _, hi in ranges))) if ranges else None
    if anchors is None:
        anchors = crash_anchors(frames)
    return merge_frames(episode_rows(frames, anchors, cfg, span), text, anchors.count())


def valid_samples(frames: DataFrame, column: str, sentinel: float = DEFAULT_CONFIG.sentinel) -> DataFrame:
    """Frames whose ``column`` holds a usable reading (numbers: not NULL, NaN or the sentinel; text: not NULL)."""
    return frames.where(valid(column, sentinel))


def complete_frames(frames: DataFrame, columns: list[str]) -> DataFrame:
    """Frames with every listed column present, one per crash and timestamp (the largest ``seq`` kept).

    The de-duplication is an aggregate on the frame key, combined map-side.
    """
    kept = frames.dropna(subset=columns)
    best = F.max_by(F.struct(*kept.columns), F.col("seq")).alias("frame")
    return kept.groupBy(*KEY, "ts").agg(best).select("frame.*")
