"""Fleet-level results over all crashes: severity, impact sectors, check failures, signal coverage, assist use and chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import at_anchor, valid
from crashlens.operators import motion, safety
from crashlens.operators.summary import summarize
from crashlens.schema import KEY, SIGNAL_TYPES


def _model_at_impact():
    return at_anchor("vehicle_model").alias("model_at_impact")


def impact_severity_quantiles(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of impact magnitude per vehicle model.

    ``percentile_approx`` keeps a bounded summary per model and task, so a
    model with a third of all crashes is reduced before the shuffle; the rank
    error is at most ``1 / accuracy`` of the model's sample count.
    """
    wide = motion.derive_peak(summarize(merged, [*motion.peak_aggs(cfg), _model_at_impact()]), cfg)
    samples = wide.select(F.col("model_at_impact").alias("vehicle_model"), "magnitude").where(
        F.col("magnitude").isNotNull()
    )
    q = samples.groupBy("vehicle_model").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.percentile_approx("magnitude", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("vehicle_model", "n_episodes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def impact_direction_distribution(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Crash counts per vehicle model and impact sector, with each sector's share of the model."""
    wide = motion.derive_peak(summarize(merged, [*motion.peak_aggs(cfg), _model_at_impact()]), cfg)
    peaks = wide.select(F.col("model_at_impact").alias("vehicle_model"), *motion.PEAK_COLUMNS)
    doa = peaks.select(
        "vehicle_model",
        motion.impact_direction_column(F.col("peak_lon"), F.col("peak_lat"), F.col("magnitude"), cfg).alias("doa"),
    )
    counts = doa.groupBy("vehicle_model", "doa").agg(F.count(F.lit(1)).alias("n_episodes"))
    # At most nine sectors per model, so the per-model window is tiny.
    total = F.sum("n_episodes").over(Window.partitionBy("vehicle_model"))
    return counts.withColumn("share", F.col("n_episodes") / total)


CHECK_NAMES = [
    "driver_window", "passenger_window", "rear_left_window", "rear_right_window",
    "hazard_lights", "high_voltage", "insulation", "front_motor", "rear_motor", "tires",
]


def derive_post_checks(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """1/0/NULL verdict of every post-crash safety check (1 = passed), as ``check_<name>`` columns."""
    df = safety.derive_tires(safety.derive_motors(df, cfg), cfg)
    verdicts = {
        "driver_window": safety.window_ok(F.col("window_driver"), cfg),
        "passenger_window": safety.window_ok(F.col("window_passenger"), cfg),
        "rear_left_window": safety.window_ok(F.col("window_rear_left"), cfg),
        "rear_right_window": safety.window_ok(F.col("window_rear_right"), cfg),
        "hazard_lights": safety.hazard_ok(F.col("hazard_max_state"), cfg),
        "high_voltage": safety.high_voltage_ok(F.col("hv_state"), cfg),
        "insulation": safety.insulation_ok(F.col("insulation_min"), cfg),
        "front_motor": F.col("front_motor_discharged"),
        "rear_motor": F.col("rear_motor_discharged"),
        "tires": F.forall("post_tires", lambda t: t["status"] == "ok").cast("int"),
    }
    return df.withColumns({f"check_{n}": v for n, v in verdicts.items()})


POST_CHECK_AGGS = (
    safety.window_aggs, safety.hazard_aggs, safety.high_voltage_aggs, safety.insulation_aggs,
    safety.motor_aggs, safety.tire_aggs,
)


def safety_check_failure_rates(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle model and post-crash check: crashes where it was evaluated and where it failed."""
    aggs = [a for f in POST_CHECK_AGGS for a in f(cfg)]
    wide = derive_post_checks(summarize(merged, [*aggs, _model_at_impact()]), cfg)
    checks = F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"check_{n}").alias("verdict")) for n in CHECK_NAMES])
    rows = wide.select(F.col("model_at_impact").alias("vehicle_model"), F.inline(checks))
    return rows.groupBy("vehicle_model", "check").agg(
        F.count("verdict").alias("n_evaluated"),
        F.count_if(F.col("verdict") == 0).alias("n_failed"),
    )


# Measured signals: all numbers but the impact flag and its clock.
COVERED_SIGNALS = [n for n, t in SIGNAL_TYPES.items() if isinstance(t, (T.DoubleType, T.IntegerType)) and n != "impctevntsts"]


def signal_coverage(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle model and signal: how many crashes and frames have a reading, none, or the missing-value marker.

    Frames are counted per crash first, so only one row per crash is spread over the signals.
    """
    counts = [F.count(F.lit(1)).alias("n_frames")]
    for name in COVERED_SIGNALS:
        counts += [F.count_if(valid(name, cfg.sentinel)).alias(f"{name}_valid"), F.count_if(F.col(name) == cfg.sentinel).alias(f"{name}_sentinel")]
    wide = summarize(merged, [*motion.vehicle_facts_aggs(cfg), *counts])
    signals = F.array(*[
        F.struct(F.lit(n).alias("signal"), F.col(f"{n}_valid").alias("n_valid"), F.col(f"{n}_sentinel").alias("n_sentinel")) for n in COVERED_SIGNALS
    ])
    rows = wide.select(F.col("basic_vehicle_model").alias("vehicle_model"), "n_frames", F.inline(signals))
    return rows.groupBy("vehicle_model", "signal").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_if(F.col("n_valid") == 0).alias("n_silent"),
        *[F.sum(c).alias(c) for c in ("n_frames", "n_valid", "n_sentinel")],
    )


def assist_involvement(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per software version and driver-assist feature: crashes with it active before or at the impact, or without a collision warning."""
    at_impact = [at_anchor(signal).alias(f"{name}_code") for name, (signal, _, _) in motion.ASSIST_RUNS.items()]
    wide = motion.derive_driver_assist(summarize(merged, [*motion.driver_assist_aggs(cfg), *at_impact, at_anchor("soft_version").alias("soft_version")]), cfg)
    features = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"{name}_start").isNotNull().alias("active"), F.col(f"{name}_code").between(lo, hi).alias("at_impact"))
        for name, (_, lo, hi) in motion.ASSIST_RUNS.items()
    ])
    rows = wide.select("soft_version", "fcw_status", F.inline(features))
    return rows.groupBy("soft_version", "feature").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_if("active").alias("n_active"),
        F.count_if("at_impact").alias("n_at_impact"),
        F.count_if(F.col("active") & (F.col("fcw_status") == 0)).alias("n_unwarned"),
    )


def chart_series(merged: DataFrame, signals: list[str], cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid sample of the given numeric signals over the merged frames: ``signal, ts, dt, value``."""
    samples = F.array(*[F.struct(F.lit(n).alias("signal"), F.when(valid(n, cfg.sentinel), F.col(n)).cast("double").alias("value")) for n in signals])
    none = F.array().cast("array<struct<signal:string,value:double>>")
    return merged.select(*KEY, "ts", "dt", F.inline(samples if signals else none)).where("value IS NOT NULL").select(*KEY, "signal", "ts", "dt", "value")
