"""Per-crash jobs over the telemetry: episodes, diagnostics and fault codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import is_numeric
from crashlens.functions.text import iso_time_utc8
from crashlens.operators import collisions, distortion, episodes, faults, fleet, motion, percentiles, safety, similar, vin_repair
from crashlens.operators.plan_utils import materialize
from crashlens.operators.publish import write_snapshot
from crashlens.operators.report import failed_check_lists
from crashlens.schema import KEY, SIGNAL_TYPES
from crashlens.sources.tables import read_frames, read_table
from crashlens.sources.text_lists import SHOWN_SIGNALS, signal_names


def _merged(spark: SparkSession, tables_dir: str, cfg: CrashConfig) -> DataFrame:
    return episodes.merged_episodes(read_frames(spark, tables_dir), cfg)


def _mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dtc_mapping")


# ------------------------------------------------------------------ episodes

def first_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle-day's first impact frame and its identity."""
    return episodes.first_impact(read_frames(spark, tables_dir))


def anchor_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First impacts whose reported impact time disagrees with the frame time."""
    return episodes.anchor_conflicts(episodes.first_impact(read_frames(spark, tables_dir)))


def crash_episodes(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Telemetry rows from 600 s before to 60 s after each first impact."""
    return episodes.crash_episodes(read_frames(spark, tables_dir), cfg)


MERGED_COLUMNS = [
    "vin", "crash_date", "ts", "t0", "dt", "n_rows", "impctevntsts", "vehspd", "lonaccr",
    "brkpedlperct", "doordrvrsts", "vehicle_model", "dtc_parts",
]


def merge_frames(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """One merged frame per episode timestamp (identity, row count and the headline signals).

    ``crashlens.operators.episodes.merge_frames`` returns every merged signal.
    """
    return _merged(spark, tables_dir, cfg).select(*MERGED_COLUMNS)


def crash_time_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-impact time of each crash as ISO-8601 text in UTC+8."""
    anchors = episodes.first_impact(read_frames(spark, tables_dir))
    return anchors.select(*KEY, "t0", iso_time_utc8(F.col("t0")).alias("basic_crash_time"))


# --------------------------------------------------------------- diagnostics

def _diagnostic(op, *ranges: str, text: bool = False):
    """A job for one diagnostic, merging only the configured ``ranges`` and signals that it reads."""

    def job(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
        spans = tuple(getattr(cfg, name) for name in ranges)
        return op(episodes.merged_episodes(read_frames(spark, tables_dir), cfg, ranges=spans, text=text), cfg)

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


vehicle_facts = _diagnostic(motion.vehicle_facts, "snapshot", text=True)
pre_crash_extremes = _diagnostic(motion.pre_crash_extremes, "pre_window")
pre_crash_snapshot = _diagnostic(motion.pre_crash_snapshot, "snapshot")
pedal_behaviour = _diagnostic(motion.pedal_behaviour, "snapshot")
motion_status = _diagnostic(motion.motion_status, "snapshot")
seat_belt_status = _diagnostic(motion.seat_belt_status, "snapshot")
driving_style = _diagnostic(motion.driving_style, "style")
peak_acceleration = _diagnostic(motion.peak_acceleration)
impact_direction = _diagnostic(motion.impact_direction)
driver_assist_activity = _diagnostic(motion.driver_assist_activity, "snapshot", "assist_flags")
window_drop_check = _diagnostic(safety.window_drop_check, "post_window")
hazard_light_check = _diagnostic(safety.hazard_light_check, "around")
high_voltage_check = _diagnostic(safety.high_voltage_check, "post_window")
insulation_check = _diagnostic(safety.insulation_check, "around")
values_around_impact = _diagnostic(safety.values_around_impact, "around")
motor_discharge_check = _diagnostic(safety.motor_discharge_check, "around")
door_status = _diagnostic(safety.door_status, "doors")
door_status_groups = _diagnostic(safety.door_status_groups, "doors")
tire_pressure_loss = _diagnostic(safety.tire_pressure_loss)
driver_exit = _diagnostic(safety.driver_exit, "doors")
tire_health = _diagnostic(safety.tire_health, "pre_window", "post_window")
impact_severity_quantiles = _diagnostic(fleet.impact_severity_quantiles, text=True)
impact_direction_distribution = _diagnostic(fleet.impact_direction_distribution, text=True)
signal_coverage = _diagnostic(fleet.signal_coverage, text=True)
assist_involvement = _diagnostic(fleet.assist_involvement, "snapshot", "assist_flags", text=True)
safety_check_failure_rates = _diagnostic(fleet.safety_check_failure_rates, "pre_window", "post_window", "around", text=True)
dtc_union = _diagnostic(faults.dtc_union, "dtc_pre", "dtc_post", "pre_window", "post_window", text=True)


def report_chart_series(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Data of the reports' signal charts: every valid sample of the shown signals, written as the chart table."""
    numeric = [n for n in SIGNAL_TYPES if is_numeric(n)]
    shown = signal_names(read_table(spark, tables_dir, "recipient_lines"), SHOWN_SIGNALS, numeric)
    merged = episodes.merged_episodes(read_frames(spark, tables_dir), cfg, text=False)
    return write_snapshot(fleet.chart_series(merged, shown, cfg), "report_charts")


def marker_distortion(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report findings that depend on counting the missing-value marker as a measurement."""
    merged = _merged(spark, tables_dir, cfg).select(*KEY, "ts", "t0", "dt", *distortion.SIGNALS_READ)
    return distortion.marker_distortion(materialize(merged, "merged_episodes"), cfg)


def vehicle_collisions(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every collision of every vehicle, and how many crash reports cover it."""
    frames = read_frames(spark, tables_dir)
    return collisions.vehicle_collisions(frames, episodes.first_impact(frames), cfg)


def similar_crashes(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """The five earlier crashes whose speed ran most like each crash's around the impact."""
    frames = read_frames(spark, tables_dir)
    return similar.similar_crashes(episodes.merged_episodes(frames, cfg, ranges=(similar.AROUND_MS,), text=False))


def fleet_signal_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of every signal over the 30 days up to each date, from daily summaries that are stored on the way."""
    summaries = write_snapshot(percentiles.daily_summaries(read_frames(spark, tables_dir)), "signal_summaries")
    return percentiles.rolling_percentiles(summaries)


def typed_vin_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crashed vehicle that each hand-typed request means, up to one typing error."""
    vehicles = episodes.first_impact(read_frames(spark, tables_dir)).select(*KEY)
    return vin_repair.repair_vins(read_table(spark, tables_dir, "typed_requests"), vehicles)


# --------------------------------------------------------------- fault codes

def _with_mapping(op):
    def job(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
        return op(_merged(spark, tables_dir, cfg), _mapping(spark, tables_dir), cfg)

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


dtc_enrich = _with_mapping(faults.dtc_enrich)
dtc_classify = _with_mapping(faults.dtc_classify)
dtc_unresolved = _with_mapping(faults.dtc_unresolved)
dtc_list_json = _with_mapping(faults.dtc_list_json)
system_health = _with_mapping(faults.system_health)
fleet_fault_code_counts = _with_mapping(faults.fleet_fault_code_counts)


def fault_vehicle_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per fault code over all telemetry."""
    return faults.fault_vehicle_reach(read_frames(spark, tables_dir))


def fault_summaries(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failed checks before and after each impact as comma-separated lists."""
    lists = failed_check_lists(_merged(spark, tables_dir, cfg), _mapping(spark, tables_dir), cfg)
    return lists.select(*KEY, "pre_summary", F.col("post_summary_list").alias("post_summary"))
