"""Pre-crash driving diagnostics: facts, extremes, snapshot, style and impact direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import (
    at_anchor,
    frames_asc,
    frames_desc,
    last_valid,
    nth_or_only,
    signed_peak,
    valid,
    valid_values,
    within,
)
from crashlens.operators.summary import summarize
from crashlens.schema import KEY

# ---------------------------------------------------------------- vehicle facts

FACT_SOURCES = {
    "basic_totodoacrt": "totodoacrt",
    "basic_vehicle_model": "vehicle_model",
    "basic_drive_mode": "driving_mode",
    "basic_driving_duration": "driving_duration",
    "basic_crash_location": "position",
    "basic_crash_lonaccr": "lonaccr",
    "basic_crash_lataccr": "lataccr",
    "basic_crash_accrsnsrazre": "accrsnsrazre",
    "basic_crash_accrsnsrazfrntle": "accrsnsrazfrntle",
    "basic_crash_accrsnsrazfrntri": "accrsnsrazfrntri",
}
MODE_SOURCES = {"basic_expipv_switch_status": "expipvswitch", "basic_appauth_status": "appauthstatus"}


def vehicle_facts_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Latest valid reading of each fact and the most frequent status codes, 10 s up to the impact."""
    cols = [last_valid(src, cfg.snapshot, cfg.sentinel).alias(name) for name, src in FACT_SOURCES.items()]
    for name, src in MODE_SOURCES.items():
        most = F.mode(F.when(within(cfg.snapshot), F.col(src)), deterministic=True)
        cols.append(F.coalesce(most, F.lit(-1)).alias(name))
    return cols


VEHICLE_FACT_COLUMNS = [
    "basic_totodoacrt", "basic_vehicle_model", "basic_drive_mode", "basic_driving_duration",
    "basic_crash_location", "basic_crash_lonaccr", "basic_crash_lataccr",
    "basic_expipv_switch_status", "basic_appauth_status",
]


def vehicle_facts(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return summarize(merged, vehicle_facts_aggs(cfg)).select(*KEY, *VEHICLE_FACT_COLUMNS)


# ---------------------------------------------------------- pre-crash extremes

def pre_crash_extremes_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Top absolute speed and acceleration extremes over valid samples, 10 s to 0.9 s before impact."""

    def sample(name: str) -> Column:
        return F.when(within(cfg.pre_window) & valid(name, cfg.sentinel), F.col(name))

    return [
        F.max(F.abs(sample("vehspd"))).alias("prev_max_speed"),
        F.max(sample("lonaccr")).alias("prev_max_lonaccr"),
        F.min(sample("lonaccr")).alias("prev_min_lonaccr"),
        F.max(sample("lataccr")).alias("prev_max_lataccr"),
        F.min(sample("lataccr")).alias("prev_min_lataccr"),
    ]


PRE_CRASH_EXTREME_COLUMNS = ["prev_max_speed", "prev_max_lonaccr", "prev_min_lonaccr", "prev_max_lataccr", "prev_min_lataccr"]


def pre_crash_extremes(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return summarize(merged, pre_crash_extremes_aggs(cfg)).select(*KEY, *PRE_CRASH_EXTREME_COLUMNS)


# ----------------------------------------------------------- pre-crash snapshot

SNAPSHOT_SIGNALS = [
    "vehspd", "pinionsteeragl", "pinionsteeraglspd", "vcuactgearlvr", "brkpedlperct",
    "vcuaccrpedlrat", "lonaccr", "lataccr", "drvrbucsts",
]


def snapshot_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Frames of the last 10 s before impact (latest first) for the snapshot rules."""
    return [frames_desc(cfg.snapshot, SNAPSHOT_SIGNALS).alias("snapshot_frames")]


def derive_snapshot(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed peaks of the latest samples and second-latest valid samples."""
    frames = F.col("snapshot_frames")
    df = df.withColumns({f"snap_{s}": valid_values(frames, s, cfg.sentinel) for s in SNAPSHOT_SIGNALS})

    def vals(name: str) -> Column:
        return F.col(f"snap_{name}")

    return df.withColumns({
        "prev_vehspd": signed_peak(vals("vehspd"), cfg.motion_samples),
        "prev_pinionsteeragl": signed_peak(vals("pinionsteeragl"), cfg.motion_samples),
        "prev_pinionsteeraglspd": signed_peak(vals("pinionsteeraglspd"), cfg.motion_samples),
        "prev_gear": signed_peak(vals("vcuactgearlvr"), cfg.motion_samples),
        "prev_brkpedlperct": signed_peak(vals("brkpedlperct"), cfg.pedal_samples),
        "prev_vcuaccrpedlrat": signed_peak(vals("vcuaccrpedlrat"), cfg.pedal_samples),
        "prev_lonaccr": nth_or_only(vals("lonaccr"), 1),
        "prev_lataccr": nth_or_only(vals("lataccr"), 1),
        "prev_brkpedlperct_crash": nth_or_only(vals("brkpedlperct"), 1),
        "prev_vcuaccrpedlrat_crash": nth_or_only(vals("vcuaccrpedlrat"), 1),
        "prev_belt": nth_or_only(vals("drvrbucsts"), 1),
    })


SNAPSHOT_COLUMNS = [
    "prev_vehspd", "prev_pinionsteeragl", "prev_pinionsteeraglspd", "prev_gear",
    "prev_brkpedlperct", "prev_vcuaccrpedlrat", "prev_lonaccr", "prev_lataccr",
    "prev_brkpedlperct_crash", "prev_vcuaccrpedlrat_crash", "prev_belt",
]


def pre_crash_snapshot(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return derive_snapshot(summarize(merged, snapshot_aggs(cfg)), cfg).select(*KEY, *SNAPSHOT_COLUMNS)


def pedal_behaviour_column(brake: Column, accelerator: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """Which pedals were pressed, compared with the pedal tolerance."""
    tol = cfg.pedal_tolerance
    return (
        F.when(brake.isNull() | accelerator.isNull(), F.lit(None))
        .when((brake > tol) & (accelerator > tol), "both")
        .when((brake > tol) & (accelerator < tol), "brake_only")
        .when((brake < tol) & (accelerator > tol), "accelerator_only")
        .when((brake < tol) & (accelerator < tol), "neither")
        .otherwise("normal_braking")
    )


def motion_status_column(speed: Column, gear: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """Stationary, or the direction given by the gear lever."""
    return (
        F.when(speed.isNull(), F.lit(None))
        .when(speed < cfg.standstill_speed, "stationary")
        .when(gear == 3, "forward")
        .when(gear == 2, "coasting")
        .when(gear == 1, "reversing")
    )


def seat_belt_column(belt: Column) -> Column:
    """Worn only when the belt buckle reads 0."""
    return F.coalesce(belt == 0, F.lit(False))


def pedal_behaviour(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    snap = pre_crash_snapshot(merged, cfg)
    return snap.select(*KEY, pedal_behaviour_column(F.col("prev_brkpedlperct_crash"), F.col("prev_vcuaccrpedlrat_crash"), cfg).alias("behaviour"))


def motion_status(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    snap = pre_crash_snapshot(merged, cfg)
    return snap.select(*KEY, motion_status_column(F.col("prev_vehspd"), F.col("prev_gear"), cfg).alias("status"))


def seat_belt_status(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    snap = pre_crash_snapshot(merged, cfg)
    return snap.select(*KEY, seat_belt_column(F.col("prev_belt")).alias("belt_worn"))


# ---------------------------------------------------------------- driving style

def driving_style_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Counts for the six style conditions over frames with a speed, 10 minutes up to the impact."""
    usable = within(cfg.style) & F.col("vehspd").isNotNull()

    def any_over(name: str, limit: float) -> Column:
        return (F.count_if(usable & (F.col(name) > limit)) > 0).alias(f"style_{name}_over")

    speeds = F.transform(
        F.sort_array(F.collect_list(F.when(usable, F.struct("ts", "vehspd")))), lambda e: e["vehspd"]
    )
    return [
        speeds.alias("style_speeds"),
        any_over("vehspd", cfg.max_speed),
        any_over("brkpedlperct", cfg.max_brake),
        any_over("vcuaccrpedlrat", cfg.max_accelerator),
        any_over("lataccr", cfg.max_lateral),
        any_over("lonaccr", cfg.max_longitudinal),
    ]


def derive_driving_style(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number of style conditions met and the resulting style label."""
    speeds = F.col("style_speeds")
    following = F.slice(speeds, 2, F.greatest(F.size(speeds) - 1, F.lit(0)))
    jumps = F.zip_with(following, speeds, lambda a, b: F.abs(a - b))
    n_jumps = F.size(F.filter(jumps, lambda j: j > cfg.speed_jump))
    flags = [
        "style_vehspd_over", "style_brkpedlperct_over", "style_vcuaccrpedlrat_over",
        "style_lataccr_over", "style_lonaccr_over",
    ]
    n = sum((F.col(c).cast("int") for c in flags), (n_jumps >= cfg.min_speed_jumps).cast("int"))
    df = df.withColumn("n_conditions", n.cast("int"))
    style = (
        F.when(F.col("n_conditions") >= cfg.aggressive_conditions, "aggressive")
        .when(F.col("n_conditions") == 0, "very_smooth")
        .otherwise("fairly_smooth")
    )
    return df.withColumn("style", style)


def driving_style(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return derive_driving_style(summarize(merged, driving_style_aggs(cfg)), cfg).select(*KEY, "n_conditions", "style")


# ------------------------------------------------------ peak acceleration & DOA

def peak_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Impact frame, frames just before it, and how many frames precede it in the episode."""
    before = (cfg.snapshot[0], -1)
    return [
        F.count_if(F.col("dt") < 0).alias("peak_n_before"),
        at_anchor("lonaccr").alias("peak_lon0"),
        at_anchor("lataccr").alias("peak_lat0"),
        F.slice(frames_desc(before, ["lonaccr", "lataccr"]), 1, cfg.peak_frames_before).alias("peak_before"),
    ]


def derive_peak(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """The candidate of largest horizontal magnitude (earliest on ties), NULL when undecidable."""
    anchor = F.struct(F.col("t0").alias("ts"), F.col("peak_lon0").alias("lonaccr"), F.col("peak_lat0").alias("lataccr"))
    cands = F.concat(F.array(anchor), F.col("peak_before"))
    complete = (F.col("peak_n_before") >= cfg.peak_frames_before) & ~F.exists(
        cands, lambda c: c["lonaccr"].isNull() | c["lataccr"].isNull()
    )
    ranked = F.transform(
        cands,
        lambda c: F.struct(
            F.sqrt(c["lonaccr"] * c["lonaccr"] + c["lataccr"] * c["lataccr"]).alias("magnitude"),
            (-c["ts"]).alias("neg_ts"),
            c["ts"].alias("ts"),
            c["lonaccr"].alias("lon"),
            c["lataccr"].alias("lat"),
        ),
    )
    df = df.withColumn("peak_best", F.when(complete, F.array_max(ranked)))
    return df.withColumns({
        "peak_ts": F.col("peak_best.ts"),
        "peak_lon": F.col("peak_best.lon"),
        "peak_lat": F.col("peak_best.lat"),
        "magnitude": F.col("peak_best.magnitude"),
    })


PEAK_COLUMNS = ["peak_ts", "peak_lon", "peak_lat", "magnitude"]


def peak_acceleration(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return derive_peak(summarize(merged, peak_aggs(cfg)), cfg).select(*KEY, *PEAK_COLUMNS)


def impact_direction_column(lon: Column, lat: Column, magnitude: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """Impact bearing snapped to 45-degree sectors (upper edge inclusive); 360 when unknown."""
    f = F.degrees(F.atan2(lat, lon)) + 180.0
    sector = F.pmod(F.ceil((f - 22.5) / 45.0), F.lit(8)) * 45
    return (
        F.when(magnitude.isNull() | (magnitude < cfg.min_impact_magnitude), F.lit(360))
        .otherwise(sector)
        .cast("int")
    )


def impact_direction(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    peaks = derive_peak(summarize(merged, peak_aggs(cfg)), cfg)
    return peaks.select(*KEY, impact_direction_column(F.col("peak_lon"), F.col("peak_lat"), F.col("magnitude"), cfg).alias("doa"))


# ------------------------------------------------------- driver-assist activity

ASSIST_RUNS = {
    "noa": ("noasysstsfrmadd", 3, 9),
    "acc": ("adsaccstsfrmadd", 2, 6),
    "lcc": ("drvpltsysstsfrmadd", 3, 11),
    "aeb": ("adsaebstsfrmadd", 2, 2),
}
ASSIST_FLAGS = {"fcw_status": "adsfcwstsfrmadd", "aeb_status": "adsaebstsfrmadd"}
ASSIST_ACTIVE_CODE = 2


def driver_assist_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    signals = sorted({s for s, _, _ in ASSIST_RUNS.values()})
    cols = [frames_asc(cfg.snapshot, signals).alias("assist_frames")]
    for name, signal in ASSIST_FLAGS.items():
        hit = within(cfg.assist_flags) & (F.col(signal) == ASSIST_ACTIVE_CODE)
        cols.append((F.count_if(hit) > 0).cast("int").alias(name))
    return cols


def first_run(frames: Column, signal: str, lo: int, hi: int) -> Column:
    """``struct(start, end)``: first and last ``ts`` of the first unbroken run with a code in ``[lo, hi]``.

    One left-to-right fold over the time-ordered frames; any other value,
    NULL included, ends the run.
    """
    init = F.struct(
        F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"), F.lit(False).alias("done")
    )

    def step(acc: Column, e: Column) -> Column:
        active = F.coalesce(e[signal].between(lo, hi), F.lit(False))
        extend = F.struct(F.coalesce(acc["start"], e["ts"]).alias("start"), e["ts"].alias("end"), F.lit(False).alias("done"))
        close = F.struct(acc["start"].alias("start"), acc["end"].alias("end"), F.lit(True).alias("done"))
        return F.when(acc["done"], acc).when(active, extend).when(acc["start"].isNotNull(), close).otherwise(acc)

    return F.aggregate(frames, init, step)


def derive_driver_assist(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    frames = F.col("assist_frames")
    df = df.withColumns({f"{name}_run": first_run(frames, sig, lo, hi) for name, (sig, lo, hi) in ASSIST_RUNS.items()})
    cols = {}
    for name in ASSIST_RUNS:
        cols[f"{name}_start"] = F.col(f"{name}_run.start")
        cols[f"{name}_end"] = F.col(f"{name}_run.end")
    return df.withColumns(cols)


ASSIST_COLUMNS = [
    "noa_start", "noa_end", "acc_start", "acc_end", "lcc_start", "lcc_end", "aeb_start", "aeb_end",
    "fcw_status", "aeb_status",
]


def driver_assist_activity(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return derive_driver_assist(summarize(merged, driver_assist_aggs(cfg)), cfg).select(*KEY, *ASSIST_COLUMNS)
