"""Post-crash safety checks, tires, doors and driver exit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import frames_asc, frames_desc, last_valid, present, valid_value, valid_values, within
from crashlens.operators.summary import summarize
from crashlens.schema import KEY

WINDOWS = {
    "driver": "drvrwinperctposn",
    "passenger": "passwinperctposn",
    "rear_left": "relewinperctposn",
    "rear_right": "reriwinperctposn",
}
MOTORS = {"front": "frntmotmodsts", "rear": "remotmodsts"}
DOORS = {
    "driver": "doordrvrsts",
    "passenger": "doorpasssts",
    "rear_left": "doorlerests",
    "rear_right": "doorrirests",
}
TIRES = {
    "front_left": "frntletyrepval",
    "front_right": "frntrityrepval",
    "rear_left": "reletyrepval",
    "rear_right": "rerityrepval",
}
DOOR_CLOSED, DOOR_OPEN, DOOR_DAMAGED = 2, 1, 0
SEAT_EMPTY = 0


def _unpivot(df: DataFrame, label: str, items: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """One row per item: ``label`` plus the item's columns, from one wide row per crash."""
    structs = [
        F.struct(F.lit(key).alias(label), *[c.alias(n) for c, n in zip(cols, names)]) for key, cols in items
    ]
    return df.select(*KEY, F.inline(F.array(*structs)))


# -------------------------------------------------------------------- windows

def window_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Latest valid opening of each window after the impact."""
    return [last_valid(src, cfg.post_window, cfg.sentinel).alias(f"window_{name}") for name, src in WINDOWS.items()]


def window_ok(opening: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    return F.when(opening.isNull(), F.lit(None)).when(opening >= cfg.window_open_min, 1).otherwise(0).cast("int")


def window_drop_check(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, window_aggs(cfg))
    items = [(n, [F.col(f"window_{n}"), window_ok(F.col(f"window_{n}"), cfg)]) for n in WINDOWS]
    return _unpivot(wide, "window", items, ["opening", "ok"])


# -------------------------------------------------- hazard lights, HV, insulation

def hazard_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    return [F.max(F.when(within(cfg.around), F.col("stsofindcr"))).alias("hazard_max_state")]


def hazard_ok(state: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    return F.when(state == cfg.hazard_state, 1).otherwise(0).cast("int")


def hazard_light_check(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, hazard_aggs(cfg))
    return wide.select(*KEY, F.col("hazard_max_state").alias("max_state"), hazard_ok(F.col("hazard_max_state"), cfg).alias("ok"))


def high_voltage_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    return [last_valid("vcuhvst", cfg.post_window, cfg.sentinel).alias("hv_state")]


def high_voltage_ok(state: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    return F.when(state.isin(*cfg.hv_off_states), 1).otherwise(0).cast("int")


def high_voltage_check(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, high_voltage_aggs(cfg))
    return wide.select(*KEY, F.col("hv_state").alias("state"), high_voltage_ok(F.col("hv_state"), cfg).alias("ok"))


def insulation_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    reading = F.col("hvbattinsulrn")
    return [F.min(F.when(within(cfg.around) & present(reading, True), reading)).alias("insulation_min")]


def insulation_ok(resistance: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    return F.when(resistance < cfg.insulation_min, 0).otherwise(1).cast("int")


def insulation_check(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, insulation_aggs(cfg))
    return wide.select(*KEY, F.col("insulation_min").alias("min_resistance"), insulation_ok(F.col("insulation_min"), cfg).alias("ok"))


# ------------------------------------------------------------ motor discharge

def motor_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    return [frames_asc(cfg.around, list(MOTORS.values())).alias("motor_frames")]


def motor_values(motor: str, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """Valid mode values around the impact, truncated to integers, joined by ', '."""
    vals = valid_values(F.col("motor_frames"), MOTORS[motor], cfg.sentinel)
    return F.array_join(F.transform(vals, lambda v: v.cast("long").cast("string")), ", ")


def discharged(values: Column, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """1 when the values mention the active-discharge code anywhere, NULL when there are none."""
    return (
        F.when(values == "", F.lit(None))
        .when(values.contains(cfg.discharge_mark), 1)
        .otherwise(0)
        .cast("int")
    )


def derive_motors(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mode-value text and discharge verdict of each motor."""
    df = df.withColumns({f"{m}_motor_values": motor_values(m, cfg) for m in MOTORS})
    return df.withColumns({f"{m}_motor_discharged": discharged(F.col(f"{m}_motor_values"), cfg) for m in MOTORS})


def values_around_impact(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = derive_motors(summarize(merged, motor_aggs(cfg)), cfg)
    return _unpivot(wide, "motor", [(m, [F.col(f"{m}_motor_values")]) for m in MOTORS], ["values"])


def motor_discharge_check(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = derive_motors(summarize(merged, motor_aggs(cfg)), cfg)
    return _unpivot(wide, "motor", [(m, [F.col(f"{m}_motor_discharged")]) for m in MOTORS], ["discharged"])


# ---------------------------------------------------------------------- doors

def _door_frame(cfg: CrashConfig) -> Column:
    """Frames of the minute after impact with every door and the seat sensor present."""
    cond = within(cfg.doors) & F.col("drvrocupcysts").isNotNull()
    for src in DOORS.values():
        cond = cond & F.col(src).isNotNull()
    return cond


def door_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    kept = _door_frame(cfg)
    cols = []
    for name, src in DOORS.items():
        door = F.col(src)
        cols += [
            F.count_if(kept & (door != DOOR_CLOSED)).alias(f"door_{name}_not_closed"),
            F.count_if(kept & (door == DOOR_DAMAGED)).alias(f"door_{name}_damaged"),
            F.min(F.when(kept & (door == DOOR_OPEN), F.col("ts"))).alias(f"door_{name}_first_open"),
        ]
    cols.append(F.min(F.when(kept & (F.col("drvrocupcysts") == SEAT_EMPTY), F.col("ts"))).alias("seat_first_empty"))
    return cols


def door_state(name: str) -> tuple[Column, Column]:
    """Status and opening time (s after impact) of one door."""
    status = (
        F.when(F.col(f"door_{name}_not_closed") == 0, "closed")
        .when(F.col(f"door_{name}_damaged") > 0, "possibly_damaged")
        .otherwise("opened")
    )
    open_s = F.when(status == "opened", (F.col(f"door_{name}_first_open") - F.col("t0")) / 1000.0)
    return status, open_s


def door_array() -> Column:
    """The four doors in the report's fixed order as ``struct(door, status, open_s)``."""
    items = []
    for name in DOORS:
        status, open_s = door_state(name)
        items.append(F.struct(F.lit(name).alias("door"), status.alias("status"), open_s.cast("double").alias("open_s")))
    return F.array(*items)


def door_status(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, door_aggs(cfg)).withColumn("doors", door_array())
    return wide.select(*KEY, F.inline("doors"))


def door_groups(doors: Column) -> Column:
    """Doors sharing (status, open_s) grouped in first-seen order: ``struct(group_no, doors, status, open_s)``."""
    keys = F.array_distinct(F.transform(doors, lambda d: F.struct(d["status"].alias("status"), d["open_s"].alias("open_s"))))
    numbered = F.transform(
        keys,
        lambda k, i: F.struct(
            (i + 1).cast("int").alias("group_no"),
            F.transform(
                F.filter(doors, lambda d: d["status"].eqNullSafe(k["status"]) & d["open_s"].eqNullSafe(k["open_s"])),
                lambda d: d["door"],
            ).alias("doors"),
            k["status"].alias("status"),
            k["open_s"].alias("open_s"),
        ),
    )
    return numbered


def door_status_groups(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, door_aggs(cfg)).withColumn("doors", door_array())
    return wide.select(*KEY, F.inline(door_groups(F.col("doors"))))


def exit_seconds() -> Column:
    return ((F.col("seat_first_empty") - F.col("t0")) / 1000.0).cast("double")


def driver_exit(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = summarize(merged, door_aggs(cfg))
    return wide.select(*KEY, exit_seconds().alias("exit_s"))


# ---------------------------------------------------------------------- tires

def tire_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Tire frames of each phase minus the latest few frames, which are dropped whatever they hold."""
    cols = []
    for phase, rng in (("pre", cfg.pre_window), ("post", cfg.post_window)):
        frames = frames_desc(rng, list(TIRES.values()))
        kept = F.slice(frames, cfg.tire_trailing_frames + 1, F.greatest(F.size(frames) - cfg.tire_trailing_frames, F.lit(0)))
        cols.append(kept.alias(f"tire_{phase}_frames"))
    return cols


def tire_fold(frames: Column, src: str, cfg: CrashConfig = DEFAULT_CONFIG) -> Column:
    """``struct(in_band, low, high)`` over a tire's readings (NULL and NaN ignored) in one pass."""
    init = F.struct(
        F.lit(False).alias("in_band"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")
    )

    def step(acc: Column, e: Column) -> Column:
        x = e[src]
        ok = x.isNotNull() & ~F.isnan(x)
        return F.struct(
            (acc["in_band"] | (ok & x.between(cfg.tire_min, cfg.tire_max))).alias("in_band"),
            F.when(ok & (x < cfg.tire_min), F.least(acc["low"], x)).otherwise(acc["low"]).alias("low"),
            F.when(ok & (x > cfg.tire_max), F.greatest(acc["high"], x)).otherwise(acc["high"]).alias("high"),
        )

    return F.aggregate(frames, init, step)


def tire_state(fold: Column) -> tuple[Column, Column, Column]:
    """Status, lowest reading below range and highest reading above range, from a tire fold."""
    in_band, low, high = fold["in_band"], fold["low"], fold["high"]
    status = (
        F.when(~in_band, "signal_lost")
        .when(low.isNotNull() & high.isNotNull(), "low_high")
        .when(low.isNotNull(), "low")
        .when(high.isNotNull(), "high")
        .otherwise("ok")
    )
    return status, F.when(in_band, low), F.when(in_band, high)


def derive_tires(df: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """``pre_tires`` and ``post_tires``: arrays of ``struct(tire, status, low_min, high_max)``."""
    folds = {
        f"tire_{p}_{t}": tire_fold(F.col(f"tire_{p}_frames"), src, cfg) for p in ("pre", "post") for t, src in TIRES.items()
    }
    df = df.withColumns(folds)
    arrays = {}
    for phase in ("pre", "post"):
        items = []
        for tire in TIRES:
            status, low, high = tire_state(F.col(f"tire_{phase}_{tire}"))
            items.append(F.struct(F.lit(tire).alias("tire"), status.alias("status"), low.alias("low_min"), high.alias("high_max")))
        arrays[f"{phase}_tires"] = F.array(*items)
    return df.withColumns(arrays)


def tire_health(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    wide = derive_tires(summarize(merged, tire_aggs(cfg)), cfg)
    phases = F.array(*[F.struct(F.lit(p).alias("phase"), F.col(f"{p}_tires").alias("tires")) for p in ("pre", "post")])
    per_phase = wide.select(*KEY, F.inline(phases))
    return per_phase.select(*KEY, "phase", F.inline("tires"))


def tire_pressure_loss(frames: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tires whose pressure fell below the minimum during the episode, and when.

    The readings of a tire are split where the squared distances from the means of
    both parts are least; the earliest such split counts.  Running sums give every
    split in one pass over a crash's frames, which serves all tires at once.
    """
    in_order = Window.partitionBy(*KEY).orderBy("ts")
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    readings = {tire: F.when(valid_value(F.col(column), True, True, cfg.sentinel), F.col(column)) for tire, column in TIRES.items()}
    sums = {}
    for tire, reading in readings.items():
        sums |= {f"{tire}_n": F.count(reading).over(every), f"{tire}_total": F.sum(reading).over(every), f"{tire}_n_before": F.count(reading).over(earlier), f"{tire}_before": F.sum(reading).over(earlier)}
    splits = frames.select(*KEY, "ts", "t0", *[reading.alias(tire) for tire, reading in readings.items()], *[c.alias(name) for name, c in sums.items()])

    def best_split(tire: str) -> Column:
        n, total, n_before, before = (F.col(f"{tire}_{name}") for name in ("n", "total", "n_before", "before"))
        mean_before, mean_after = before / n_before, (total - before) / (n - n_before)
        # The squared distances shrink by this much; rounded, so that equal splits tie.
        gain = F.round(n_before * (n - n_before) / n * F.pow(mean_before - mean_after, 2), 6)
        split = F.struct("ts", "t0", mean_before.alias("mean_before"), mean_after.alias("mean_after"))
        return F.max_by(split, F.when(F.col(tire).isNotNull() & (n_before > 0), F.struct(gain, -F.col("ts")))).alias(tire)

    best = splits.groupBy(*KEY).agg(*map(best_split, TIRES))
    best = best.select(*KEY, F.inline(F.array(*[F.struct(F.lit(tire).alias("tire"), F.col(tire).alias("s")) for tire in TIRES]))).select(*KEY, "tire", "s.*")
    lost = best.where((F.col("mean_before") >= cfg.tire_min) & (F.col("mean_after") < cfg.tire_min))
    return lost.select(*KEY, "tire", F.col("ts").alias("changed_at"), (F.col("ts") - F.col("t0")).alias("dt"), "mean_before", "mean_after")
