"""Crash report assembly: every diagnostic of a crash in one wide row.

The plan is: merged episode frames -> one ``groupBy(vin, crash_date)`` that
evaluates every diagnostic's aggregates -> derived findings per crash; the
fault-code branch is computed from the same summary rows (exploded, joined to
the broadcast mapping, regrouped on the crash key) and joined back on the
crash key, which both sides are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import at_anchor
from crashlens.functions.text import card_title, iso_time_utc8, report_id
from crashlens.operators import faults, motion, safety
from crashlens.operators.plan_utils import materialize
from crashlens.operators.summary import summarize
from crashlens.schema import DEC, KEY, REPORT_KEY, REPORT_SCHEMA

CRASH_BUSINESS_TYPE = 1
ECALL_UNKNOWN = -1


def crash_summary(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """All diagnostic aggregates of every crash, in a single aggregation pass."""
    aggs = [
        *motion.vehicle_facts_aggs(cfg), *motion.pre_crash_extremes_aggs(cfg), *motion.snapshot_aggs(cfg),
        *motion.driving_style_aggs(cfg), *motion.peak_aggs(cfg), *motion.driver_assist_aggs(cfg),
        *safety.window_aggs(cfg), *safety.hazard_aggs(cfg), *safety.high_voltage_aggs(cfg),
        *safety.insulation_aggs(cfg), *safety.motor_aggs(cfg), *safety.door_aggs(cfg), *safety.tire_aggs(cfg),
        *faults.fault_aggs(cfg),
        at_anchor("ambtraw").alias("anchor_ambtraw"),
        at_anchor("soft_version").alias("anchor_soft_version"),
        at_anchor("vehicle_model").alias("model_at_impact"),
    ]
    return summarize(merged, aggs)


def _fault_text() -> Column:
    """The description of a known code, or the code itself when the mapping does not know it."""
    return F.when(F.col("known"), F.col("dtc_description_ch")).otherwise(F.col("dtc_number"))


def crash_faults(summary: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per crash: JSON fault lists before and after impact and the pre-crash system verdicts."""
    rows = faults.classify(faults.enrich(faults.fault_rows(summary), faults.mapping_lookup(mapping, cfg)))
    item = F.struct(
        F.col("dtc_number").alias("dtcNumber"),
        F.col("ecu").alias("ECU"),
        F.col("dtc_description_ch").alias("dtcDescriptionCh"),
        F.col("dtc_level").alias("dtcLevel"),
    )
    desc = F.col("dtc_description_ch")
    is_fault = ~F.col("known") | (desc.isNotNull() & (desc != ""))
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col("phase") == p, item))).alias(f"{p}_items") for p in faults.PHASES
    ]
    for system in faults.SYSTEMS:
        hit = (F.col("phase") == "pre") & (F.col("category") == system) & is_fault
        aggs.append(
            F.array_sort(F.collect_list(F.when(hit, F.struct("dtc_number", "ecu", _fault_text().alias("text"))))).alias(
                f"{system}_faults"
            )
        )
    return rows.groupBy(*KEY).agg(*aggs)


def fault_summary_columns(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Comma-separated failed checks before and after the impact ('no fault' when none)."""

    def listing(items: list[tuple[Column, str]]) -> Column:
        text = F.concat_ws(", ", *[F.when(failed, F.lit(label)) for failed, label in items])
        return F.when(text == "", F.lit("no fault")).otherwise(text)

    pre = listing([
        (F.col("prev_system_ok_brake") == 0, "brake system"),
        (F.col("prev_system_ok_steer") == 0, "steering system"),
        (F.col("prev_system_ok_power") == 0, "power system"),
        (F.col("prev_system_ok_tire") == 0, "tires"),
    ])
    post = listing([
        (F.col("post_win_open_perct_driver_ok") == 0, "driver window"),
        (F.col("post_win_open_perct_pass_ok") == 0, "passenger window"),
        (F.col("post_win_open_perct_rearleft_ok") == 0, "rear left window"),
        (F.col("post_win_open_perct_rearright_ok") == 0, "rear right window"),
        (F.col("post_on_stsofindcr") == 0, "hazard lights"),
        (F.col("post_hvbattinsulrn_ok") == 0, "insulation"),
        (F.col("post_vcuhvst") == 0, "high voltage"),
        (F.col("post_frntmotmodsts") == 0, "front motor discharge"),
        (F.col("post_remotmodsts") == 0, "rear motor discharge"),
        (F.col("post_system_ok_tire") == 0, "tires"),
    ])
    return [pre.alias("pre_summary"), post.alias("post_summary_list")]


def _tire_findings(tires: Column) -> tuple[Column, Column]:
    """Whether every tire is ok, and the findings of those that are not."""
    ok = F.forall(tires, lambda t: t["status"] == "ok").cast("int")
    failed = F.filter(tires, lambda t: t["status"] != "ok")
    text = F.array_join(
        F.transform(
            failed,
            lambda t: F.concat_ws(
                " ", t["tire"], t["status"],
                F.when(t["low_min"].isNotNull(), F.concat(F.lit("min "), t["low_min"].cast("string"))),
                F.when(t["high_max"].isNotNull(), F.concat(F.lit("max "), t["high_max"].cast("string"))),
            ),
        ),
        ", ",
    )
    return ok, text


def derive_findings(summary: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every per-crash finding derived from the summary row, in a few projection stages.

    Intermediate arrays and structs are computed once and referenced by name,
    so no large expression is evaluated (or planned) more than once.
    """
    df = motion.derive_snapshot(summary, cfg)
    df = motion.derive_driving_style(df, cfg)
    df = motion.derive_peak(df, cfg)
    df = motion.derive_driver_assist(df, cfg)
    df = safety.derive_motors(df, cfg)
    df = safety.derive_tires(df, cfg)
    df = df.withColumn("doors", safety.door_array())
    pre_ok, pre_text = _tire_findings(F.col("pre_tires"))
    post_ok, post_text = _tire_findings(F.col("post_tires"))
    return df.withColumns({
        **{f"window_{w}_ok": safety.window_ok(F.col(f"window_{w}"), cfg) for w in safety.WINDOWS},
        "post_on_stsofindcr": safety.hazard_ok(F.col("hazard_max_state"), cfg),
        "post_vcuhvst": safety.high_voltage_ok(F.col("hv_state"), cfg),
        "post_hvbattinsulrn": F.col("insulation_min"),
        "post_hvbattinsulrn_ok": safety.insulation_ok(F.col("insulation_min"), cfg),
        "post_frntmotmodsts": F.col("front_motor_discharged"),
        "post_remotmodsts": F.col("rear_motor_discharged"),
        "exit_s": safety.exit_seconds(),
        "prev_system_ok_tire": pre_ok,
        "prev_failure_tire_list": pre_text,
        "post_system_ok_tire": post_ok,
        "post_failure_tire_list": post_text,
        "post_impact_doa": motion.impact_direction_column(F.col("peak_lon"), F.col("peak_lat"), F.col("magnitude"), cfg),
        "pedal_behaviour": motion.pedal_behaviour_column(F.col("prev_brkpedlperct_crash"), F.col("prev_vcuaccrpedlrat_crash"), cfg),
        "prev_vehicle_status": motion.motion_status_column(F.col("prev_vehspd"), F.col("prev_gear"), cfg),
        "belt_worn": motion.seat_belt_column(F.col("prev_belt")),
    })


FINDING_COLUMNS = [
    *motion.VEHICLE_FACT_COLUMNS,
    "basic_crash_accrsnsrazre", "basic_crash_accrsnsrazfrntle", "basic_crash_accrsnsrazfrntri",
    *motion.PRE_CRASH_EXTREME_COLUMNS, *motion.SNAPSHOT_COLUMNS, "n_conditions", "style",
    *motion.PEAK_COLUMNS, *motion.ASSIST_COLUMNS,
    *[f"window_{w}" for w in safety.WINDOWS], *[f"window_{w}_ok" for w in safety.WINDOWS],
    "hazard_max_state", "post_on_stsofindcr", "hv_state", "post_vcuhvst", "post_hvbattinsulrn",
    "post_hvbattinsulrn_ok", "front_motor_values", "rear_motor_values", "post_frntmotmodsts",
    "post_remotmodsts", "doors", "exit_s", "pre_tires", "post_tires", "prev_system_ok_tire",
    "prev_failure_tire_list", "post_system_ok_tire", "post_failure_tire_list", "post_impact_doa",
    "pedal_behaviour", "prev_vehicle_status", "belt_worn",
    "anchor_ambtraw", "anchor_soft_version", "model_at_impact",
]


def crash_findings(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every finding of every crash, named as in the report, plus the working columns sections need."""
    # One small row per crash, read by two branches: computed once and kept
    # hash-partitioned by the crash key, so the branches join back without a shuffle.
    summary = materialize(crash_summary(merged, cfg), "crash_summary")
    faults_per_crash = crash_faults(summary, mapping, cfg)
    base = derive_findings(summary, cfg).select(*KEY, "t0", *FINDING_COLUMNS)
    joined = base.join(faults_per_crash, on=KEY, how="left")
    ignore = {"ignoreNullFields": "false"}
    extra = {}
    for p, name in (("pre", "prev_dtc_list"), ("post", "post_dtc_list")):
        extra[name] = F.to_json(F.coalesce(F.col(f"{p}_items"), F.array()), ignore)
    for system in faults.SYSTEMS:
        found = F.coalesce(F.col(f"{system}_faults"), F.array())
        extra[f"prev_system_ok_{system}"] = F.when(F.size(found) == 0, 1).otherwise(0).cast("int")
        extra[f"prev_dtc_discription_{system}"] = F.when(
            F.size(found) > 0, F.array_join(F.transform(found, lambda x: x["text"]), "\n")
        )
    extra.update({
        "post_win_open_perct_driver_ok": F.col("window_driver_ok"),
        "post_win_open_perct_pass_ok": F.col("window_passenger_ok"),
        "post_win_open_perct_rearleft_ok": F.col("window_rear_left_ok"),
        "post_win_open_perct_rearright_ok": F.col("window_rear_right_ok"),
    })
    findings = joined.select(*[F.col(c) for c in base.columns], *[v.alias(k) for k, v in extra.items()])
    return findings.select("*", *fault_summary_columns(cfg))


def failed_check_lists(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failed checks before and after each impact, computing only what the two lists need."""
    aggs = [
        *faults.fault_aggs(cfg), *safety.window_aggs(cfg), *safety.hazard_aggs(cfg), *safety.high_voltage_aggs(cfg),
        *safety.insulation_aggs(cfg), *safety.motor_aggs(cfg), *safety.tire_aggs(cfg),
    ]
    summary = materialize(summarize(merged, aggs), "check_summary")
    faults_per_crash = crash_faults(summary, mapping, cfg)
    df = safety.derive_tires(safety.derive_motors(summary, cfg), cfg)
    base = df.select(
        *KEY,
        *[safety.window_ok(F.col(f"window_{w}"), cfg).alias(f"window_{w}_ok") for w in safety.WINDOWS],
        safety.hazard_ok(F.col("hazard_max_state"), cfg).alias("post_on_stsofindcr"),
        safety.high_voltage_ok(F.col("hv_state"), cfg).alias("post_vcuhvst"),
        safety.insulation_ok(F.col("insulation_min"), cfg).alias("post_hvbattinsulrn_ok"),
        F.col("front_motor_discharged").alias("post_frntmotmodsts"),
        F.col("rear_motor_discharged").alias("post_remotmodsts"),
        _tire_findings(F.col("pre_tires"))[0].alias("prev_system_ok_tire"),
        _tire_findings(F.col("post_tires"))[0].alias("post_system_ok_tire"),
    )
    joined = base.join(faults_per_crash, on=KEY, how="left")
    systems = {
        f"prev_system_ok_{system}": F.when(F.size(F.coalesce(F.col(f"{system}_faults"), F.array())) == 0, 1).otherwise(0)
        for system in faults.SYSTEMS
    }
    renamed = {
        "post_win_open_perct_driver_ok": F.col("window_driver_ok"),
        "post_win_open_perct_pass_ok": F.col("window_passenger_ok"),
        "post_win_open_perct_rearleft_ok": F.col("window_rear_left_ok"),
        "post_win_open_perct_rearright_ok": F.col("window_rear_right_ok"),
    }
    flags = joined.select("*", *[v.alias(k) for k, v in {**systems, **renamed}.items()])
    return flags.select(*KEY, *fault_summary_columns(cfg))


# ------------------------------------------------------------------ narrative

def _known(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("unknown"))


def _num(x: Column, decimals: int) -> Column:
    """The number with halves rounded to even; rounding leaves no sign on a zero."""
    rounded = F.bround(x.cast("double"), decimals)
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.when(rounded == 0, 0.0).otherwise(rounded))).otherwise("unknown")


def _door_text() -> Column:
    parts = F.transform(
        safety.door_groups(F.col("doors")),
        lambda g: F.concat(
            F.array_join(g["doors"], ", "), F.lit(" "), g["status"],
            F.when(g["status"] == "opened", F.concat(F.lit(" after "), _known(g["open_s"]), F.lit(" s"))).otherwise(""),
        ),
    )
    return F.array_join(parts, "; ")


def narrative_column() -> Column:
    """One paragraph describing the crash, from the findings; missing values read "unknown"."""
    text = lambda name: _known(F.col(name))
    return F.concat(
        F.lit("Vehicle "), text("vin"), F.lit(" had a severe crash on "), text("crash_date"),
        F.lit("; airbags deployed. Drive mode "), text("basic_drive_mode"),
        F.lit(", belt "), F.when(F.col("belt_worn"), "worn").otherwise("not worn"),
        F.lit(", style "), text("style"), F.lit(", motion "), text("prev_vehicle_status"),
        F.lit(". Before impact: speed "), _num(F.col("prev_vehspd"), 0),
        F.lit(" km/h, accelerator "), _num(F.col("prev_vcuaccrpedlrat"), 0),
        F.lit(" %, brake "), _num(F.col("prev_brkpedlperct"), 0),
        F.lit(" %. At impact: "), _num(F.col("basic_crash_lonaccr"), 2),
        F.lit(" g longitudinal, "), _num(F.col("basic_crash_lataccr"), 2),
        F.lit(" g lateral, pedals "), text("pedal_behaviour"),
        F.lit(". Checks before: "), text("pre_summary"), F.lit("; after: "), text("post_summary_list"),
        F.lit(". Doors: "), _door_text(), F.lit(". Driver exit: "),
        F.coalesce(F.concat(F.lit("after "), F.col("exit_s").cast("string"), F.lit(" s")), F.lit("none seen")), F.lit("."),
    )


# ------------------------------------------------------ stored against fresh

def outdated_reports(stored: DataFrame, merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each stored report with what today's telemetry says of it.

    ``status`` is "no_impact", "moved" (another impact time), "changed" (another
    measurement, named in ``changed_columns``) or "current".  Measurements are the
    stored decimals; fault codes aren't needed for them, so none are looked up.
    """
    measured = sorted(f.name for f in stored.schema.fields if f.dataType == DEC)
    findings = derive_findings(crash_summary(merged, cfg), cfg)
    fresh = findings.select(*KEY, "t0", *[F.col(FINDING_OF.get(c, c)).try_cast(DEC).alias(f"_{c}") for c in measured])
    joined = stored.join(fresh, on=KEY, how="left")
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in measured]).cast("array<string>")
    changed = F.when(F.col("t0").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    status = (
        F.when(F.col("t0").isNull(), "no_impact")
        .when(~F.col("ts").eqNullSafe(F.col("t0")), "moved")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("current")
    )
    return joined.withColumn("changed_columns", changed).select("id", *REPORT_KEY, "t0", status.alias("status"), "changed_columns")


# -------------------------------------------------------------- report rows

def anchor_identity(anchors: DataFrame) -> DataFrame:
    return anchors.select(*KEY, F.col("warning_id").alias("anchor_warning_id"), F.col("vid").alias("anchor_vid"))


# Report columns whose finding has another name.
FINDING_OF = {
    "ts": "t0",
    "basic_driving_style": "style",
    "env_ambrawt": "anchor_ambtraw",
    "post_win_open_perct_driver": "window_driver",
    "post_win_open_perct_pass": "window_passenger",
    "post_win_open_perct_rearleft": "window_rear_left",
    "post_win_open_perct_rearright": "window_rear_right",
    "basic_swrt": "anchor_soft_version",
    "prev_fcw_status": "fcw_status",
    "prev_aeb_status": "aeb_status",
    **{f"figure_{n}_{e}": f"{n}_{e}" for n in ("noa", "acc", "lcc", "aeb") for e in ("start", "end")},
}


def report_rows(
    findings: DataFrame,
    anchors: DataFrame,
    env: Column,
    level: DataFrame,
    recipients: DataFrame,
    cfg: CrashConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rows of the stored report layout (``id`` and times are set when stored).

    ``env`` is a column of the findings (per crash, e.g. from a request) or a
    literal.  Findings with a ``requested_id`` are reported under that warning
    id instead of the impact frame's own.  ``level`` is a one-row table with the report category's level;
    ``recipients`` maps ``list_name`` to the comma-joined recipient list.
    Both are joined on keys, never crossed.
    """
    data = findings.join(anchor_identity(anchors), on=KEY, how="left").withColumn("env", env)
    data = data.withColumn(
        "list_name",
        F.when(F.col("env") == 1, "recipients_pre").when(F.col("env") == 2, "recipients_pro").otherwise("recipients_dev"),
    ).withColumn("business_type", F.lit(CRASH_BUSINESS_TYPE))
    data = data.join(recipients.select("list_name", F.col("value").alias("user_list")), on="list_name", how="left")
    data = data.join(level.select("business_type", "level"), on="business_type", how="left")
    warning_id = F.col("requested_id" if "requested_id" in findings.columns else "anchor_warning_id")
    computed = {
        "warningid": warning_id,
        "reportid": report_id(warning_id, F.col("env")),
        "basic_crash_time": iso_time_utc8(F.col("t0")),
        "card_title": card_title(F.col("vin"), F.col("env")),
        "post_summary": narrative_column(),
    }
    data = data.withColumns({f"_r_{k}": v for k, v in computed.items()})
    renamed = FINDING_OF | {"vid": "anchor_vid"} | {k: f"_r_{k}" for k in computed}
    literals = {"impctevntsts": "1", "basic_ecall_status": str(ECALL_UNKNOWN)}
    exprs = []
    for field in REPORT_SCHEMA.fields:
        name, typ = field.name, field.dataType.simpleString()
        if name in literals:
            source = literals[name]
        elif name in renamed:
            source = f"`{renamed[name]}`"
        elif name in data.columns and name not in ("id", "create_time", "update_time"):
            source = f"`{name}`"
        else:
            source = "NULL"
        cast = "try_cast" if field.dataType == DEC else "CAST"
        exprs.append(f"{cast}({source} AS {typ}) AS `{name}`")
    return data.selectExpr(*exprs)
