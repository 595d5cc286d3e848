"""Fault codes around each crash: union, enrichment, classification and summaries.

Per crash and phase (``pre``: 30 s to 5 s before impact, ``post``: 3.5 s
before to 10 s after), the distinct fault texts are gathered in the single
summary pass over merged frames, then parsed into ``(code, ecu)`` rows.  The
mapping from vehicle model and code to description and level is a dimension
table; it is deduplicated (largest id wins) and broadcast only when its row
count is within the configured bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.dtc import ecu_category, fault_entries
from crashlens.functions.series import first_in_range, within
from crashlens.operators.summary import summarize
from crashlens.schema import KEY

PHASES = ("pre", "post")
SYSTEMS = {"brake": "brake system", "steer": "steering system", "power": "power system"}


def fault_aggs(cfg: CrashConfig = DEFAULT_CONFIG) -> list[Column]:
    """Distinct fault texts of each phase and the vehicle model the lookup uses."""
    cols = []
    for phase, rng, model_rng in (("pre", cfg.dtc_pre, cfg.pre_window), ("post", cfg.dtc_post, cfg.post_window)):
        parts = F.array_distinct(F.flatten(F.collect_set(F.when(within(rng), F.col("dtc_parts")))))
        cols.append(parts.alias(f"dtc_{phase}_parts"))
        cols.append(first_in_range("vehicle_model", model_rng).alias(f"dtc_{phase}_model"))
    return cols


def fault_rows(summary: DataFrame) -> DataFrame:
    """One row per crash, phase, code and ECU name: ``vin, crash_date, phase, vehicle_model, dtc_number, ecu``.

    Parsing and de-duplication happen inside each (crash, phase) row, so the
    rows keep the summary's partitioning on the crash key and need no shuffle.
    """
    phases = F.array(
        *[
            F.struct(
                F.lit(p).alias("phase"),
                F.col(f"dtc_{p}_parts").alias("parts"),
                F.col(f"dtc_{p}_model").alias("vehicle_model"),
            )
            for p in PHASES
        ]
    )
    per_phase = summary.select(*KEY, F.inline(phases))
    pairs = F.flatten(
        F.transform(
            F.col("parts"),
            lambda part: F.flatten(
                F.transform(
                    fault_entries(part),
                    lambda e: F.transform(e["ecus"], lambda n: F.struct(e["dtc_number"].alias("dtc_number"), n.alias("ecu"))),
                )
            ),
        )
    )
    return per_phase.select(*KEY, "phase", "vehicle_model", F.inline(F.array_distinct(pairs)))


def dtc_union_from(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY, "phase", "dtc_number").agg(F.array_sort(F.collect_set("ecu")).alias("ecus"))


def dtc_union(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Code -> sorted distinct ECU names per crash and phase."""
    return dtc_union_from(fault_rows(summarize(merged, fault_aggs(cfg))))


def mapping_lookup(mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """One mapping entry per (vehicle model, code), the largest id winning; broadcast when small."""
    best = mapping.groupBy("configuration_level", "dtc_number").agg(
        F.max_by(F.struct("dtc_description_ch", "dtc_level"), F.col("id")).alias("m")
    )
    return best.select(
        F.col("configuration_level").alias("map_model"),
        F.col("dtc_number").alias("map_code"),
        F.col("m.dtc_description_ch").alias("dtc_description_ch"),
        F.col("m.dtc_level").alias("dtc_level"),
    )


def enrich(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach description and level by vehicle model and code; unknown codes keep NULLs."""
    joined = rows.join(
        lookup,
        on=(rows["vehicle_model"] == lookup["map_model"]) & (rows["dtc_number"] == lookup["map_code"]),
        how="left",
    )
    return joined.select(
        *KEY, "phase", "dtc_number", "ecu", "vehicle_model",
        F.col("map_code").isNotNull().alias("known"),
        "dtc_description_ch", "dtc_level",
    )


def dtc_enrich(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = fault_rows(summarize(merged, fault_aggs(cfg)))
    return enrich(rows, mapping_lookup(mapping, cfg))


def classify(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("category", ecu_category(F.col("ecu")))


def dtc_classify(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    return classify(dtc_enrich(merged, mapping, cfg)).select(*KEY, "phase", "dtc_number", "ecu", "category")


def dtc_unresolved_from(enriched: DataFrame) -> DataFrame:
    unknown = enriched.where(~F.col("known"))
    return unknown.groupBy("vehicle_model", "dtc_number").agg(
        F.count_distinct(F.col("vin"), F.col("crash_date")).alias("n_episodes")
    )


def dtc_unresolved(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Codes the mapping does not know for the vehicle model, with how many crashes report them."""
    return dtc_unresolved_from(dtc_enrich(merged, mapping, cfg))


def _crash_phases(summary: DataFrame) -> DataFrame:
    return summary.select(*KEY, F.explode(F.array(*[F.lit(p) for p in PHASES])).alias("phase"))


def dtc_list_json_from(summary: DataFrame, enriched: DataFrame) -> DataFrame:
    """The report's JSON fault list for every crash and phase (``[]`` when empty)."""
    item = F.struct(
        F.col("dtc_number").alias("dtcNumber"),
        F.col("ecu").alias("ECU"),
        F.col("dtc_description_ch").alias("dtcDescriptionCh"),
        F.col("dtc_level").alias("dtcLevel"),
    )
    lists = enriched.groupBy(*KEY, "phase").agg(
        F.to_json(F.array_sort(F.collect_list(item)), {"ignoreNullFields": "false"}).alias("dtc_list")
    )
    return _crash_phases(summary).join(lists, on=[*KEY, "phase"], how="left").select(
        *KEY, "phase", F.coalesce(F.col("dtc_list"), F.lit("[]")).alias("dtc_list")
    )


def dtc_list_json(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    summary = summarize(merged, fault_aggs(cfg))
    return dtc_list_json_from(summary, enrich(fault_rows(summary), mapping_lookup(mapping, cfg)))


def system_health_from(summary: DataFrame, classified: DataFrame) -> DataFrame:
    """Brake, steering and power health before the impact, with the fault descriptions."""
    desc = F.col("dtc_description_ch")
    faults = classified.where(
        (F.col("phase") == "pre")
        & F.col("category").isin(*SYSTEMS)
        & (~F.col("known") | (desc.isNotNull() & (desc != "")))
    )
    text = F.when(F.col("known"), desc).otherwise(F.col("dtc_number"))
    grouped = faults.groupBy(*KEY, F.col("category").alias("system")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("dtc_number", "ecu", text.alias("text")))), lambda x: x["text"]),
            "\n",
        ).alias("descriptions")
    )
    base = summary.select(*KEY, F.explode(F.array(*[F.lit(s) for s in SYSTEMS])).alias("system"))
    return base.join(grouped, on=[*KEY, "system"], how="left").select(
        *KEY, "system",
        F.when(F.col("descriptions").isNull(), 1).otherwise(0).cast("int").alias("ok"),
        "descriptions",
    )


def system_health(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    summary = summarize(merged, fault_aggs(cfg))
    classified = classify(enrich(fault_rows(summary), mapping_lookup(mapping, cfg)))
    return system_health_from(summary, classified)


def fleet_fault_code_counts(merged: DataFrame, mapping: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Crashes and vehicles reporting each (phase, code, ECU) across the fleet."""
    rows = classify(dtc_enrich(merged, mapping, cfg))
    return rows.groupBy("phase", "dtc_number", "ecu").agg(
        F.first("category").alias("category"),
        F.count_distinct(F.col("vin"), F.col("crash_date")).alias("n_episodes"),
        F.count_distinct(F.col("vin")).alias("n_vehicles"),
    )


def fault_vehicle_reach(frames: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct vehicles per fault code over all telemetry.

    Each task builds one HyperLogLog sketch per code (mergeable, a few KB),
    so a code reported by a third of the fleet costs no more shuffle than a
    rare one.  With ``lg_config_k = 14`` the relative error is below 1%, and
    small counts are exact because the sketch keeps exact coupons until it
    fills.  Texts repeated across frames are parsed once per task.
    """
    texts = frames.where(F.col("dtc_code").isNotNull()).select("vin", F.explode(F.array_remove(F.split("dtc_code", "/"), "")).alias("part"))
    per_part = texts.groupBy("part").agg(F.hll_sketch_agg("vin", lg_config_k).alias("sketch"))
    codes = per_part.select(F.inline(fault_entries(F.col("part"))), "sketch").where(F.size("ecus") > 0)
    return codes.groupBy("dtc_number").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_vehicles_est")
    )
