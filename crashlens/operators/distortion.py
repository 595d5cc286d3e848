"""Findings that change once the missing-value marker no longer counts as a measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.series import is_numeric
from crashlens.operators import motion, safety
from crashlens.schema import KEY, SIGNAL_TYPES

# Each finding's operator, the text that tells its parts apart, and its value.
FINDINGS = {
    "driving_style": (motion.driving_style, "''", "style"),
    "impact_direction": (motion.impact_direction, "''", "doa"),
    "insulation_check": (safety.insulation_check, "''", "ok"),
    "hazard_light_check": (safety.hazard_light_check, "''", "ok"),
    "tire_health": (safety.tire_health, "concat(phase, '/', tire)", "status"),
    "door_status": (safety.door_status, "door", "status"),
}
SIGNALS_READ = [
    "vehicle_model", "driving_mode", "position", "totodoacrt", "driving_duration", "expipvswitch", "appauthstatus", "vehspd", "lonaccr",
    "lataccr", "accrsnsrazre", "accrsnsrazfrntle", "accrsnsrazfrntri", "brkpedlperct", "vcuaccrpedlrat", "frntletyrepval", "frntrityrepval",
    "reletyrepval", "rerityrepval", "drvrocupcysts", "doordrvrsts", "doorpasssts", "doorlerests", "doorrirests", "stsofindcr", "hvbattinsulrn",
]
STATUS_CODES = ["basic_expipv_switch_status", "basic_appauth_status"]


def without_marker(merged: DataFrame, sentinel: float) -> DataFrame:
    """Merged frames whose numeric signals are NULL where they held the marker."""
    clean = {n: F.when(F.col(n) != sentinel, F.col(n)) for n in merged.columns if n in SIGNAL_TYPES and is_numeric(n)}
    return merged.withColumns(clean)


def all_findings(merged: DataFrame, value: str, cfg: CrashConfig) -> DataFrame:
    """``finding``, ``part`` and its value as text, for every crash."""
    named = lambda df, finding, part, found: df.select(*KEY, F.lit(finding).alias("finding"), part.alias("part"), F.col(found).cast("string").alias(value))
    facts = motion.vehicle_facts(merged, cfg)
    rows = [named(facts, "vehicle_facts", F.lit(code), code) for code in STATUS_CODES]
    rows += [named(op(merged, cfg), finding, F.expr(part), found) for finding, (op, part, found) in FINDINGS.items()]
    union = rows[0]
    for more in rows[1:]:
        union = union.unionByName(more)
    return union


def marker_distortion(merged: DataFrame, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Findings as ``reported`` from the merged frames, and ``cleaned`` of the marker, where the two differ.

    Of the signals, ``merged`` needs only ``SIGNALS_READ``.
    """
    both = all_findings(merged, "reported", cfg).join(all_findings(without_marker(merged, cfg.sentinel), "cleaned", cfg), [*KEY, "finding", "part"], "full")
    return both.where(~F.col("reported").eqNullSafe(F.col("cleaned")))
