"""Signal coverage, assist involvement, chart data and the narrative on hand-worked telemetry."""

from __future__ import annotations

from crashlens.operators import fleet
from crashlens.operators.episodes import merged_episodes
from crashlens.operators.report import crash_findings, narrative_column
from crashlens.sources.text_lists import signal_names
from tests.frames import DATE, T0, VIN, S, frames


def test_signal_coverage_counts_readings_markers_and_silence(spark):
    rows = [{"dt": 0, "impctevntsts": 1, "vehspd": 50.0, "vehicle_model": "K1"}, {"dt": -1000, "vehspd": S}, {"dt": -2000, "vehspd": float("nan")},
            {"dt": 0, "vin": "OTHER", "impctevntsts": 1, "vehicle_model": "K1"}, {"dt": 0, "vin": "THIRD", "impctevntsts": 1, "vehspd": 1.0}]
    got = {(r.vehicle_model, r.signal): tuple(r)[2:] for r in fleet.signal_coverage(merged_episodes(frames(spark, rows))).collect()}
    assert got["K1", "vehspd"] == (2, 1, 4, 1, 1)
    assert got["K1", "brkpedlperct"] == (2, 2, 4, 0, 0)
    assert got[None, "vehspd"] == (1, 0, 1, 1, 0)
    assert len(got) == 2 * len(fleet.COVERED_SIGNALS)


def test_assist_involvement_counts_activity_and_missing_warnings(spark):
    rows = [{"dt": 0, "impctevntsts": 1, "soft_version": "1.0", "adsaccstsfrmadd": 1}, {"dt": -3000, "adsaccstsfrmadd": 4},
            {"dt": 0, "vin": "OTHER", "impctevntsts": 1, "soft_version": "1.0", "adsaccstsfrmadd": 6}, {"dt": -15000, "vin": "OTHER", "adsfcwstsfrmadd": 2}]
    got = {(r.soft_version, r.feature): tuple(r)[2:] for r in fleet.assist_involvement(merged_episodes(frames(spark, rows))).collect()}
    assert got == {("1.0", "acc"): (2, 2, 1, 1), ("1.0", "noa"): (2, 0, 0, 0), ("1.0", "lcc"): (2, 0, 0, 0), ("1.0", "aeb"): (2, 0, 0, 0)}


def test_chart_series_of_listed_signals(spark):
    lines = spark.createDataFrame([("shown", "' VehSpd '"), ("shown", "vehspd"), ("shown", " "), ("shown", None), ("shown", "position"), ("other", "LatAccr")], "list_name string, line string")
    shown = signal_names(lines, "shown", ["vehspd", "lataccr"])
    assert shown == ["vehspd"]
    merged = merged_episodes(frames(spark, [{"dt": 0, "impctevntsts": 1, "vehspd": 5.0}, {"dt": -400_000, "vehspd": 7.0}, {"dt": 10, "vehspd": S}]), text=False)
    assert sorted(map(tuple, fleet.chart_series(merged, shown).collect())) == [(VIN, DATE, "vehspd", T0 - 400_000, -400_000, 7.0), (VIN, DATE, "vehspd", T0, 0, 5.0)]
    assert fleet.chart_series(merged, []).count() == 0


def test_narrative_rounds_halves_to_even_and_names_unknowns(spark):
    doors = {"doordrvrsts": 2, "doorpasssts": 2, "doorlerests": 2, "doorrirests": 2}
    rows = [{"dt": 0, "impctevntsts": 1, "vehspd": 62.5, "lonaccr": -0.004, "driving_mode": "sport_plus"}, {"dt": 12_034, "drvrocupcysts": 0, **doors}]
    mapping = spark.createDataFrame([], "id long, configuration_level string, dtc_number string, dtc_description_ch string, dtc_level string")
    text = crash_findings(merged_episodes(frames(spark, rows)), mapping).select(narrative_column()).first()[0]
    assert text.startswith(f"Vehicle {VIN} had a severe crash on {DATE}; airbags deployed. Drive mode sport_plus, belt not worn, style very_smooth, motion unknown.")
    assert "speed 62 km/h, accelerator unknown %, brake unknown %. At impact: 0.00 g longitudinal, unknown g lateral, pedals unknown." in text
    assert "Driver exit: " in text and text.endswith(".")
