"""Hand-worked cases for episodes, merging and the per-crash diagnostics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crashlens.operators import distortion, episodes, motion, safety
from tests.frames import S, T0, frames


def merged(spark, rows):
    return episodes.merged_episodes(frames(spark, rows))


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_episode_range_is_inclusive(spark):
    rows = [{"dt": d} for d in (-600001, -600000, 60000, 60001)]
    got = sorted(r.dt for r in episodes.crash_episodes(frames(spark, rows)).collect())
    assert got == [-600000, 0, 60000]


def test_first_impact_takes_largest_seq_at_earliest_impact(spark):
    rows = [
        {"dt": 0, "impctevntsts": 1, "seq": 5, "impctevntsts_ts": T0 + 7},
        {"dt": 0, "impctevntsts": 1, "seq": 9, "impctevntsts_ts": T0},
        {"dt": 5000, "impctevntsts": 1, "seq": 20},
        {"dt": 100, "impctevntsts": None, "seq": 21},
    ]
    a = one(episodes.first_impact(frames(spark, rows)))
    assert (a.t0, a.seq, a.impctevntsts_ts, a.n_impact_rows) == (T0, 9, T0, 3)


def test_merge_keeps_latest_present_value_and_unites_codes(spark):
    rows = [
        {"dt": -1000, "vehspd": 10.0, "seq": 10, "dtc_code": "B/A"},
        {"dt": -1000, "vehspd": None, "seq": 11, "dtc_code": "A"},
        {"dt": -1000, "vehspd": float("nan"), "seq": 12},
        {"dt": -2000, "vehspd": 10.0, "seq": 20},
        {"dt": -2000, "vehspd": S, "seq": 21, "dtc_code": ""},
    ]
    m = {r.dt: r for r in merged(spark, rows).collect()}
    assert m[-1000].vehspd == 10.0 and m[-1000].n_rows == 3
    assert m[-1000].dtc_parts == ["A", "B"]
    assert m[-2000].vehspd == S and m[-2000].dtc_parts == []


def test_vehicle_facts_last_valid_and_mode(spark):
    rows = [
        {"dt": -3000, "totodoacrt": 5.0, "expipvswitch": 3},
        {"dt": -2000, "totodoacrt": S, "expipvswitch": 3},
        {"dt": -1000, "totodoacrt": None, "expipvswitch": 1},
        {"dt": -500, "expipvswitch": 1},
    ]
    f = one(motion.vehicle_facts(merged(spark, rows)))
    assert f.basic_totodoacrt == 5.0
    assert f.basic_expipv_switch_status == 1
    assert f.basic_appauth_status == -1


def test_snapshot_second_latest_and_signed_peak(spark):
    rows = [
        {"dt": -4000, "lonaccr": 10.0, "vehspd": 99.0},
        {"dt": -3000, "lonaccr": 20.0, "vehspd": 4.0},
        {"dt": -2000, "lonaccr": S, "vehspd": -9.0},
        {"dt": -1000, "lonaccr": 30.0, "vehspd": 6.0},
    ]
    s = one(motion.pre_crash_snapshot(merged(spark, rows)))
    assert s.prev_lonaccr == 20.0
    assert s.prev_vehspd == -9.0
    only = one(motion.pre_crash_snapshot(merged(spark, [{"dt": -1000, "lataccr": 7.0}])))
    assert only.prev_lataccr == 7.0
    tie = one(motion.pre_crash_snapshot(merged(spark, [{"dt": -2000, "vehspd": -5.0}, {"dt": -1000, "vehspd": 5.0}])))
    assert tie.prev_vehspd == 5.0


def test_assist_first_run_stops_at_null(spark):
    rows = [{"dt": -5000 + 1000 * i, "noasysstsfrmadd": v} for i, v in enumerate([0, 3, 4, None, 5])]
    a = one(motion.driver_assist_activity(merged(spark, rows)))
    assert (a.noa_start, a.noa_end) == (T0 - 4000, T0 - 3000)
    assert a.acc_start is None and a.fcw_status == 0


def test_driving_style_counts_sentinel_jumps(spark):
    rows = [{"dt": -3000, "vehspd": 50.0}, {"dt": -2000, "vehspd": S}, {"dt": -1000, "vehspd": 50.0}]
    d = one(motion.driving_style(merged(spark, rows)))
    assert (d.n_conditions, d.style) == (1, "fairly_smooth")
    calm = one(motion.driving_style(merged(spark, [{"dt": -1000, "vehspd": 50.0}])))
    assert calm.style == "very_smooth"


def _peak_rows(lon, lat):
    rows = [{"dt": -1000 * i, "lonaccr": 0.0, "lataccr": 0.0} for i in range(1, 6)]
    return [{"dt": 0, "impctevntsts": 1, "lonaccr": lon, "lataccr": lat}] + rows


def test_impact_direction_sectors(spark):
    expected = {(-1.0, 0.0): 0, (0.0, -1.0): 90, (1.0, 0.0): 180, (0.0, 1.0): 270, (0.05, 0.0): 360}
    for (lon, lat), doa in expected.items():
        assert one(motion.impact_direction(merged(spark, _peak_rows(lon, lat)))).doa == doa
    too_few = [{"dt": 0, "impctevntsts": 1, "lonaccr": 1.0, "lataccr": 0.0}, {"dt": -1000, "lonaccr": 0.0, "lataccr": 0.0}]
    assert one(motion.impact_direction(merged(spark, too_few))).doa == 360


def test_peak_earliest_wins_ties(spark):
    rows = [{"dt": -1000 * i, "lonaccr": 3.0, "lataccr": 4.0} for i in range(1, 6)]
    rows = [{"dt": 0, "impctevntsts": 1, "lonaccr": -3.0, "lataccr": -4.0}] + rows
    p = one(motion.peak_acceleration(merged(spark, rows)))
    assert p.peak_ts == T0 - 5000 and math.isclose(p.magnitude, 5.0)


def test_pedal_behaviour_tolerance_edge(spark):
    rows = [{"dt": -2000, "brkpedlperct": 0.01, "vcuaccrpedlrat": 50.0}, {"dt": -1000, "brkpedlperct": 0.01, "vcuaccrpedlrat": 50.0}]
    assert one(motion.pedal_behaviour(merged(spark, rows))).behaviour == "normal_braking"


def test_tires_low_high_and_lost(spark):
    rows = [{"dt": -9000 + 1000 * i, "frntletyrepval": v} for i, v in enumerate([250.0, 200.0, 450.0, 300.0, 300.0, 300.0])]
    t = {r.tire: r for r in safety.tire_health(merged(spark, rows)).where(F.col("phase") == "pre").collect()}
    assert (t["front_left"].status, t["front_left"].low_min, t["front_left"].high_max) == ("low_high", 200.0, 450.0)
    assert t["front_right"].status == "signal_lost"
    flat = [{"dt": -9000 + 1000 * i, "frntletyrepval": 100.0} for i in range(6)]
    f = {r.tire: r for r in safety.tire_health(merged(spark, flat)).where(F.col("phase") == "pre").collect()}
    assert f["front_left"].status == "signal_lost"


def test_post_checks_edges(spark):
    rows = [
        {"dt": -1000, "drvrwinperctposn": 20.0, "hvbattinsulrn": 450.0, "stsofindcr": 3, "frntmotmodsts": 1, "remotmodsts": 1},
        {"dt": 1000, "stsofindcr": 4, "frntmotmodsts": 19, "remotmodsts": 2, "vcuhvst": 3},
    ]
    m = merged(spark, rows)
    w = {r.window: r for r in safety.window_drop_check(m).collect()}
    assert w["driver"].ok == 1 and w["passenger"].ok is None
    assert one(safety.insulation_check(m)).ok == 1
    assert one(safety.hazard_light_check(m)).ok == 0
    assert one(safety.high_voltage_check(m)).ok == 1
    d = {r.motor: r.discharged for r in safety.motor_discharge_check(m).collect()}
    assert d == {"front": 1, "rear": 0}
    none = merged(spark, [{"dt": 1000, "frntmotmodsts": int(S)}])
    assert {r.motor: r.discharged for r in safety.motor_discharge_check(none).collect()}["front"] is None


def test_doors_and_exit(spark):
    base = {"doorpasssts": 2, "doorlerests": 2, "doorrirests": 2, "drvrocupcysts": 1}
    rows = [
        {"dt": 1000, "doordrvrsts": 2, **base},
        {"dt": 2000, "doordrvrsts": 1, **base},
        {"dt": 3000, "doordrvrsts": 0, **dict(base, drvrocupcysts=0)},
    ]
    d = {r.door: r for r in safety.door_status(merged(spark, rows)).collect()}
    assert d["driver"].status == "possibly_damaged" and d["passenger"].status == "closed"
    assert one(safety.driver_exit(merged(spark, rows))).exit_s == 3.0
    opened = [{"dt": 1000, "doordrvrsts": 2, **base}, {"dt": 4500, "doordrvrsts": 1, **base}]
    d2 = {r.door: r for r in safety.door_status(merged(spark, opened)).collect()}
    assert (d2["driver"].status, d2["driver"].open_s) == ("opened", 4.5)
    empty = {r.door: r.status for r in safety.door_status(merged(spark, [{"dt": 1000, "doordrvrsts": 0}])).collect()}
    assert set(empty.values()) == {"closed"}
    groups = safety.door_status_groups(merged(spark, rows)).orderBy("group_no").collect()
    assert [(g.group_no, g.doors, g.status) for g in groups] == [
        (1, ["driver"], "possibly_damaged"), (2, ["passenger", "rear_left", "rear_right"], "closed")
    ]


def test_valid_samples_and_complete_frames(spark):
    rows = [
        {"dt": -2000, "vehspd": S, "doordrvrsts": 2, "seq": 30},
        {"dt": -2000, "vehspd": 5.0, "doordrvrsts": 2, "seq": 31},
        {"dt": -1000, "vehspd": float("nan"), "doordrvrsts": None, "seq": 32},
    ]
    f = frames(spark, rows)
    assert sorted(r.seq for r in episodes.valid_samples(f, "vehspd").collect()) == [31]
    done = episodes.complete_frames(f, ["doordrvrsts"]).collect()
    assert sorted((r.ts - T0, r.seq) for r in done) == [(-2000, 31)]


def test_episode_join_is_the_same_broadcast_or_shuffled(spark):
    import os

    from crashlens.sources.tables import read_frames
    from tests.conftest import data_root

    frames_ = read_frames(spark, os.path.join(data_root(), "sf0.001"))
    whole = sorted(tuple(r) for r in episodes.crash_episodes(frames_).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(tuple(r) for r in episodes.crash_episodes(frames_).collect()) == whole
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_merged_frames_are_shuffled_once(spark):
    telemetry = frames(spark, [{"dt": -1000, "vehspd": 10.0}])
    anchors = episodes.first_impact(telemetry)
    rows = episodes.episode_rows(telemetry, anchors)
    before = shuffles(rows)
    merged_rows = episodes.merge_frames(rows)
    for df in (merged_rows, motion.vehicle_facts(merged_rows), safety.tire_pressure_loss(merged_rows)):
        assert shuffles(df) <= before + 1


def test_more_crashes_are_merged_in_more_tasks(spark, monkeypatch):
    rows = [{"vin": f"V{i}", "dt": d, "impctevntsts": int(d == 0), "vehspd": float(i)} for i in range(40) for d in (-500, 0)]
    few = merged(spark, rows)
    monkeypatch.setattr(episodes, "CRASHES_PER_TASK", 2)
    many = merged(spark, rows)
    assert many.rdd.getNumPartitions() == 20 > few.rdd.getNumPartitions()
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_merging_tasks_are_not_joined_when_partitions_are_many(spark, monkeypatch):
    rows = [{"vin": f"V{i}", "dt": 0, "impctevntsts": 1} for i in range(40)]
    monkeypatch.setattr(episodes, "CRASHES_PER_TASK", 1)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert merged(spark, rows).rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_marker_findings_need_only_the_signals_named(spark):
    rows = merged(spark, [{"dt": d, "hvbattinsulrn": v} for d, v in ((-500, S), (0, 600.0), (500, 600.0))])
    whole = distortion.marker_distortion(rows).collect()
    some = distortion.marker_distortion(rows.select("vin", "crash_date", "ts", "t0", "dt", *distortion.SIGNALS_READ)).collect()
    assert sorted(map(tuple, some)) == sorted(map(tuple, whole)) and "insulation_check" in {r.finding for r in some}
