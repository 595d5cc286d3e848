"""Collisions, typed vehicle ids, tire pressure losses and marker effects against plain Python loops."""

from __future__ import annotations

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from crashlens.operators.vin_repair import repair_vins
from crashlens.plans import crashes
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def telemetry(tables: str, *columns: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, "signal_frames.parquet"), columns=["vin", "crash_date", "ts", "seq", "impctevntsts", *columns]).to_pylist()


def first_impacts(rows: list[dict]) -> dict:
    found = {}
    for r in rows:
        if r["impctevntsts"] == 1:
            key = r["vin"], r["crash_date"]
            found[key] = min(found.get(key, r["ts"]), r["ts"])
    return found


def present(x) -> bool:
    return x is not None and not math.isnan(x)


def test_collisions_equal_a_loop_over_impacts(spark, tables):
    rows = telemetry(tables, "vehspd")
    impacts, speeds = collections.defaultdict(set), collections.defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["impctevntsts"] == 1:
            impacts[r["vin"]].add(r["ts"])
        if present(r["vehspd"]):
            speeds[r["vin"]][r["ts"]] = r["vehspd"]
    expected = set()
    for vin, times in impacts.items():
        groups = []
        for ts in sorted(times):
            if not groups or ts - groups[-1][-1] > 60_000:
                groups.append([])
            groups[-1].append(ts)
        for group in groups:
            before = [abs(v) for ts, v in speeds[vin].items() if group[0] - 10_000 <= ts <= group[0] - 900 and v != -10_000]
            reports = sum(v == vin and group[0] <= t0 <= group[-1] for (v, _), t0 in first_impacts(rows).items())
            expected.add((vin, group[0], group[-1], len(group), max(before, default=None), reports))
    got = crashes.vehicle_collisions(spark, tables).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_pressure_losses_equal_all_splits(spark, tables):
    columns = {"front_left": "frntletyrepval", "front_right": "frntrityrepval", "rear_left": "reletyrepval", "rear_right": "rerityrepval"}
    rows = telemetry(tables, *columns.values())
    impacts, merged = first_impacts(rows), collections.defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["seq"]):
        key = r["vin"], r["crash_date"]
        if key in impacts and -600_000 <= r["ts"] - impacts[key] <= 60_000:
            for tire, column in columns.items():
                if present(r[column]):
                    merged[*key, tire][r["ts"]] = r[column]
    expected = {}
    for (vin, date, tire), readings in merged.items():
        times = sorted(t for t, v in readings.items() if v != -10_000)
        values, best = [readings[t] for t in times], None
        for cut in range(1, len(times)):
            a, b = sum(values[:cut]) / cut, sum(values[cut:]) / (len(values) - cut)
            spread = round(sum((v - a) ** 2 for v in values[:cut]) + sum((v - b) ** 2 for v in values[cut:]), 6)
            if best is None or spread < best[0]:
                best = spread, times[cut], a, b
        if best and best[2] >= 228 > best[3]:
            expected[vin, date, tire] = best[1:]
    got = {(r.vin, r.crash_date, r.tire): r for r in crashes.tire_pressure_loss(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for key, (changed, before, after) in expected.items():
        row = got[key]
        assert (row.changed_at, row.dt) == (changed, changed - impacts[key[:2]]) and abs(row.mean_before - before) < 1e-6 > abs(row.mean_after - after)


def typo(a: str, b: str) -> bool:
    """Plain check: every way to mistype ``b`` once."""
    if len(a) == len(b):
        swaps = any(b[:i] + b[i + 1] + b[i] + b[i + 2 :] == a for i in range(len(b) - 1))
        return swaps and a != b or sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def repaired(entries, vehicles):
    fold = lambda vin: "".join(c.upper() if c.isascii() else c for c in vin.strip(" "))
    for entry, vin, date in entries:
        same = [v for v, d in vehicles if vin is not None and d == date and fold(v) == fold(vin)]
        near = [v for v, d in vehicles if vin is not None and d == date and typo(fold(v), fold(vin))]
        found = sorted(set(same or near))
        yield entry, found[0] if len(found) == 1 else None, (0 if same else 1) if found else None, tuple(found)


def test_typed_vins_find_their_vehicle(spark, tables):
    entries = [(r["entry_id"], r["vin"], r["crash_date"]) for r in pq.read_table(os.path.join(tables, "typed_requests.parquet")).to_pylist()]
    got = crashes.typed_vin_repair(spark, tables).collect()
    assert collections.Counter((*r[:3], tuple(r.candidates)) for r in got) == collections.Counter(repaired(entries, list(first_impacts(telemetry(tables)))))


def test_every_single_typo_is_found(spark):
    # Made-up ids, short enough to have many neighbours.
    vehicles = [(v, 1) for v in ("ABCD", "ABDC", "abcd ", "XBCD", "A", "AAAA", "ABC")] + [("ABCD", 2)]
    typed = ["ABCD", "ACBD", "ABCE", "BCD", "ABCDE", " abdc", "DCBA", "", None, "AAA", "AB"]
    entries = [(i, vin, date) for i, (vin, date) in enumerate((v, d) for v in typed for d in (1, 2, 3))]
    got = repair_vins(spark.createDataFrame(entries, "entry_id long, vin string, crash_date int"), spark.createDataFrame(vehicles, "vin string, crash_date int")).collect()
    assert {(*r[:3], tuple(r.candidates)) for r in got} == set(repaired(entries, vehicles))


def test_marker_effects_equal_two_full_runs(spark, tables):
    found = crashes.marker_distortion(spark, tables).collect()
    assert found and all(r.reported != r.cleaned for r in found)
    styles = {(r.vin, r.crash_date): r.style for r in crashes.driving_style(spark, tables).collect()}
    tires = {(r.vin, r.crash_date, f"{r.phase}/{r.tire}"): r.status for r in crashes.tire_health(spark, tables).collect()}
    for r in found:
        if r.finding == "driving_style":
            assert styles[r.vin, r.crash_date] == r.reported
        if r.finding == "tire_health":
            assert tires.get((r.vin, r.crash_date, r.part)) == r.reported
