"""Similar crashes and fleet percentiles against plain Python over the same telemetry."""

from __future__ import annotations

import bisect
import collections
import datetime
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crashlens.operators import similar
from crashlens.operators.percentiles import QUANTILES, SIGNALS, daily_summaries, range_percentiles
from crashlens.plans import crashes
from crashlens.sources.tables import read_frames
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request) -> str:
    return os.path.join(data_root(), request.param)


def telemetry(tables: str, *columns: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, "signal_frames.parquet"), columns=list(columns)).to_pylist()


def warped(a: list[float], b: list[float]) -> float:
    best = {(-1, -1): 0.0}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i, j] = abs(x - y) + min(best.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return best[len(a) - 1, len(b) - 1]


def test_similar_crashes_equal_a_full_comparison(spark, tables):
    impacts, speeds = {}, collections.defaultdict(dict)
    for r in sorted(telemetry(tables, "vin", "crash_date", "ts", "seq", "impctevntsts", "vehspd"), key=lambda r: r["seq"]):
        key = r["vin"], r["crash_date"]
        if r["impctevntsts"] == 1:
            impacts[key] = min(impacts.get(key, r["ts"]), r["ts"])
        if r["vehspd"] is not None and not math.isnan(r["vehspd"]):
            speeds[key][r["ts"]] = r["vehspd"]
    courses = {key: [v for ts, v in sorted(speeds[key].items()) if -30_000 <= ts - t0 <= 10_000 and v != -10_000] for key, t0 in impacts.items()}
    courses = {key: course for key, course in courses.items() if course}
    expected = {}
    for key, course in courses.items():
        near = sorted((round(warped(course, other), 2), *o) for o, other in courses.items() if impacts[o] < impacts[key])
        for rank, (distance, *other) in enumerate(near[:5], 1):
            expected[(*key, rank)] = (*other, pytest.approx(distance, abs=0.011))
    got = {(r.vin, r.crash_date, r.rank): (r.other_vin, r.other_date, r.distance) for r in crashes.similar_crashes(spark, tables).collect()}
    assert got == expected


def test_equal_courses_are_measured_once(monkeypatch):
    measured = []
    monkeypatch.setattr(similar, "warped_distance", lambda a, *rest, real=similar.warped_distance: measured.append(a.shape[1]) or real(a, *rest))
    count = 400
    speeds = [[0.0] * 5 if i % 2 else [50.0, 40.0, 0.0] for i in range(count)]
    crashes_ = pa.table({"vin": [f"V{count - i:04d}" for i in range(count)], "crash_date": pa.array([20240101] * count, pa.int32()), "t0": range(count), "speeds": speeds, "most": [95.0] * count})
    others = crashes_.drop_columns("most").rename_columns([*similar.OTHER_KEY, "other_t0", "other_speeds"])
    found = [r for r in similar.nearest_earlier(crashes_, others).to_pylist() if r["vin"] == "V0001"]
    # The last crash stood still, as did every second one before; later crashes have smaller ids.
    assert [(r["other_vin"], r["distance"]) for r in found] == [(f"V{n:04d}", 0.0) for n in (3, 5, 7, 9, 11)]
    assert sum(measured) <= 4


def day(number: int) -> datetime.date | None:
    try:
        return datetime.datetime.strptime(str(number), "%Y%m%d").date()
    except ValueError:
        return None


def holds(values: list[float], row) -> None:
    """Every percentile is one of the sorted values and its rank is close enough."""
    assert row.n_values == len(values)
    for name, q in QUANTILES.items():
        first, last = bisect.bisect_left(values, row[name]) + 1, bisect.bisect_right(values, row[name])
        assert first <= last
        off = max(first - q * len(values), q * len(values) - last, 0)
        assert off < 1 or off <= 0.01 * len(values)


def test_percentiles_are_close_to_those_of_all_values(spark, tables):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in telemetry(tables, "crash_date", *SIGNALS):
        for name in SIGNALS if day(r["crash_date"]) else []:
            value = r[name]
            days[r["crash_date"]][name] += [value] if value is not None and not math.isnan(value) and value != -10_000 else []
    got = {(r.signal, r.last_date): r for r in crashes.fleet_signal_percentiles(spark, tables).collect()}
    expected = {}
    for last in days:
        recent = [d for d in days if 0 <= (day(last) - day(d)).days < 30]
        for name in SIGNALS:
            values = sorted(v for d in recent for v in days[d][name])
            if values:
                expected[name, last] = values
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        holds(values, got[key])

    first, last = min(days), max(days)
    for r in range_percentiles(daily_summaries(read_frames(spark, tables)), first, last).collect():
        holds(sorted(v for d in days.values() for v in d[r.signal]), r)
