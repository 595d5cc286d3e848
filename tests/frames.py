"""Build small telemetry tables for tests: unspecified signals are NULL."""

from __future__ import annotations

from crashlens.schema import FRAME_SCHEMA
from crashlens.sources.tables import conform_frames

VIN = "TESTVIN0000000001"
DATE = 20240101
T0 = 1_704_067_200_000
S = -10000.0


def frames(spark, rows: list[dict]):
    """Rows given as dicts (``dt`` in ms from the impact, or ``ts``); an impact row is added at dt 0
    unless one is given.  ``seq`` defaults to the row's position."""
    full = []
    if not any(r.get("impctevntsts") == 1 for r in rows):
        rows = [{"dt": 0, "impctevntsts": 1}] + rows
    for i, r in enumerate(rows):
        r = dict(r)
        ts = r.pop("ts", None)
        dt = r.pop("dt", 0)
        full.append({
            "seq": r.pop("seq", i + 1), "vin": r.pop("vin", VIN), "vid": "vid-test", "warning_id": "W-TEST",
            "crash_date": r.pop("crash_date", DATE), "ts": ts if ts is not None else T0 + dt, **r,
        })
    names = FRAME_SCHEMA.fieldNames()
    data = [tuple(row.get(n) for n in names) for row in full]
    return conform_frames(spark.createDataFrame(data, FRAME_SCHEMA))
