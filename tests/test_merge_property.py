"""Frame merging equals a plain-Python merge on random rows with gaps, NaN, sentinels and repeats."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st

from crashlens.operators import episodes
from tests.frames import S, T0, frames

values = st.one_of(st.none(), st.just(float("nan")), st.just(S), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2)))
codes = st.one_of(st.none(), st.sampled_from(["", "A", "B/A", "A//C", "/"]))
row = st.fixed_dictionaries({"dt": st.sampled_from([-3000, -2000, -1000, 0, 1000]), "vehspd": values, "dtc_code": codes,
                             "doordrvrsts": st.one_of(st.none(), st.integers(0, 2))})


def _expected(rows):
    out = {}
    for seq, r in enumerate(rows, start=1):
        out.setdefault(r["dt"], []).append((seq, r))
    merged = {}
    for dt, group in out.items():
        def latest(name, fractional):
            present = [(s, r[name]) for s, r in group if r[name] is not None and not (fractional and math.isnan(r[name]))]
            return max(present)[1] if present else None
        parts = sorted({p for _, r in group if r["dtc_code"] is not None for p in r["dtc_code"].split("/") if p})
        merged[dt] = (len(group), latest("vehspd", True), latest("doordrvrsts", False), parts)
    return merged


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=12))
def test_merge_matches_python(spark, rows):
    rows = [{"dt": 0, "impctevntsts": 1, "vehspd": None, "dtc_code": None, "doordrvrsts": None}] + rows
    df = episodes.merged_episodes(frames(spark, [dict(r, seq=i + 1) for i, r in enumerate(rows)]))
    got = {r.ts - T0: (r.n_rows, r.vehspd, r.doordrvrsts, r.dtc_parts) for r in df.collect()}
    assert got == _expected(rows)
