"""Jobs without reference SQL, checked against straightforward Python on the stored tables."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest

from crashlens.operators.dictionary import camel_case
from crashlens.plans import crashes, dictionary, reports, studies
from crashlens.schema import MAPPING_COLUMNS
from tests.conftest import data_root


def _tables(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_mapping_refresh_brute_force(spark, table_set):
    tables = _tables(table_set)
    responses = pd.read_parquet(os.path.join(tables, "dtc_responses.parquet"))
    mapping = pd.read_parquet(os.path.join(tables, "dtc_mapping.parquet"))
    cands = {}
    for r in responses.itertuples():
        if r.resp_code != "00000":
            continue
        try:
            body = json.loads(r.resp_body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or not isinstance(body.get("respData"), list):
            continue
        for pos, item in enumerate(body["respData"]):
            if not isinstance(item, dict):
                continue
            row = {"configuration_level": r.configuration_level}
            for c in MAPPING_COLUMNS[2:]:
                if c == "dtc_description_ch":
                    v = item.get("dtcDescriptionCh")
                    v = item.get("dtcDescriptionCn") if v is None else v
                else:
                    v = item.get(camel_case(c))
                row[c] = "" if v is None else (v if isinstance(v, str) else json.dumps(v))
            key = (row["configuration_level"], row["dtc_number"], row["dtc_level"])
            rank = (r.received_at, r.response_id, pos)
            if key not in cands or rank > cands[key][0]:
                cands[key] = (rank, row)
    expected = []
    matched = set()
    for m in mapping.to_dict("records"):
        key = (m["configuration_level"], m["dtc_number"], m["dtc_level"])
        if key in cands:
            matched.add(key)
            m = {**m, **cands[key][1]}
        expected.append(tuple(m[c] for c in MAPPING_COLUMNS[1:]))
    expected += [tuple(v[1][c] for c in MAPPING_COLUMNS[1:]) for k, v in cands.items() if k not in matched]
    got = dictionary.dtc_mapping_refresh(spark, tables).collect()
    assert sorted(tuple(r[c] for c in MAPPING_COLUMNS[1:]) for r in got) == sorted(expected)
    stored_ids = set(mapping["id"])
    assert len({r.id for r in got}) == len(got)
    assert {r.id for r in got if r.id in stored_ids} == stored_ids


def test_category_registration_brute_force(spark):
    tables = _tables("sf0.01")
    stored = pd.read_parquet(os.path.join(tables, "report_categories.parquet")).to_dict("records")
    lines = pd.read_parquet(os.path.join(tables, "recipient_lines.parquet"))
    shown = lines[lines.list_name == "signals_shown"].sort_values(["line_no", "line_id"])
    signal_list = ",".join((x or "").strip("'") for x in shown.line)
    table = [dict(r) for r in stored]
    added = []
    for bt, res in ((1, "crash_reports"), (5, "impact_reports")):
        hits = [r for r in table + added if (r["business_type"], r["db_result"]) == (bt, res)]
        for r in hits:
            r["signal_list"] = signal_list
        if not hits:
            added.append({"business_type": bt, "description": "airbag crash", "level": "L2", "signal_list": signal_list,
                          "db_source": "signal_frames", "db_result": res})
    cols = ["business_type", "description", "level", "signal_list", "db_source", "db_result"]
    got = reports.category_upsert(spark, tables).collect()
    assert sorted(tuple(r[c] for c in cols) for r in got) == sorted(tuple(r[c] for c in cols) for r in table + added)
    assert {r.id for r in got} >= {r["id"] for r in stored} and len({r.id for r in got}) == len(got)


def _lloyd_best(x, restarts=200, seed=0):
    rng = np.random.default_rng(seed)
    best = None
    for _ in range(restarts):
        c = x[rng.choice(len(x), 2, replace=False)]
        for _ in range(100):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == k].mean(0) if (lab == k).any() else c[k] for k in range(2)])
            if np.allclose(new, c):
                break
            c = new
        cost = ((x - c[lab]) ** 2).sum()
        best = cost if best is None else min(best, cost)
    return best


def test_kmeans_acceptance_on_stored_points(spark):
    tables = _tables("sf0.01")
    whitened = studies.whiten_features(spark, tables).toPandas()
    x = np.array(whitened.whitened.tolist())
    cent = studies.kmeans_centroids(spark, tables).orderBy("centroid_no").toPandas()
    c = np.array(cent.centroid.tolist())
    d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    lab = np.where(d[:, 0] <= d[:, 1], 0, 1)
    for k in range(2):
        assert np.abs(c[k] - x[lab == k].mean(0)).max() < 1e-3
        assert cent.n_points[k] == (lab == k).sum()
    assert ((x - c[lab]) ** 2).sum() <= _lloyd_best(x) * 1.01


def test_severity_quantiles_within_rank_tolerance(spark):
    tables = _tables("sf0.01")
    peaks = crashes.peak_acceleration(spark, tables).toPandas()
    merged = crashes.merge_frames(spark, tables).where("dt = 0").select("vin", "crash_date", "vehicle_model").toPandas()
    samples = peaks.merge(merged, on=["vin", "crash_date"]).dropna(subset=["magnitude"])
    got = crashes.impact_severity_quantiles(spark, tables).toPandas()
    for r in got.itertuples():
        vals = np.sort(samples[samples.vehicle_model.isna() if r.vehicle_model is None else samples.vehicle_model == r.vehicle_model].magnitude.values)
        assert r.n_episodes == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * len(vals))) <= max(0.01 * len(vals), 1)


def test_crash_feature_clusters_against_sql_features(spark):
    from crashlens.operators import diagnostics_sql
    from tests.compare import duck

    tables = _tables("sf0.01")
    cols, ext = duck(tables, diagnostics_sql.PRE_CRASH_EXTREMES_SQL)
    ext = pd.DataFrame(ext, columns=cols)
    cols, peak = duck(tables, diagnostics_sql.PEAK_ACCELERATION_SQL)
    peak = pd.DataFrame(peak, columns=cols)
    feats = ext.merge(peak, on=["vin", "crash_date"])
    feats = feats.assign(brake=feats.prev_min_lonaccr.abs())[["vin", "crash_date", "prev_max_speed", "magnitude", "brake"]].dropna()
    x = feats[["prev_max_speed", "magnitude", "brake"]].to_numpy(dtype=float)
    s = x.std(axis=0)
    x = x / np.where(s == 0, 1.0, s)
    got = studies.crash_feature_clusters(spark, tables).toPandas()
    merged = feats[["vin", "crash_date"]].assign(i=range(len(feats))).merge(got, on=["vin", "crash_date"])
    assert len(merged) == len(feats) == len(got)
    lab = merged.sort_values("i").cluster.to_numpy()
    dist = merged.sort_values("i").distance.to_numpy()
    cost = 0.0
    for k in (0, 1):
        pts = x[lab == k]
        centre = pts.mean(axis=0)
        assert np.allclose(np.sqrt(((pts - centre) ** 2).sum(axis=1)), dist[lab == k], atol=1e-3)
        cost += ((pts - centre) ** 2).sum()
    assert cost <= _lloyd_best(x) * 1.01
