"""The full crash report: layout, per-crash independence and request-driven runs."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from crashlens.plans import reports
from crashlens.schema import KEY, REPORT_SCHEMA
from crashlens.sources.tables import read_frames
from tests.conftest import data_root


def test_report_rows_layout_and_content(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows, _ = reports.build_reports(spark, tables)
    assert rows.schema.names == REPORT_SCHEMA.names
    got = rows.collect()
    anchors = read_frames(spark, tables).where(F.col("impctevntsts") == 1).select(*KEY).distinct().count()
    assert len(got) == anchors
    for r in got:
        assert r.reportid == r.warningid and r.card_title.startswith("Crash analysis report VIN-")
        assert isinstance(json.loads(r.prev_dtc_list), list) and isinstance(json.loads(r.post_dtc_list), list)
        assert r.post_impact_doa in (0, 45, 90, 135, 180, 225, 270, 315, 360)
        assert r.post_summary.startswith(f"Vehicle {r.vin} had a severe crash on {r.crash_date}; ")


def test_fleet_run_equals_single_vehicle_runs(spark):
    tables = os.path.join(data_root(), "sf0.01")
    frames = read_frames(spark, tables)
    vins = [r.vin for r in frames.where(F.col("impctevntsts") == 1).select("vin").distinct().orderBy("vin").limit(2).collect()]
    fleet, _ = reports.build_reports(spark, tables)
    cols = [c for c in REPORT_SCHEMA.names if c not in ("id", "create_time", "update_time")]
    fleet_rows = {tuple(r) for r in fleet.where(F.col("vin").isin(vins)).select(*cols).collect()}
    single = set()
    for v in vins:
        one, _ = reports.build_reports(spark, tables, frames=frames.where(F.col("vin") == v))
        single |= {tuple(r) for r in one.select(*cols).collect()}
    assert fleet_rows == single


def test_backfill_answers_each_requested_environment(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = reports.crash_backfill(spark, tables).collect()
    reqs = spark.read.parquet(os.path.join(tables, "crash_requests.parquet"))
    with_data = reqs.join(read_frames(spark, tables).where(F.col("impctevntsts") == 1).select(*KEY).distinct(), KEY, "left_semi")
    assert len(rows) == with_data.select(*KEY, "env").distinct().count()
    suffix = {0: "_dev", 1: "_pre", 2: ""}
    for r in rows:
        assert r.reportid.startswith(r.warningid)
        assert r.reportid[len(r.warningid):] in set(suffix.values()) | {"_branch"}


def test_summary_prompts_one_per_crash(spark):
    tables = os.path.join(data_root(), "sf0.001")
    prompts = reports.summary_prompts(spark, tables).collect()
    crashes = read_frames(spark, tables).where(F.col("impctevntsts") == 1).select(*KEY).distinct().count()
    assert len(prompts) == crashes
    for p in prompts:
        assert f"Vehicle: {p.vin}" in p.prompt and "Driving style:" in p.prompt
        assert p.prompt.startswith("Example facts:") and p.prompt.rstrip().endswith("do not speculate about causes.")


def test_stored_weather_survives_a_report_run(spark, sf0001):
    from crashlens.plans import reports
    from crashlens.schema import REPORT_KEY
    from crashlens.sources.tables import read_table

    stored = read_table(spark, sf0001, "crash_reports")
    rows = reports.crash_report(spark, sf0001)
    table = reports.store_reports(spark, sf0001, rows)
    count = lambda df: df.where("env_weather is not null").count()
    assert count(table) == count(stored)
    assert table.join(rows.select(*REPORT_KEY), on=REPORT_KEY, how="left_semi").where("id is null").isEmpty()


def test_report_run_without_any_impact(spark, sf0001, tmp_path):
    import os

    from crashlens.plans import reports

    for name in os.listdir(sf0001):
        if name != "signal_frames.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(os.path.join(sf0001, "signal_frames.parquet")).where("impctevntsts is null or impctevntsts != 1").write.parquet(str(tmp_path / "signal_frames.parquet"))
    assert reports.crash_report(spark, str(tmp_path)).count() == 0
