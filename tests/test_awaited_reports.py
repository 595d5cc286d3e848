"""Requests that wait for telemetry: outcomes against a plain loop, and runs that go on where the last one stopped."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from crashlens.operators.requests import awaited_outcomes
from crashlens.streaming.awaited import awaited_reports
from tests.conftest import data_root

DAY = datetime.timedelta(hours=24)


def rows(tables: str, name: str, *columns: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet"), columns=list(columns)).to_pylist()


def expected_answers(tables: str) -> dict:
    impacts, arrived = {}, {}
    for r in rows(tables, "signal_frames", "vin", "crash_date", "ts", "impctevntsts"):
        if r["impctevntsts"] == 1:
            key = r["vin"], r["crash_date"]
            impacts[key] = min(impacts.get(key, r["ts"]), r["ts"])
    for r in rows(tables, "frame_uploads", "vin", "crash_date", "received_at"):
        key = r["vin"], r["crash_date"]
        if key in impacts:
            arrived[key] = min(arrived.get(key, r["received_at"]), r["received_at"])
    answers = {}
    for r in rows(tables, "crash_requests", "request_id", "vin", "crash_date", "received_at"):
        key, end = (r["vin"], r["crash_date"]), r["received_at"] + DAY
        in_time = key in arrived and arrived[key] <= end
        answers[r["request_id"]] = ("reported", max(arrived[key], r["received_at"]), impacts[key]) if in_time else ("alerted", end, None)
    return {k: (outcome, at.replace(tzinfo=None), t0) for k, (outcome, at, t0) in answers.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_answers_equal_a_loop_and_are_published_once(spark, name):
    tables, kept = os.path.join(data_root(), name), tempfile.mkdtemp(prefix="awaited-")
    expected = expected_answers(tables)
    spark.conf.set("crashlens.output.dir", kept)
    try:
        for _ in range(2):
            answers = awaited_reports(spark, tables).selectExpr("request_id", "outcome", "cast(answered_at as timestamp_ntz) at", "t0").collect()
            assert len(answers) == len(expected) and {r[0]: tuple(r[1:]) for r in answers} == expected
    finally:
        spark.conf.unset("crashlens.output.dir")
    alerts = spark.read.parquet(f"{kept}/expired_wait_outbox/*")
    assert sorted(r.request_id for r in alerts.collect()) == sorted(k for k, v in expected.items() if v[0] == "alerted")
    messages = spark.read.parquet(f"{kept}/notification_outbox/*")
    assert messages.count() == messages.select("id").distinct().count() > 0


def test_a_request_waits_until_its_time_is_over(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hour)
    asked = spark.createDataFrame([(i, vin, 20240101, 2, "W", at(0)) for i, vin in enumerate("abcd")], "request_id long, vin string, crash_date int, env int, warning_id string, received_at timestamp")
    uploads = spark.createDataFrame([("a", 20240101, at(24)), ("b", 20240101, at(25)), ("c", 20240101, at(-3))], "vin string, crash_date int, received_at timestamp")
    impacts = spark.createDataFrame([(vin, 20240101, 5) for vin in "abc"], "vin string, crash_date int, t0 long")
    outcomes = lambda now: {r.vin: r.outcome for r in awaited_outcomes(asked, uploads, impacts, now).collect()}
    assert outcomes(at(1)) == {"c": "reported"}
    assert outcomes(None) == outcomes(at(24)) == {"a": "reported", "b": "alerted", "c": "reported", "d": "alerted"}
