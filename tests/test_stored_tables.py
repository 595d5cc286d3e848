"""Jobs that find what earlier ones stored: catching up with requests, auditing reports, replaying a batch."""

from __future__ import annotations

import os

import pytest

from crashlens.operators import publish
from crashlens.plans import reports
from crashlens.sources.tables import read_outbox, read_table
from crashlens.streaming.reports import write_once


@pytest.fixture
def stored(spark, tmp_path):
    spark.conf.set("crashlens.output.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("crashlens.output.dir")


def test_second_catch_up_finds_nothing_left(spark, sf0001, stored):
    before = {(r.vin, r.crash_date, r.reportid) for r in read_table(spark, sf0001, "crash_reports").collect()}
    first = {(r.vin, r.crash_date, r.reportid): r for r in reports.request_catch_up(spark, sf0001).collect()}
    assert {k for k, r in first.items() if r.outcome == "stored"} == before & set(first)
    new = {k for k, r in first.items() if r.outcome == "reported"}
    assert new and all((r.t0 is not None) == (k in new) for k, r in first.items())
    table = read_table(spark, sf0001, "crash_reports")
    kept = {(r.vin, r.crash_date, r.reportid): r for r in table.collect()}
    assert before | new <= set(kept) and all(kept[k].ts == first[k].t0 for k in new)
    assert all((r.vin, r.crash_date, r.warningid) in kept for k, r in kept.items() if k in new)
    sent = read_outbox(spark, "notification_outbox").collect()
    assert sorted(r.reportid for r in sent) == sorted(k[2] for k in new) and all(r.id is not None for r in sent)
    alerts = read_outbox(spark, "alert_outbox").count()
    assert alerts == len({k[:2] for k, r in first.items() if r.outcome == "no_data"})

    second = {(r.vin, r.crash_date, r.reportid): r.outcome for r in reports.request_catch_up(spark, sf0001).collect()}
    assert second == {k: "no_data" if r.outcome == "no_data" else "stored" for k, r in first.items()}
    assert read_table(spark, sf0001, "crash_reports").count() == table.count()
    assert read_outbox(spark, "notification_outbox").count() == len(sent) and read_outbox(spark, "alert_outbox").count() == alerts
    assert reports.unreported_requests(spark, sf0001).count() == 0

    audit = {(r.vin, r.crash_date, r.reportid): (r.status, r.changed_columns) for r in reports.stored_report_audit(spark, sf0001).collect()}
    assert all(audit[k] == ("current", []) for k in new)


def test_unreleased_snapshot_stays_unseen(spark, sf0001, stored):
    def fail(_):
        raise OSError("message queue is down")

    publish.write_snapshot(spark.range(3), "things")
    with pytest.raises(OSError):
        publish.write_snapshot(spark.range(5), "things", before_release=fail)
    assert read_table(spark, sf0001, "things").count() == 3


def test_copy_keeps_recipients_and_gives_way_to_production(spark):
    columns = "vin string, crash_date int, reportid string, ts long, warningid string, card_title string, user_list string"
    rows = spark.createDataFrame([("V", 1, "W_dev", 5, "W", "new", "dev"), ("V", 1, "X_dev", 5, "X", "dev", "dev"), ("V", 1, "X", 5, "X", "pro", "pro")], columns)
    held = spark.createDataFrame([("V", 1, "W", 5, "W", "old", "me")], columns)
    got = {r.reportid: (r.card_title, r.user_list) for r in publish.with_copies(rows, held).collect()}
    assert got == {"W_dev": ("new", "dev"), "W": ("new", "me"), "X_dev": ("dev", "dev"), "X": ("pro", "pro")}


def test_replayed_output_is_written_once(spark, tmp_path):
    folder = str(tmp_path / "batch_id=0")
    assert [write_once(spark.range(n), folder).count() for n in (2, 7)] == [2, 2]
    assert len(os.listdir(folder)) == 1
