"""Set-based upserts, categories, copies, recipients, layout upgrade and notifications."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from crashlens.operators import publish


def test_upsert_overwrites_supplied_columns_even_with_null(spark):
    stored = spark.createDataFrame([(1, "k1", 1, 2, None, None), (2, "k2", 5, 6, None, None)],
                                   "id long, k string, a int, b int, create_time timestamp, update_time timestamp")
    updates = spark.createDataFrame([("k1", None), ("k3", 9)], "k string, a int")
    once = publish.merge_upsert(stored, updates, ["k"], ["a"])
    rows = {r.k: r for r in once.collect()}
    assert (rows["k1"].a, rows["k1"].b, rows["k1"].id) == (None, 2, 1)
    assert (rows["k2"].a, rows["k2"].b) == (5, 6) and rows["k2"].update_time is None
    assert rows["k3"].a == 9 and rows["k3"].b is None and rows["k3"].id not in (1, 2)
    assert rows["k1"].update_time is not None
    twice = publish.merge_upsert(once, updates, ["k"], ["a"])
    strip = lambda df: sorted((r.k, r.a, r.b) for r in df.collect())
    assert strip(twice) == strip(once)


def test_category_registration_keeps_stored_level(spark):
    stored = spark.createDataFrame([(1, 1, "d", "x", "old", "src", "res"), (2, 1, "d", "y", "old2", "src", "res")],
                                   "id long, business_type int, description string, level string, signal_list string, db_source string, db_result string")
    calls = spark.createDataFrame([(1, 1, "d2", "z", "new", "src2", "res"), (2, 5, "d2", "z", "new", "src2", "other")],
                                  "call_no int, business_type int, description string, level string, signal_list string, db_source string, db_result string")
    table, levels = publish.register_categories(stored, calls)
    rows = sorted(table.collect(), key=lambda r: r.id)
    assert [(r.id, r.level, r.signal_list, r.description) for r in rows[:2]] == [(1, "x", "new", "d"), (2, "y", "new", "d")]
    added = rows[2:]
    assert len(added) == 1 and added[0].id > 2
    assert (added[0].business_type, added[0].db_result, added[0].level, added[0].description) == (5, "other", "z", "d2")
    assert {r.call_no: r.level for r in levels.collect()} == {1: "x", 2: "z"}


def test_text_to_int(spark):
    values = ["0", " 1 ", "1.0", "-2.7", "+3", "n/a", "", None, "1e3", ".5", "1.99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(publish.text_to_int(F.col("v")).alias("i")).collect()]
    assert got == [0, 1, 1, -2, 3, None, None, None, None, None, 1]


def test_notification_messages_keep_nulls(spark):
    reports = spark.createDataFrame([(7, "W_dev", 1, "V", None, 123, "loc", "title", None)],
                                    "id long, reportid string, business_type int, vin string, level string, ts long, basic_crash_location string, card_title string, user_list string")
    msg = json.loads(publish.notification_messages(reports).first().message)
    assert msg == {"businessType": 1, "reportId": "W_dev", "vin": "V", "level": None, "triggerTime": 123,
                   "happenLocation": "loc", "cardTitle": "title", "userList": None}


def test_copies_keep_the_times_of_matched_rows(spark):
    rows = spark.sql("""
        SELECT 1L AS id, 'V' AS vin, 20240101 AS crash_date, 'W' AS reportid, 5L AS ts, 'W' AS warningid, 'old' AS card_title, 'me' AS user_list,
               timestamp '2024-01-01' AS create_time, timestamp '2024-01-02' AS update_time
        UNION ALL SELECT 2L, 'V', 20240101, 'W_dev', 5L, 'W', 'new', 'you', timestamp '2024-02-01', timestamp '2024-02-02'""")
    got = {r.id: r for r in publish.publish_copies(rows).collect()}
    assert len(got) == 2
    assert (got[1].card_title, got[1].user_list, got[1].update_time.day, got[1].update_time.month) == ("new", "me", 2, 1)


def test_snapshot_without_rows_keeps_its_columns(spark):
    empty = spark.createDataFrame([], "crash_date int, vin string")
    assert sorted(publish.write_snapshot(empty, "nothing", partition_by=["crash_date"]).columns) == ["crash_date", "vin"]
