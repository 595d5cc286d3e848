"""Fault-code parsing, classification and the rendered identifiers, titles, times and cities."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.functions.dtc import ecu_category, fault_entries
from crashlens.functions.text import card_title, iso_time_utc8, location_city, report_id
from crashlens.sources.text_lists import text_lists


def test_fault_entries_variants(spark):
    texts = [
        '{"C1":["BCS","EPS"]}', '{"C2":"REDS"}', 'junk', '{bad json', '1234', 'null', '{}',
        '{"C3":["", null, 5, "X"], "C4": null, "C5": {"a": 1}}', '{"C6":"A"} trailing',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: [(e.dtc_number, e.ecus) for e in r.e] for r in df.select("t", fault_entries(F.col("t")).alias("e")).collect()}
    assert got['{"C1":["BCS","EPS"]}'] == [("C1", ["BCS", "EPS"])]
    assert got['{"C2":"REDS"}'] == [("C2", ["REDS"])]
    for bad in ("junk", "{bad json", "1234", "null", "{}", '{"C6":"A"} trailing'):
        assert got[bad] == [], bad
    assert dict(got['{"C3":["", null, 5, "X"], "C4": null, "C5": {"a": 1}}']) == {"C3": ["", "X"], "C4": [], "C5": []}


def test_ecu_categories(spark):
    names = ["BCP", "BCS", "EPS", "EPS2", "FEDS", "REDS", "REDS2", "", "bcs", "VCU"]
    df = spark.createDataFrame([(n,) for n in names], "e string")
    got = {r.e: r.c for r in df.select("e", ecu_category(F.col("e")).alias("c")).collect()}
    assert got == {"BCP": "brake", "BCS": "brake", "EPS": "steer", "EPS2": "steer", "FEDS": "power",
                   "REDS": "power", "REDS2": "power", "": None, "bcs": "other", "VCU": "other"}


def test_report_id_and_title(spark):
    df = spark.createDataFrame([("W1", 0, "ABCDEFGHIJK123456"), ("W1", 1, " abc12"), ("W1", 2, "X"), ("W1", 7, "Q1"), ("W1", None, "Q1")],
                               "w string, env int, vin string")
    got = df.select(report_id(F.col("w"), F.col("env")).alias("r"), card_title(F.col("vin"), F.col("env")).alias("t")).collect()
    assert [r.r for r in got] == ["W1_dev", "W1_pre", "W1", "W1_branch", "W1_branch"]
    assert got[0].t == "[update] Crash analysis report VIN-123456"
    assert got[1].t == "[update] Crash analysis report VIN- abc12"
    assert got[2].t == "Crash analysis report VIN-X"


def test_iso_time_is_zone_independent(spark):
    df = spark.createDataFrame([(1704067200000,), (1704067200123,), (None,)], "t long")
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.s for r in df.select(iso_time_utc8(F.col("t")).alias("s")).collect()]
        assert got == ["2024-01-01T08:00:00+08:00", "2024-01-01T08:00:00.123000+08:00", None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_location_city(spark):
    cases = {"甲省-乙市-丙区-丁镇": "-乙市", "甲市-甲城区-丙区": "甲城区-丙区", "无匹配": "无匹配", "甲省-乙市-丙市区": "丙市区"}
    df = spark.createDataFrame([(k,) for k in cases], "l string")
    got = {r.l: r.c for r in df.select("l", location_city(F.col("l")).alias("c")).collect()}
    assert got == cases


def test_text_lists_keep_order_blanks_and_repeats(spark):
    # Made-up recipient names for the test.
    lines = spark.createDataFrame(
        [(1, "a", 2, "'x'"), (2, "a", 1, " y "), (3, "a", 3, ""), (4, "a", 4, "'x'"), (5, "a", 5, None), (6, "b", 1, "''q'")],
        "line_id long, list_name string, line_no int, line string",
    )
    got = {r.list_name: r.value for r in text_lists(lines).collect()}
    assert got == {"a": " y ,x,,x,", "b": "q"}


def test_text_list_files_keep_line_order(spark, tmp_path):
    from crashlens.sources.text_lists import read_text_list_files

    # Made-up recipient names for the test.
    path = tmp_path / "recipients.txt"
    path.write_text("'b'\n a \n\n'b'\nc\n", encoding="utf-8")
    lines = read_text_list_files(spark, {"people": str(path)})
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["'b'", " a ", "", "'b'", "c"]
    assert text_lists(lines).first().value == "b, a ,,b,c"


def test_weather_join_by_city(spark):
    from crashlens.plans.reports import weather_enrich_reports

    # Made-up addresses and weather for the test.
    reports = spark.createDataFrame(
        [(1, "甲省-乙市-丙区-丁镇", None, None, None, None), (2, "无匹配", None, None, None, None)],
        "id long, basic_crash_location string, env_weather string, env_wet string, env_wind_speed string, env_visibility string",
    )
    weather = spark.createDataFrame([("乙市", "rain", 80, 3.0, 2000)], "city string, weather string, humidity int, wind_speed double, visibility int")
    got = {r.id: r for r in weather_enrich_reports(reports, weather).collect()}
    assert (got[1].env_weather, got[1].env_wet, got[1].env_visibility) == ("rain", "80", "2000")
    assert (got[2].env_weather, got[2].env_visibility) == (None, "no data")
    stored = reports.selectExpr("id", "'unlisted' AS basic_crash_location", "'snow' AS env_weather", "env_wet", "env_wind_speed", "'900' AS env_visibility")
    assert {(r.env_weather, r.env_visibility) for r in weather_enrich_reports(stored, weather).collect()} == {("snow", "900")}


def test_fault_text_must_be_one_whole_object(spark):
    texts = ['{"A":"x"}', '{"A":"x"}}', '{"A":"x","A":["y","z"]}', '{"A":"x"},{"B":"y"}', "null", "", None, "[1]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: [(e.dtc_number, e.ecus) for e in r.e] for r in rows.select("i", fault_entries(F.col("t")).alias("e")).collect()}
    assert got == {0: [("A", ["x"])], 1: [], 2: [("A", ["y", "z"])], 3: [], 4: [], 5: [], 6: [], 7: []}
