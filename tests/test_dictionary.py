"""Fault-mapping refresh from lookup responses and dictionary upload loading."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from crashlens.operators import dictionary
from crashlens.schema import DICTIONARY_COLUMNS, MAPPING_COLUMNS, UPLOAD_SCHEMA


def _mapping(spark, rows):
    cols = ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in MAPPING_COLUMNS)
    data = []
    for r in rows:
        data.append(tuple(r.get(c, "" if c != "id" else None) for c in MAPPING_COLUMNS))
    return spark.createDataFrame(data, cols)


def test_mapping_refresh(spark):
    # Made-up lookup answers: a success, a failure, a non-JSON body and a retry that answers again.
    item = lambda code, level, **kw: {"dtcNumber": code, "dtcLevel": level, "ecu": "BCS", **kw}
    t = dt.datetime(2025, 1, 1)
    responses = spark.createDataFrame([
        (1, "M1", ["C1"], "00000", json.dumps({"respCode": "00000", "respData": [item("C1", "1", dtcDescriptionCn="old")]}), t),
        (2, "M1", ["C1"], "00000", json.dumps({"respCode": "00000", "respData": [item("C1", "1", dtcDescriptionCh="new"), item("C2", "2")]}), t + dt.timedelta(1)),
        (3, "M1", ["C3"], "A0410", json.dumps({"respCode": "A0410", "respData": [item("C3", "1")]}), t),
        (4, "M1", ["C4"], None, "not json", t),
        (5, "M2", ["C5"], "00000", json.dumps({"respCode": "00000", "respData": None}), t),
    ], "response_id long, configuration_level string, requested_codes array<string>, resp_code string, resp_body string, received_at timestamp")
    stored = _mapping(spark, [
        {"id": 10, "configuration_level": "M1", "dtc_number": "C1", "dtc_level": "1", "dtc_description_ch": "stored"},
        {"id": 11, "configuration_level": "M1", "dtc_number": "C9", "dtc_level": "1", "dtc_description_ch": "keep"},
    ])
    out = {(r.configuration_level, r.dtc_number): r for r in dictionary.refresh_mapping(stored, responses).collect()}
    assert set(out) == {("M1", "C1"), ("M1", "C9"), ("M1", "C2")}
    assert (out[("M1", "C1")].id, out[("M1", "C1")].dtc_description_ch, out[("M1", "C1")].ecu) == (10, "new", "BCS")
    assert out[("M1", "C9")].dtc_description_ch == "keep"
    assert out[("M1", "C2")].address == "" and out[("M1", "C2")].id not in (10, 11)


def test_upload_cleaning_and_csv_round_trip(spark):
    # Made-up upload rows, including a bad id, a repeated row and times in several layouts.
    base = {c: None for c in DICTIONARY_COLUMNS}
    rows = [
        dict(base, id="1", dtc_number='C"1', create_time="2024-02-03 04:05:06", update_time="2024/02/03 04:05", del_flag="1"),
        dict(base, id="1", dtc_number='C"1', create_time="2024-02-03 04:05:06", update_time="2024/02/03 04:05", del_flag="1"),
        dict(base, id="2", create_time="2024-02-03", update_time="2024-02-03T04:05:06.789", del_flag=""),
        dict(base, id="x3", create_time="garbage"),
        dict(base, id="4", create_time="2023-02-30 00:00:00", update_time=None, del_flag="7"),
    ]
    folder = tempfile.mkdtemp(prefix="upload-")
    path = os.path.join(folder, "upload.csv")
    spark.createDataFrame([tuple(r[c] for c in DICTIONARY_COLUMNS) for r in rows], UPLOAD_SCHEMA).coalesce(1).write.csv(
        path, header=True, quote='"', escape='"')
    uploads = dictionary.read_upload_csv(spark, path)
    stored = spark.createDataFrame([(2,)], "id long")
    fresh, quarantined = dictionary.new_dictionary_rows(uploads, stored)
    got = {r.id: r for r in fresh.collect()}
    assert sorted(got) == [1, 4] and fresh.count() == 2
    assert got[1].dtc_number == 'C"1' and got[1].vehicle_mode == " " and got[1].del_flag == 1
    assert got[1].create_time == dt.datetime(2024, 2, 3, 4, 5, 6) and got[1].update_time == dt.datetime(2024, 2, 3, 4, 5)
    assert got[4].create_time == dt.datetime(1997, 1, 1) and got[4].update_time == dt.datetime(1997, 1, 1) and got[4].del_flag == 0
    assert [r.id for r in quarantined.collect()] == ["x3"]
    cleaned, _ = dictionary.clean_uploads(uploads)
    two = cleaned.where(F.col("id") == 2).first()
    assert two.create_time == dt.datetime(2024, 2, 3) and two.update_time == dt.datetime(2024, 2, 3, 4, 5, 6) and two.del_flag == 0
