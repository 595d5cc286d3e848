"""Request-driven report stream: restarts neither lose nor repeat work."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from crashlens.schema import REPORT_KEY
from crashlens.streaming.reports import incremental_reports, read_report_view, run_report_stream
from tests.conftest import data_root

COLS = [*REPORT_KEY, "vid", "basic_driving_style", "post_impact_doa", "prev_dtc_list"]


def _view(spark, out):
    return sorted(tuple(r) for r in read_report_view(spark, out).select(*COLS).collect())


def test_stream_restart_matches_single_run(spark):
    source = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="reports-")
    tables = os.path.join(work, "tables")
    os.makedirs(tables)
    for name in ("signal_frames", "dtc_mapping", "report_categories", "recipient_lines", "crash_reports"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    requests = spark.read.parquet(os.path.join(source, "crash_requests.parquet"))
    first, second = requests.where(F.col("request_id") % 2 == 0), requests.where(F.col("request_id") % 2 == 1)

    staged = os.path.join(work, "staged")
    first.coalesce(1).write.parquet(os.path.join(staged, "a"))
    second.coalesce(1).write.parquet(os.path.join(staged, "b"))

    def add(part: str, name: str) -> None:
        [f] = [x for x in os.listdir(os.path.join(staged, part)) if x.endswith(".parquet")]
        shutil.copy(os.path.join(staged, part, f), os.path.join(tables, name))

    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    add("a", "crash_requests-1.parquet")
    run_report_stream(spark, tables, out, checkpoint)
    add("b", "crash_requests-2.parquet")
    run_report_stream(spark, tables, out, checkpoint)
    run_report_stream(spark, tables, out, checkpoint)
    restarted = _view(spark, out)
    batches = {r.batch_id for r in spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, "reports")).select("batch_id").distinct().collect()}
    assert batches <= {0, 1}

    out2, checkpoint2 = os.path.join(work, "out2"), os.path.join(work, "checkpoint2")
    run_report_stream(spark, tables, out2, checkpoint2)
    assert restarted == _view(spark, out2)


def test_second_run_repeats_nothing(spark):
    tables = os.path.join(data_root(), "sf0.001")
    kept = tempfile.mkdtemp(prefix="stored-")
    spark.conf.set("crashlens.output.dir", kept)
    try:
        first = incremental_reports(spark, tables).count()
        assert incremental_reports(spark, tables).count() == first > 0
    finally:
        spark.conf.unset("crashlens.output.dir")
    sent = spark.read.parquet(*(os.path.join(kept, "notification_outbox", x) for x in os.listdir(os.path.join(kept, "notification_outbox"))))
    assert sent.where("id is null").count() == 0 and sent.count() == sent.select("id").distinct().count() >= first
    assert len(os.listdir(os.path.join(kept, "report_categories"))) == 1
