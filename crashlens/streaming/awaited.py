"""Requests that wait for their telemetry.

Crash requests and telemetry uploads arrive on two streams, in any order.  Both
are logged as they come; a batch replayed after a failure is logged once.  The
logs are the state: a request whose telemetry came within its wait gets a report, and
one whose wait ran out gets an alert.  Because both follow from the times
in the logs alone, late or split deliveries do not change the outcome, and no row
is ever dropped for being behind a watermark.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.operators import episodes, publish, requests
from crashlens.operators.plan_utils import materialize
from crashlens.plans.reports import analyse_crashes, store_and_notify
from crashlens.schema import KEY
from crashlens.session import output_dir, shared_dir
from crashlens.sources.tables import path_exists, read_frames, stream_files
from crashlens.streaming.reports import REQUEST_SCHEMA, request_stream, write_once

UPLOAD_SCHEMA = "upload_id long, vin string, crash_date int, received_at timestamp"


def upload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry uploads read as a stream of new files."""
    return stream_files(spark, tables_dir, "frame_uploads*.parquet", UPLOAD_SCHEMA)


def log_arrivals(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Add everything that arrived since the last run, on either stream, to its log under ``root``."""

    def start(stream: DataFrame, name: str):
        def log(batch: DataFrame, batch_id: int) -> None:
            write_once(batch, f"{root}/{name}/batch_id={batch_id}")

        return stream.writeStream.foreachBatch(log).option("checkpointLocation", f"{root}/progress/{name}").trigger(availableNow=True).start()

    for query in [start(request_stream(spark, tables_dir), "requests"), start(upload_stream(spark, tables_dir), "uploads")]:
        query.awaitTermination()


def _logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def answer_requests(
    spark: SparkSession, tables_dir: str, root: str, now: datetime.datetime | None = None, cfg: CrashConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report or alert every logged request that can be answered at ``now``, each once, and return all answers so far.

    Without ``now`` every wait has run out.  What was answered is noted after
    its reports, messages and alerts are written, so a failed run is repeated in full.
    """
    asked = requests.distinct_requests(_logged(spark, f"{root}/requests", REQUEST_SCHEMA))
    uploads = _logged(spark, f"{root}/uploads", UPLOAD_SCHEMA)
    frames = read_frames(spark, tables_dir)
    anchors = episodes.crash_anchors(requests.requested_frames(frames, asked))
    answers = materialize(requests.awaited_outcomes(asked, uploads, anchors, now), "awaited_outcomes")

    new = answers.join(_logged(spark, f"{root}/answered", "request_id long"), on="request_id", how="left_anti")
    new = materialize(new, "new_answers")
    if not new.isEmpty():
        expired = new.where("outcome = 'alerted'").select("request_id", *KEY, *requests.alert_text())
        publish.write_snapshot(expired, "expired_wait_outbox")
        ready = new.where("outcome = 'reported'").select(*KEY, "env", F.col("warning_id").alias("requested_id"))
        wanted = anchors.join(ready, on=KEY, how="left_semi")
        rows, categories, _ = analyse_crashes(spark, tables_dir, cfg=cfg, frames=frames, envs=ready, anchors=wanted)
        rows = publish.write_snapshot(rows, "awaited_report_rows", partition_by=["crash_date"])
        store_and_notify(spark, tables_dir, rows, categories)
        new.select("request_id").write.parquet(f"{root}/answered/{uuid.uuid4().hex}")
    return answers.select("request_id", "reportid", "outcome", "answered_at", "t0")


def awaited_reports(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """How every request was answered once all rows have arrived and every wait has run out.

    Progress is kept in ``crashlens.output.dir``; without that setting every run starts anew.
    """
    kept = output_dir(spark)
    root = f"{kept}/streams/awaited" if kept else f"{shared_dir(spark)}/streams/awaited-{uuid.uuid4().hex}"
    log_arrivals(spark, tables_dir, root)
    return answer_requests(spark, tables_dir, root, cfg=cfg)
