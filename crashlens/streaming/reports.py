"""Crash reports created or refreshed as report requests arrive on a stream.

Each micro-batch of requests is answered with one batch job: the telemetry
is narrowed to the requested vehicle-days, reports are built, and the rows
and any missing-data alerts are written under the batch id, each only once: a
batch replayed after a failure goes on where it stopped.  Answered batches are then
merged into the stored report table and announced, each batch once.  The report view keeps the newest row per report key, so a request
repeated days later refreshes its report.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.operators import requests
from crashlens.plans.reports import analyse_crashes, crash_category, store_and_notify
from crashlens.schema import KEY, REPORT_KEY
from crashlens.session import output_dir, shared_dir
from crashlens.sources.tables import RELEASED, list_folder, path_exists, read_frames, release_snapshot, stream_files

REQUEST_SCHEMA = (
    "request_id long, vin string, crash_date int, env int, location string, trigger_ts long, "
    "warning_id string, vid string, received_at timestamp"
)


def request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report requests read as a stream of new files."""
    return stream_files(spark, tables_dir, "crash_requests*.parquet", REQUEST_SCHEMA)


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write one output of a batch, unless an earlier attempt at the batch completed it."""
    spark = df.sparkSession
    done = [p for p in list_folder(spark, folder) if path_exists(spark, f"{p}/{RELEASED}")]
    path = done[0] if done else os.path.join(folder, f"attempt={uuid.uuid4().hex}")
    if not done:
        df.write.parquet(path)
        release_snapshot(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _answer_batch(spark: SparkSession, tables_dir: str, out_root: str, cfg: CrashConfig):
    def handle(batch: DataFrame, batch_id: int) -> None:
        reqs = requests.distinct_requests(batch)
        frames = requests.requested_frames(read_frames(spark, tables_dir), reqs)
        rows, _, anchors = analyse_crashes(spark, tables_dir, cfg=cfg, frames=frames, envs=reqs.select(*KEY, "env"))
        number = F.lit(batch_id).alias("batch_id")

        def write(df: DataFrame, output: str) -> DataFrame:
            return write_once(df, os.path.join(out_root, output, f"batch_id={batch_id}"))

        write(rows.withColumn("update_time", F.current_timestamp()).select("*", number), "reports")
        write(requests.missing_data_alerts(reqs, impacts=anchors).select("*", number), "alerts")

    return handle


def run_report_stream(
    spark: SparkSession, tables_dir: str, out_root: str, checkpoint_path: str, cfg: CrashConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    writer = request_stream(spark, tables_dir).writeStream.foreachBatch(_answer_batch(spark, tables_dir, out_root, cfg))
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_report_view(spark: SparkSession, out_root: str) -> DataFrame:
    """Newest report row per report key across all answered batches."""
    return newest_reports(spark, out_root, F.lit(True))


def newest_reports(spark: SparkSession, out_root: str, batches: Column) -> DataFrame:
    rows = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out_root, "reports")).where(batches)
    newest = F.row_number().over(Window.partitionBy(*REPORT_KEY).orderBy(F.col("batch_id").desc(), F.col("update_time").desc()))
    return rows.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")


def publish_batches(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    """Store and announce the reports and alerts of all answered batches that no earlier run published."""
    done = lambda batch: f"{out_root}/published/{batch}"
    batches = [path.rpartition("/")[2] for path in list_folder(spark, f"{out_root}/alerts")]  # a batch's alerts are written last
    waiting = [batch for batch in batches if not path_exists(spark, f"{done(batch)}/{RELEASED}")]
    if not waiting:
        return
    number = F.col("batch_id").isin([int(batch.partition("=")[2]) for batch in waiting])
    alerts = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_root}/alerts").where(number).drop("batch_id").distinct()
    rows = newest_reports(spark, out_root, number).drop("update_time")
    store_and_notify(spark, tables_dir, rows, crash_category(spark, tables_dir), alerts)
    for batch in waiting:
        release_snapshot(spark, done(batch))


def incremental_reports(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer every request that arrived since the last run through the stream, publish the reports, and return all of them.

    Progress is kept in ``crashlens.output.dir``; without that setting every run starts anew.
    """
    kept = output_dir(spark)
    root = f"{kept}/streams/reports" if kept else f"{shared_dir(spark)}/streams/reports-{uuid.uuid4().hex}"
    out = f"{root}/out"
    run_report_stream(spark, tables_dir, out, f"{root}/checkpoint", cfg)
    publish_batches(spark, tables_dir, out)
    return read_report_view(spark, out)
