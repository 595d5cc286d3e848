"""First impacts maintained over streaming telemetry, late rows included.

Each micro-batch reduces its own rows to partial anchors (earliest impact per
vehicle-day and its identity) and appends them, tagged with the batch id, to
the anchor table folder.  Readers fold the partials: the earliest ``t0`` wins
and, at that ``t0``, the largest ``seq``.  Folding is idempotent, so a batch
replayed after a failure (Spark re-runs the last uncommitted batch on
restart) cannot change the result; no watermark is used, so no late row is
ever dropped, and there is no state store to grow: the table is the state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.operators.episodes import first_impact
from crashlens.schema import FRAME_SCHEMA, KEY
from crashlens.session import shared_dir
from crashlens.sources.tables import path_exists, stream_files

ANCHOR_COLUMNS = ["t0", "seq", "warning_id", "vid", "impctevntsts_ts"]


def frame_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The telemetry table read as a stream of new files, with the declared frame schema.

    The table is either a ``signal_frames`` folder of Parquet files or
    ``signal_frames.parquet``, a file or a folder, among other tables in ``tables_dir``.
    """
    name = "signal_frames" if path_exists(spark, os.path.join(tables_dir, "signal_frames")) else "signal_frames.parquet"
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return stream_files(spark, tables_dir, name, FRAME_SCHEMA, **options)


def _append_partials(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = first_impact(batch).withColumn("batch_id", F.lit(batch_id))
        partial.write.mode("append").parquet(os.path.join(table_path, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))

    return write


def run_first_impact_stream(
    frames: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None
):
    """Start (and, with ``available_now``, finish) the stream that appends partial anchors."""
    impacts = frames.where(F.col("impctevntsts") == 1).select(*KEY, "ts", "impctevntsts", *ANCHOR_COLUMNS[1:])  # all that the anchors need of a batch
    writer = impacts.writeStream.foreachBatch(_append_partials(table_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_anchor_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current first impacts: the fold of every partial written so far."""
    partials = spark.read.option("recursiveFileLookup", "true").parquet(table_path)
    best = F.min_by(F.struct(*ANCHOR_COLUMNS), F.struct(F.col("t0"), (-F.col("seq")).alias("neg_seq")))
    folded = partials.groupBy(*KEY).agg(best.alias("a"))
    return folded.select(*KEY, *[F.col(f"a.{c}").alias(c) for c in ANCHOR_COLUMNS])


def streaming_first_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the stored telemetry until caught up and return the anchor table."""
    root = os.path.join(shared_dir(spark), "streams", f"first-impact-{uuid.uuid4().hex}")
    run_first_impact_stream(frame_stream(spark, tables_dir), os.path.join(root, "anchors"), os.path.join(root, "checkpoint"))
    anchors = read_anchor_table(spark, os.path.join(root, "anchors"))
    return anchors.select(*KEY, "t0", "seq", "warning_id", "impctevntsts_ts")
