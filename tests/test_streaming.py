"""Streaming first impacts equal the batch result, across restarts and late rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from crashlens.operators.episodes import first_impact
from crashlens.schema import KEY
from crashlens.sources.tables import read_frames
from crashlens.streaming.awaited import upload_stream
from crashlens.streaming.first_impact import frame_stream, read_anchor_table, run_first_impact_stream
from crashlens.streaming.reports import request_stream
from tests.conftest import data_root

COLS = [*KEY, "t0", "seq", "warning_id", "impctevntsts_ts"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_equals_batch_with_late_rows_and_restart(spark):
    frames = read_frames(spark, os.path.join(data_root(), "sf0.01"))
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "signal_frames")
    # Later ingest sequences arrive first; the earliest rows (including earlier impacts) arrive last.
    parts = frames.withColumn("part", F.when(F.col("seq") % 3 == 0, 2).when(F.col("seq") % 3 == 1, 0).otherwise(1))
    for i in range(3):
        parts.where(F.col("part") == i).drop("part").write.parquet(os.path.join(source, f"part{i}"))
    table, checkpoint = os.path.join(work, "anchors"), os.path.join(work, "checkpoint")

    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    run_first_impact_stream(stream.parquet(os.path.join(source, "part0")), table, checkpoint)
    first_only = _rows(read_anchor_table(spark, table))
    assert first_only == _rows(first_impact(parts.where(F.col("part") == 0)))

    # A restart on the same checkpoint over a folder that gained files processes only what is new.
    checkpoint2 = os.path.join(work, "checkpoint2")
    run_first_impact_stream(stream.parquet(source), table, checkpoint2)
    run_first_impact_stream(stream.parquet(source), table, checkpoint2)
    assert _rows(read_anchor_table(spark, table)) == _rows(first_impact(frames))


def test_stream_reads_the_stored_table(spark):
    tables = os.path.join(data_root(), "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-")
    run_first_impact_stream(frame_stream(spark, tables), os.path.join(work, "a"), os.path.join(work, "c"))
    assert _rows(read_anchor_table(spark, os.path.join(work, "a"))) == _rows(first_impact(read_frames(spark, tables)))


def test_tables_stored_as_folders_are_streamed(spark, sf0001, tmp_path):
    streams = {"signal_frames": frame_stream, "crash_requests": request_stream, "frame_uploads": upload_stream}
    for name, stream in streams.items():
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        for tables in (sf0001, str(tmp_path)):
            seen = []
            query = stream(spark, tables).writeStream.foreachBatch(lambda batch, _: seen.append(batch.count()))
            query.option("checkpointLocation", str(tmp_path / "progress" / name / os.path.basename(tables))).trigger(availableNow=True).start().awaitTermination()
            assert sum(seen) == table.count() > 0
