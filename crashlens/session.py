"""Session helpers: a tuned local session and the shared work folder.

Jobs that must cut lineage or keep state (checkpoints, snapshots of upserted
tables, streaming progress) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs
in local mode (tests, laptops) is a private temporary folder created.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wide per-crash aggregates generate large methods; on HotSpot, methods over
    # 8000 bytes are never JIT-compiled, so fall back to smaller generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep per-task object aggregation in hashed form for more groups before
    # switching to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Plans here are wide (dozens of columns per report); skip capturing a
    # Python call site for every DataFrame call while building them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "crashlens") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    The folder is also registered as the SparkContext checkpoint folder so
    ``DataFrame.checkpoint`` works.  In local mode with the setting unset, a
    fresh temporary folder is created and registered so later calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="crashlens-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_dir(spark: SparkSession) -> str | None:
    """The folder where jobs keep stored tables from run to run, if ``crashlens.output.dir`` names one."""
    return spark.conf.get("crashlens.output.dir", None)


def new_output_dir(spark: SparkSession, table: str) -> str:
    """A fresh, never-used folder for one written snapshot of ``table``; later ones sort after earlier ones."""
    base = output_dir(spark) or os.path.join(shared_dir(spark), "tables")
    return os.path.join(base, table, f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex}")
