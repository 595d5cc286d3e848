"""Intermediate tables of one job run, written to the cluster's shared folder.

Writing an intermediate result as Parquet cuts its lineage: when an executor is
lost, later stages read the table again instead of recomputing everything above
it, and Spark plans them with exact sizes.  Every table lives in a folder that
this process created; it is removed when the job drops it, or else when the
process ends.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import shared_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open: list["Scratch"] = []


class Scratch:
    """A fresh folder for the intermediate tables of one run of the job ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"
        self._made: list[str] = []
        self._count = 0
        _open.append(self)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once and return the written table (zero rows keep their columns).

        Its shuffle files go as soon as the table is written; Spark would keep them
        until the driver happens to collect garbage.
        """
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        self._made.append(path)
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: DataFrame) -> None:
        """Remove written tables that no later step reads."""
        for table in tables:
            for file in table.inputFiles()[:1]:
                for path in [p for p in self._made if f"/{p.rpartition('/scratch/')[2]}/" in file]:
                    self._remove(path)
                    self._made.remove(path)

    def close(self) -> None:
        """Remove everything this run wrote."""
        if self in _open:
            _open.remove(self)
            self._remove(self.folder)

    def _remove(self, path: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)


@atexit.register
def _close_all() -> None:
    for scratch in list(_open):
        context = scratch.spark.sparkContext
        if context._jsc is not None and not context._jsc.sc().isStopped():
            scratch.close()
