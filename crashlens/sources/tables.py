"""Parquet table access and schema conformance for telemetry frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from crashlens.schema import FRAME_SCHEMA, REPORT_SCHEMA
from crashlens.session import output_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store), via Hadoop's API."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a ``name.parquet`` file, else a ``name`` folder."""
    single = f"{base_dir.rstrip('/')}/{name}.parquet"
    folder = f"{base_dir.rstrip('/')}/{name}"
    if not path_exists(spark, single) and path_exists(spark, folder):
        return folder
    return single


RELEASED = "_RELEASED"
# Layouts of tables stored by partition, which leave no file to read the columns from while they are empty.
SNAPSHOT_SCHEMAS = {"crash_reports": REPORT_SCHEMA}


def release_snapshot(spark: SparkSession, path: str) -> None:
    """Let later jobs read the snapshot at ``path`` as its table's current state."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, RELEASED)
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker).close()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Paths of what a folder holds, last name first; nothing if there is no such folder."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((f"{path}/{f.getPath().getName()}" for f in files), reverse=True)


def current_snapshot(spark: SparkSession, name: str) -> str | None:
    """The newest released snapshot of a table that jobs store under ``crashlens.output.dir``."""
    base = output_dir(spark)
    snapshots = list_folder(spark, f"{base}/{name}") if base else []
    return next((s for s in snapshots if path_exists(spark, f"{s}/{RELEASED}")), None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table: what earlier jobs stored under ``crashlens.output.dir``, else the one in ``base_dir``.

    Catalyst prunes columns and pushes filters into the scan.
    """
    stored = current_snapshot(spark, name)
    if stored is None:
        return spark.read.parquet(table_path(spark, base_dir, name))
    schema = SNAPSHOT_SCHEMAS.get(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(stored)


def read_outbox(spark: SparkSession, name: str) -> DataFrame | None:
    """All messages that earlier jobs wrote to an outbox under ``crashlens.output.dir``."""
    base = output_dir(spark)
    return spark.read.parquet(f"{base}/{name}/*") if base and path_exists(spark, f"{base}/{name}") else None


def conform_frames(df: DataFrame) -> DataFrame:
    """Project raw telemetry onto the declared frame schema.

    Column names are matched without case; a signal the source lacks becomes a
    typed NULL column, so every rule downstream can reference every signal.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in FRAME_SCHEMA.fields:
        source = present.get(field.name)
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The telemetry frames table, conformed to the declared schema."""
    return conform_frames(read_table(spark, base_dir, "signal_frames"))


def stream_files(spark: SparkSession, base_dir: str, name: str, schema: StructType | str, **options: str | int) -> DataFrame:
    """New Parquet files of a table read as a stream; what ``name`` matches may be files or folders of files."""
    # Braces make it a pattern, for which Spark takes single files as well as folders.
    return spark.readStream.schema(schema).options(**options).parquet(f"{base_dir.rstrip('/')}/{{{name}}}")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A relational table read in ``num_partitions`` parallel range slices of ``partition_column``.

    Filters and column selections applied afterwards are pushed into each
    slice's query by Spark's JDBC source.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )
