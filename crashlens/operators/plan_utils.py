"""Small intermediate results that several stages read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.scratch import Scratch


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing upstream stages) and gives later stages exact size
    statistics.  The table is removed when the process ends.
    """
    return Scratch(df.sparkSession, name).write(df, name)
