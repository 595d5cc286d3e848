"""Fault-dictionary upkeep jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crashlens.operators import dictionary
from crashlens.operators.publish import write_snapshot
from crashlens.schema import DICTIONARY_COLUMNS, UPLOAD_SCHEMA
from crashlens.sources.tables import read_table, table_path

UPLOAD_OUTPUT = [
    "id", "configuration_level", "dtc_number", "dtc_description", "vehicle_mode", "battery_model",
    "light_name", "create_by", "create_time", "update_time", "del_flag",
]


def dtc_mapping_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild mapping rows from stored lookup responses and upsert them (new snapshot)."""
    table = dictionary.refresh_mapping(read_table(spark, tables_dir, "dtc_mapping"), read_table(spark, tables_dir, "dtc_responses"))
    return write_snapshot(table, "dtc_mapping")


def dictionary_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load an uploaded dictionary: clean it, quarantine bad ids, append new rows to the dictionary.

    The upload is read with its declared 34-column text schema.  Writes the
    quarantined rows and a new dictionary snapshot (stored rows plus the new
    ones); returns the appended rows.
    """
    uploads = spark.read.schema(UPLOAD_SCHEMA).parquet(table_path(spark, tables_dir, "dtc_uploads"))
    stored = read_table(spark, tables_dir, "dtc_dictionary")
    fresh, quarantined = dictionary.new_dictionary_rows(uploads, stored)
    fresh = write_snapshot(fresh, "dictionary_upload_rows")
    write_snapshot(quarantined, "dictionary_quarantine")
    typed = fresh.select(*[F.col(c).cast(stored.schema[c].dataType) for c in DICTIONARY_COLUMNS])
    write_snapshot(stored.select(*DICTIONARY_COLUMNS).unionByName(typed), "dtc_dictionary")
    return fresh.select(*UPLOAD_OUTPUT)
