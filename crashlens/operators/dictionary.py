"""Fault-dictionary upkeep: mapping refresh from stored lookup responses, upload loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crashlens.functions.dtc import json_object
from crashlens.operators.publish import latest_per_key, merge_upsert
from crashlens.schema import DICTIONARY_COLUMNS, MAPPING_COLUMNS, UPLOAD_SCHEMA

SUCCESS_CODE = "00000"
MAPPING_KEY = ["configuration_level", "dtc_number", "dtc_level"]


def camel_case(name: str) -> str:
    """``dtc_description_ch`` -> ``dtcDescriptionCh``: the lookup service's field names."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def _field(item: Column, key: str) -> Column:
    return F.try_variant_get(item, f"$.{key}", "string")


def mapping_candidates(responses: DataFrame) -> DataFrame:
    """Mapping rows carried by successful lookup responses, the latest answer per key winning.

    A response counts when its code is the success code and its body is a
    JSON object with a ``respData`` list; every object in that list is one
    candidate.  Absent or null fields become empty strings; the Chinese
    description is read from either of its two spellings.
    """
    ok = responses.where(F.col("resp_code") == SUCCESS_CODE).select(
        "response_id", "configuration_level", "received_at", json_object(F.col("resp_body")).alias("body")
    )
    ok = ok.where("body is not null")
    items = ok.select(
        "response_id", "configuration_level", "received_at",
        F.posexplode(F.try_variant_get("body", "$.respData", "array<variant>")).alias("pos", "item"),
    ).where(F.schema_of_variant("item").startswith("OBJECT"))
    cols = []
    for name in MAPPING_COLUMNS:
        if name in ("id", "configuration_level"):
            continue
        if name == "dtc_description_ch":
            value = F.coalesce(_field(F.col("item"), "dtcDescriptionCh"), _field(F.col("item"), "dtcDescriptionCn"))
        else:
            value = _field(F.col("item"), camel_case(name))
        cols.append(F.coalesce(value, F.lit("")).alias(name))
    cands = items.select("configuration_level", *cols, "received_at", "response_id", "pos")
    latest = latest_per_key(cands, MAPPING_KEY, [F.col("received_at").desc(), F.col("response_id").desc(), F.col("pos").desc()])
    return latest.drop("received_at", "response_id", "pos")


def refresh_mapping(mapping: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert lookup answers into the mapping on (model, code, level); stored ids are kept."""
    cands = mapping_candidates(responses)
    supplied = [c for c in MAPPING_COLUMNS if c not in MAPPING_KEY and c != "id"]
    return merge_upsert(mapping.select(*MAPPING_COLUMNS), cands, MAPPING_KEY, supplied)


# ------------------------------------------------------------ uploads

FILL_WITH_SPACE = [
    "vehicle_mode", "battery_model", "failure_scenario", "signal", "intelligent_analysis",
    "light_name", "light_signal_name", "light_signal_value", "img_url", "light_id", "img_name",
    "classical_signal_name", "classical_signal_value", "classical_content", "national_level",
    "enterprise_level", "create_by", "update_by",
]
DEFAULT_TIME = "1997-01-01 00:00:00"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Accepted time layouts: (pattern, has seconds).
TIME_PATTERNS = [
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z",
    r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})()\z",
    r"^(\d{4})-(\d{2})-(\d{2})()()()\z",
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d+)?\z",
]


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded dictionary file: header row, ``"`` quoting, every column read as text."""
    return spark.read.csv(path, header=True, quote='"', escape='"', schema=UPLOAD_SCHEMA, multiLine=True)


def lenient_time(text: Column) -> Column:
    """Parse one of the accepted layouts (whole seconds); anything else becomes the default time."""
    parsed = []
    for pattern in TIME_PATTERNS:
        part = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
        num = [F.when(p == "", F.lit(0)).otherwise(p.try_cast("int")) for p in part]
        ts = F.try_make_timestamp_ntz(num[0], num[1], num[2], num[3], num[4], num[5].cast("decimal(8,6)"))
        parsed.append(F.when(text.rlike(pattern) & (num[5] <= 59), ts))  # 60 would roll over to the next minute
    return F.coalesce(*parsed, F.lit(DEFAULT_TIME).cast("timestamp_ntz"))


def clean_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an upload into cleaned rows and quarantined rows (ids that are not integers)."""
    good_id = F.col("id").rlike(INTEGER_TEXT) & F.trim(F.col("id")).try_cast("long").isNotNull()
    quarantined = uploads.where(~good_id | F.col("id").isNull())
    rows = uploads.where(good_id)
    cols = []
    for name in DICTIONARY_COLUMNS:
        c = F.col(name)
        if name == "id":
            expr = F.trim(c).try_cast("long")
        elif name in FILL_WITH_SPACE:
            expr = F.coalesce(c, F.lit(" "))
        elif name == "del_flag":
            expr = F.when(c.isin("0", "1"), c.try_cast("int")).otherwise(F.lit(0)).cast("byte")
        elif name in ("create_time", "update_time"):
            expr = lenient_time(c)
        else:
            expr = c
        cols.append(expr.alias(name))
    return rows.select(*cols), quarantined


def new_dictionary_rows(uploads: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct cleaned upload rows whose id is not stored yet, and the quarantined rows."""
    cleaned, quarantined = clean_uploads(uploads)
    fresh = cleaned.join(dictionary.select("id"), on="id", how="left_anti").distinct()
    return fresh, quarantined
