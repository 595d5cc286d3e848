"""Parsing of fault-code text.

Telemetry reports active fault codes as JSON objects mapping a code to the
name of one control unit (ECU) or a list of names; several objects may be
joined with ``/``.  Parsing goes through Spark's VARIANT type so that string
and list values are told apart exactly, and text that is not a JSON object
(junk, bare numbers, ``null``) is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F, types as T


def json_object(text: Column) -> Column:
    """The text as a VARIANT when it is one whole JSON object, else NULL; a repeated key keeps its last value."""
    # Spark rejects repeated keys unless the session allows them.
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores what follows a value; inside brackets, nothing can follow.
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(items) == 1) & F.schema_of_variant(F.get(items, F.lit(0))).startswith("OBJECT"), F.get(items, F.lit(0)))


def _empty_names() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _names(value: Column) -> Column:
    """ECU names of one member: a string is a one-item list; other items are skipped."""
    kind = F.schema_of_variant(value)
    items = F.try_variant_get(value, "$", "array<variant>")
    listed = F.transform(
        F.filter(items, lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.variant_get(x, "$", "string"),
    )
    return (
        F.when(kind == "STRING", F.array(F.variant_get(value, "$", "string")))
        .when(kind.startswith("ARRAY"), listed)
        .otherwise(_empty_names())
    )


def fault_entries(part: Column) -> Column:
    """``array<struct<dtc_number, ecus>>`` for one JSON-object text; empty when it is not an object."""
    parsed = json_object(part)
    members = F.map_entries(F.try_variant_get(parsed, "$", "map<string,variant>"))
    entries = F.transform(members, lambda e: F.struct(e["key"].alias("dtc_number"), _names(e["value"]).alias("ecus")))
    return F.when(parsed.isNotNull(), entries).otherwise(F.array().cast("array<struct<dtc_number:string,ecus:array<string>>>"))


ECU_CATEGORIES = {
    # Control units of the brake, steering and power-train systems.
    "BCP": "brake", "BCS": "brake",
    "EPS": "steer", "EPS2": "steer",
    "FEDS": "power", "REDS": "power", "REDS2": "power",
}


def ecu_category(ecu: Column) -> Column:
    """System of a control unit; NULL for the empty name, ``other`` for unknown names."""
    expr = F.when(ecu == "", F.lit(None))
    for name, category in ECU_CATEGORIES.items():
        expr = expr.when(ecu == name, category)
    return expr.otherwise("other")
