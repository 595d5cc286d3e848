"""The vehicle meant by a hand-typed request whose identifier may have one typing error."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F


def normal(vin: Column) -> Column:
    """Without spaces at the ends, and with A to Z in upper case."""
    return F.translate(F.trim(vin), string.ascii_lowercase, string.ascii_uppercase)


def shortened(text: Column) -> Column:
    """Every text that results from leaving one character out."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array().cast("array<string>"))


def one_typo(a: Column, b: Column) -> Column:
    """Whether one character is missing, extra or wrong, or two neighbours are swapped."""
    at = lambda text, i: F.substring(text, i, F.lit(1))
    differ = F.filter(F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1))), lambda i: at(a, i) != at(b, i))
    first, second = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    swapped = (F.size(differ) == 2) & (second == first + 1) & (at(a, first) == at(b, second)) & (at(a, second) == at(b, first))
    longer, shorter = F.when(F.length(a) > F.length(b), a).otherwise(b), F.when(F.length(a) > F.length(b), b).otherwise(a)
    return F.when(F.length(a) == F.length(b), (F.size(differ) == 1) | swapped).otherwise(
        (F.length(longer) == F.length(shorter) + 1) & F.array_contains(shortened(longer), shorter)
    )


def repair_vins(typed: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each entry's ``candidates`` among the ``vehicles`` (``vin``, ``crash_date``) of its date, and ``matched_vin`` if there is just one.

    Texts that are one typo apart have a text in common that lacks one character of
    either, or equals one of them.  All such texts of a date are joined, so no
    entry is compared with every vehicle.
    """
    index = lambda name: F.explode(F.array_distinct(F.concat(F.array(name), shortened(F.col(name))))).alias("part")
    known = vehicles.select("crash_date", "vin", normal(F.col("vin")).alias("known")).distinct()
    asked = typed.select("crash_date", normal(F.col("vin")).alias("asked")).dropna().distinct()
    met = asked.select("*", index("asked")).join(known.select("*", index("known")), ["crash_date", "part"]).drop("part").distinct()
    typos = F.when(F.col("asked") == F.col("known"), 0).when(one_typo(F.col("asked"), F.col("known")), 1)
    close = met.withColumn("typos", typos).where("typos is not null")
    sorted_vins = F.array_sort(F.collect_set("vin"))
    found = close.groupBy("crash_date", "asked", "typos").agg(sorted_vins.alias("vins"))
    best = found.groupBy("crash_date", "asked").agg(F.min("typos").alias("typos"), F.min_by("vins", "typos").alias("vins"))
    answered = typed.withColumn("asked", normal(F.col("vin"))).drop("vin").join(best, ["crash_date", "asked"], "left")
    candidates = F.coalesce("vins", F.array().cast("array<string>"))
    return answered.select("entry_id", F.when(F.size("vins") == 1, F.get("vins", F.lit(0))).alias("matched_vin"), F.col("typos").cast("int").alias("typos"), candidates.alias("candidates"))
