"""Text lists (recipients, shown signals) stored one line per row or as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

SHOWN_SIGNALS = "signals_shown"


def clean_line(line) -> F.Column:
    """A list item: the line without leading or trailing single quotes; NULL counts as blank."""
    return F.btrim(F.coalesce(line, F.lit("")), F.lit("'"))


def text_lists(lines: DataFrame) -> DataFrame:
    """One comma-joined string per list, lines in ``line_no`` (then ``line_id``) order.

    Nothing else is normalised: spaces, case, blank items and repeats are kept.
    A list is one configuration file, so its lines are gathered per list name.
    """
    items = F.sort_array(F.collect_list(F.struct("line_no", "line_id", clean_line(F.col("line")).alias("item"))))
    return lines.groupBy("list_name").agg(F.array_join(F.transform(items, lambda x: x["item"]), ",").alias("value"))


def signal_names(lines: DataFrame, list_name: str, known: list[str]) -> list[str]:
    """The ``known`` signals that a list names, whatever their case and surrounding quotes or white space."""
    name = F.lower(F.regexp_replace(clean_line(F.col("line")), r"(?U)^\s+|\s+$", ""))
    rows = lines.where(F.col("list_name") == list_name).select(name.alias("name")).where(F.col("name").isin(known)).distinct()
    return sorted(r["name"] for r in rows.collect())  # at most one row per known signal


def read_text_list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Text-list files as ``list_name, line_id, line_no, line`` rows, whole lines in file order.

    Each file is read whole (``wholetext``) so line order is kept exactly.
    """
    frames = []
    for name, path in paths.items():
        text = spark.read.text(path, wholetext=True)
        lines = text.select(F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n")).alias("pos", "line"))
        frames.append(lines.select(
            F.lit(name).alias("list_name"),
            (F.col("pos") + 1).cast("long").alias("line_id"),
            (F.col("pos") + 1).cast("int").alias("line_no"),
            "line",
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
