"""Storing and publishing reports: set-based upserts, categories, copies, notifications.

Stored tables are Parquet snapshots.  Every write goes to a fresh snapshot
folder (never the one being read), so a failed or retried job leaves the
previous snapshot intact.  Where ``crashlens.output.dir`` is set, later jobs
read the newest released snapshot in place of the table first given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from crashlens.schema import REPORT_KEY, REPORT_SCHEMA
from crashlens.session import new_output_dir
from crashlens.sources.tables import release_snapshot


def write_snapshot(
    df: DataFrame, table: str, partition_by: list[str] | None = None, before_release: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Write ``df`` as a new snapshot of ``table`` in the shared folder and return it read back.

    ``before_release`` gets the written table before later jobs can see it: if
    that step fails, the next run does the whole job again.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, table)
    if partition_by:
        # Cluster rows by the partition columns so each partition folder gets few
        # files; rebalancing still splits a large date over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Zero rows leave no file to read the columns from.
    written = spark.read.schema(df.schema).parquet(path)
    if before_release:
        before_release(written)
    release_snapshot(spark, path)
    return written


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a descending order keeps the latest)."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def merge_upsert(
    stored: DataFrame,
    updates: DataFrame,
    key: list[str],
    supplied: list[str],
    now: Column | None = None,
    keep_times: bool = False,
) -> DataFrame:
    """Set-based upsert of ``updates`` into ``stored`` on ``key``.

    A stored row with a matching update takes every supplied column, NULLs
    included, and keeps the others; unmatched updates are inserted with the
    other columns NULL and a fresh id; stored rows without an update are kept.
    ``update_time`` is set to ``now`` on changed and inserted rows.  Updates
    must already be unique per key.  Applying the same updates twice gives
    the same table.

    With ``keep_times``, changed rows keep their ``update_time`` as well.
    """
    now = now if now is not None else F.current_timestamp()
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in supplied]).withColumn("_has_update", F.lit(True))
    s = stored.withColumn("_has_stored", F.lit(True))
    joined = s.join(u, on=key, how="full_outer")
    same = " AND ".join(f"(`{c}` <=> `_u_{c}`)" for c in supplied) or "true"
    # Fresh ids above the stored maximum (one scalar), unique without a global sort.
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"] if "id" in stored.columns else 0
    flagged = joined.withColumn("_now", now).selectExpr(
        "*",
        "(_has_stored IS NULL) AS _inserted",
        f"(_has_stored IS NOT NULL AND _has_update IS NOT NULL AND NOT ({same})) AS _changed",
    )
    exprs = []
    for field in stored.schema.fields:
        name, typ = field.name, field.dataType.simpleString()
        if name in key:
            expr = f"`{name}`"
        elif name in supplied:
            expr = f"CASE WHEN _has_update IS NOT NULL THEN `_u_{name}` ELSE `{name}` END"
        elif name == "id":
            expr = f"CASE WHEN _inserted THEN {int(top)} + 1 + monotonically_increasing_id() ELSE id END"
        elif name == "update_time":
            touched = "_inserted" if keep_times else "_inserted OR _changed"
            expr = f"CASE WHEN {touched} THEN _now ELSE update_time END"
        elif name == "create_time":
            expr = "CASE WHEN _inserted THEN _now ELSE create_time END"
        else:
            expr = f"`{name}`"
        exprs.append(f"CAST({expr} AS {typ}) AS `{name}`")
    return flagged.selectExpr(*exprs)


# ---------------------------------------------------------- report table layout

# Columns added to the report table after its first layout.
ADDED_REPORT_COLUMNS = [
    "basic_swrt", "prev_vehicle_status", "prev_brkpedlperct_crash", "prev_vcuaccrpedlrat_crash",
    "post_summary", "post_win_open_perct_driver_ok", "post_win_open_perct_pass_ok",
    "post_win_open_perct_rearleft_ok", "post_win_open_perct_rearright_ok",
    "prev_dtc_discription_brake", "prev_dtc_discription_steer", "prev_dtc_discription_power",
    "post_hvbattinsulrn_ok", "basic_expipv_switch_status", "basic_appauth_status",
    "basic_ecall_status", "prev_fcw_status", "prev_aeb_status",
    "figure_noa_start", "figure_noa_end", "figure_acc_start", "figure_acc_end",
    "figure_lcc_start", "figure_lcc_end", "figure_aeb_start", "figure_aeb_end",
]
RETYPED_TO_INT = ["post_frntmotmodsts", "post_remotmodsts"]
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def text_to_int(c: Column) -> Column:
    """Integer part of a decimal numeral (after trimming white space); anything else is NULL."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_NUMERAL), F.substring_index(t, ".", 1).try_cast("int"))


def conform_reports(reports: DataFrame) -> DataFrame:
    """Bring stored reports of any earlier layout to the current one.

    Stored values are kept; the two motor verdicts stored as text become
    integers; columns the layout lacks are added as NULL.
    """
    exprs = []
    for field in REPORT_SCHEMA.fields:
        name, typ = field.name, field.dataType.simpleString()
        if name in RETYPED_TO_INT and name in reports.columns:
            exprs.append(text_to_int(F.col(name).cast("string")).alias(name))
        elif name in reports.columns:
            exprs.append(f"CAST(`{name}` AS {typ}) AS `{name}`")
        else:
            exprs.append(f"CAST(NULL AS {typ}) AS `{name}`")
    return reports.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


# ------------------------------------------------------------ report upserts

def request_updates(requests: DataFrame) -> DataFrame:
    """Report updates carried by requests: identity and location, the latest delivery per key winning."""
    ups = requests.select(
        "vin", "crash_date",
        F.col("warning_id").alias("reportid"),
        F.col("trigger_ts").alias("ts"),
        "vid",
        F.col("warning_id").alias("warningid"),
        F.col("location").alias("basic_crash_location"),
        "received_at", "request_id",
    )
    latest = latest_per_key(ups, REPORT_KEY, [F.col("received_at").desc(), F.col("request_id").desc()])
    return latest.drop("received_at", "request_id")


def upsert_reports(stored: DataFrame, updates: DataFrame, supplied: list[str], now: Column | None = None) -> DataFrame:
    return merge_upsert(conform_reports(stored), updates, REPORT_KEY, supplied, now)


PUBLISH_SUFFIXES = ("_dev", "_pre", "_branch")
PUBLISH_KEEP = ("id", "user_list", "create_time", "update_time")


def is_staged() -> Column:
    """Whether a report belongs to another environment than production."""
    return reduce(lambda a, b: a | b, [F.col("reportid") == F.concat(F.col("warningid"), F.lit(s)) for s in PUBLISH_SUFFIXES])


def with_copies(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New reports, and a copy of each non-production one under its bare warning id.

    A copy keeps the recipients stored under that id, and gives way to a new production report.
    """
    copies = rows.where(is_staged()).withColumn("_from", F.col("reportid")).withColumn("reportid", F.col("warningid"))
    copies = latest_per_key(copies, REPORT_KEY, [F.col("_from").desc()]).drop("_from", "user_list")
    copies = copies.join(rows.select(*REPORT_KEY), on=REPORT_KEY, how="left_anti")
    recipients = stored.groupBy(*REPORT_KEY).agg(F.max("user_list").alias("user_list"))
    return rows.unionByName(copies.join(recipients, on=REPORT_KEY, how="left"))


def publish_copies(reports: DataFrame, now: Column | None = None) -> DataFrame:
    """Store every non-production report also under its bare warning id.

    A matching stored row takes every column of the copy except its id,
    recipients and times; unmatched copies are added without recipients.
    """
    now = now if now is not None else F.current_timestamp()
    stored = conform_reports(reports)
    copies = stored.where(is_staged()).withColumn("reportid", F.col("warningid"))
    copies = latest_per_key(copies, REPORT_KEY, [F.col("update_time").desc(), F.col("id").desc()])
    supplied = [c for c in stored.columns if c not in REPORT_KEY and c not in PUBLISH_KEEP]
    merged = merge_upsert(stored, copies, REPORT_KEY, supplied, now, keep_times=True)
    # Inserted copies carry no recipients; merge_upsert already leaves unsupplied columns NULL.
    return merged


def refresh_recipients(reports: DataFrame, lists: DataFrame, list_name: str = "recipients_pro") -> DataFrame:
    """Set ``user_list`` on every stored report to the named list (joined on the list name)."""
    stored = conform_reports(reports)
    # At most one row: the lists table has one row per list name.
    chosen = F.broadcast(lists.where(F.col("list_name") == list_name).select("list_name", F.col("value").alias("_list")))
    joined = stored.withColumn("_list_name", F.lit(list_name)).join(
        chosen, on=F.col("_list_name") == F.col("list_name"), how="left"
    )
    cols = [F.col("_list").alias("user_list") if c == "user_list" else F.col(c) for c in stored.columns]
    return joined.select(*cols)


# ------------------------------------------------------------ notifications

def notification_messages(reports: DataFrame) -> DataFrame:
    """One outbound JSON message per stored report (NULLs written as JSON null)."""
    msg = F.struct(
        F.col("business_type").alias("businessType"),
        F.col("reportid").alias("reportId"),
        F.col("vin").alias("vin"),
        F.col("level").alias("level"),
        F.col("ts").alias("triggerTime"),
        F.col("basic_crash_location").alias("happenLocation"),
        F.col("card_title").alias("cardTitle"),
        F.col("user_list").alias("userList"),
    )
    return reports.select("id", "reportid", F.to_json(msg, {"ignoreNullFields": "false"}).alias("message"))


# ------------------------------------------------------------ categories

def register_categories(stored: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply report-type registrations to the category table.

    ``calls`` holds ``call_no, business_type, description, level, signal_list,
    db_source, db_result``.  A call matching stored rows on ``(business_type,
    db_result)`` only replaces their ``signal_list``; otherwise it adds a row.
    Returns the table after all calls and each call's stored level (the
    level of its matching row with the smallest id, else its own).
    """
    key = ["business_type", "db_result"]
    last_call = latest_per_key(calls, key, [F.col("call_no").desc()])
    first_call = latest_per_key(calls, key, [F.col("call_no").asc()])
    updated = stored.join(
        last_call.select(*key, F.col("signal_list").alias("_new_list")), on=key, how="left"
    ).select(*[F.coalesce(F.col("_new_list"), F.col("signal_list")).alias(c) if c == "signal_list" else F.col(c) for c in stored.columns])
    added = first_call.join(stored.select(*key).distinct(), on=key, how="left_anti")
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    # Registrations are numbered from 1, so stored maximum + call number is a fresh id.
    added = added.select(
        (F.lit(top) + F.col("call_no")).cast("long").alias("id"),
        *[c for c in stored.columns if c != "id"],
    )
    table = updated.unionByName(added)
    levels = calls.join(
        latest_per_key(stored, key, [F.col("id").asc()]).select(*key, F.col("level").alias("_stored_level")),
        on=key, how="left",
    ).select("call_no", *key, F.coalesce(F.col("_stored_level"), F.col("level")).alias("level"))
    return table, levels
