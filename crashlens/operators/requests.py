"""Report requests: ids, titles, locations, missing-data alerts and unreported crashes."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, functions as F

from crashlens.functions.text import card_title, location_city, report_id, vin_tail, CARD_TITLE_PREFIX
from crashlens.schema import KEY

MISSING_DATA_PREFIX = "Event details: "
MISSING_DATA_SUFFIX = " raw data missing "
LONGEST_WAIT = "INTERVAL 24 HOURS"  # for telemetry, from a request's arrival


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests delivered more than once (same ``request_id``) are copies; keep one."""
    return requests.dropDuplicates(["request_id"])


def request_report_ids(requests: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests)
    return reqs.select(
        "request_id",
        report_id(F.col("warning_id"), F.col("env")).alias("reportid"),
        F.col("warning_id").alias("published_id"),
    )


def request_card_titles(requests: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests)
    return reqs.select("request_id", card_title(F.col("vin"), F.col("env")).alias("card_title"))


def request_cities(requests: DataFrame) -> DataFrame:
    locations = requests.where(F.col("location").isNotNull()).select("location").distinct()
    return locations.select("location", location_city(F.col("location")).alias("city"))


def impact_keys(frames: DataFrame) -> DataFrame:
    """Vehicle-days that have at least one impact frame."""
    return frames.where(F.col("impctevntsts") == 1).select(*KEY).distinct()


def alert_text() -> list[Column]:
    """``title`` and ``content`` of the alert that a crash has no telemetry."""
    title = F.concat(F.lit(CARD_TITLE_PREFIX), vin_tail(F.col("vin")))
    date = F.lpad(F.col("crash_date").cast("string"), 8, "0")
    content = F.concat(F.lit(MISSING_DATA_PREFIX), title, F.lit(MISSING_DATA_SUFFIX), date)
    return [title.alias("title"), content.alias("content")]


def missing_data_alerts(requests: DataFrame, frames: DataFrame | None = None, impacts: DataFrame | None = None) -> DataFrame:
    """One alert per requested vehicle-day without any impact frame (VINs compare exactly).

    ``impacts`` may give the vehicle-days with an impact directly (for
    example the first-impact table a report run has already written), which
    saves a scan of the telemetry.
    """
    keys = impacts.select(*KEY) if impacts is not None else impact_keys(frames)
    wanted = requests.select(*KEY).distinct()
    missing = wanted.join(keys, on=KEY, how="left_anti")
    return missing.select(*KEY, *alert_text())


def unreported_requests(requests: DataFrame, frames: DataFrame, reports: DataFrame) -> DataFrame:
    """Requested crashes with telemetry but no stored report under the id their environment calls for."""
    reqs = requests.select(*KEY, report_id(F.col("warning_id"), F.col("env")).alias("reportid"), "received_at")
    with_data = reqs.join(impact_keys(frames), on=KEY, how="left_semi")
    stored = reports.select(*KEY, "reportid").distinct()
    pending = with_data.join(stored, on=[*KEY, "reportid"], how="left_anti")
    return pending.groupBy(*KEY, "reportid").agg(F.max("received_at").alias("last_received"))


def request_outcomes(requests: DataFrame, impacts: DataFrame, reports: DataFrame) -> DataFrame:
    """What each requested report needs: nothing ("stored"), a report ("reported", with its ``t0``) or data ("no_data")."""
    reqs = requests.select(*KEY, report_id(F.col("warning_id"), F.col("env")).alias("reportid"), F.struct("env", "warning_id").alias("r"))
    wanted = reqs.groupBy(*KEY, "reportid").agg(F.min("r").alias("r"))
    stored = reports.select(*KEY, "reportid").distinct().withColumn("_stored", F.lit(True))
    found = wanted.join(stored, on=[*KEY, "reportid"], how="left").join(impacts.select(*KEY, F.col("t0").alias("_t0")), on=KEY, how="left")
    outcome = F.when(F.col("_stored"), "stored").when(F.col("_t0").isNotNull(), "reported").otherwise("no_data")
    return found.withColumn("outcome", outcome).select(
        *KEY, "reportid", "r.env", "r.warning_id", "outcome", F.when(F.col("outcome") == "reported", F.col("_t0")).alias("t0")
    )


def awaited_outcomes(requests: DataFrame, uploads: DataFrame, impacts: DataFrame, now: datetime.datetime | None = None) -> DataFrame:
    """How each request is answered: "reported" once its telemetry is there, "alerted" if none came within ``LONGEST_WAIT``.

    Telemetry is there from its first upload, if the vehicle-day has an impact.
    Requests that still wait at ``now`` are left out; without ``now`` every wait is over.
    """
    arrived = uploads.groupBy(*KEY).agg(F.min("received_at").alias("arrived_at")).join(impacts.select(*KEY, F.col("t0").alias("_t0")), on=KEY)
    waiting = requests.join(arrived, on=KEY, how="left").withColumn("ends_at", F.col("received_at") + F.expr(LONGEST_WAIT))
    in_time = F.coalesce(F.col("arrived_at") <= F.col("ends_at"), F.lit(False))
    answers = waiting.select(
        "request_id", *KEY, "env", "warning_id", report_id(F.col("warning_id"), F.col("env")).alias("reportid"),
        F.when(in_time, "reported").otherwise("alerted").alias("outcome"),
        F.when(in_time, F.greatest("received_at", "arrived_at")).otherwise(F.col("ends_at")).alias("answered_at"),
        F.when(in_time, F.col("_t0")).alias("t0"),
    )
    return answers if now is None else answers.where(F.col("answered_at") <= F.lit(now))


def requested_frames(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Telemetry of the requested vehicle-days; the dates are named in the filter, so that other dates' files aren't read."""
    dates = [row.crash_date for row in requests.select("crash_date").distinct().collect()]  # one per calendar day
    return frames.where(F.col("crash_date").isin(dates)).join(requests.select(*KEY).distinct(), on=KEY, how="left_semi")
