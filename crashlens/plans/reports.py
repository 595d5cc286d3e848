"""Report jobs: sections, the full crash report, backfills, storage and publishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crashlens.config import DEFAULT_CONFIG, CrashConfig
from crashlens.functions.text import location_city as city_of_location
from crashlens.operators import episodes, publish, requests
from crashlens.operators.plan_utils import materialize
from crashlens.operators.report import crash_findings, narrative_column, outdated_reports, report_rows
from crashlens.schema import KEY, REPORT_KEY, REPORT_SCHEMA
from crashlens.sources.tables import read_frames, read_outbox, read_table
from crashlens.sources.text_lists import SHOWN_SIGNALS, text_lists

PRODUCTION = 2

# The crash report's own category registrations: (business type, result table).
CRASH_CATEGORY = {
    "business_type": 1,
    "db_result": "crash_reports",
    "description": "airbag crash",
    "level": "L2",
    "db_source": "signal_frames",
}
IMPACT_CATEGORY = dict(CRASH_CATEGORY, business_type=5, db_result="impact_reports")


# ------------------------------------------------------------------ helpers

def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_lists(read_table(spark, tables_dir, "recipient_lines"))


def category_calls(lists: DataFrame, registrations: list[dict]) -> DataFrame:
    """Registration calls as rows, each carrying the current shown-signal list (joined on its name)."""
    spark = lists.sparkSession
    rows = [
        (i + 1, r["business_type"], r["description"], r["level"], r["db_source"], r["db_result"], SHOWN_SIGNALS)
        for i, r in enumerate(registrations)
    ]
    calls = spark.createDataFrame(
        rows, "call_no int, business_type int, description string, level string, db_source string, db_result string, list_name string"
    )
    # At most one row: the lists table has one row per list name.
    signals = F.broadcast(lists.where(F.col("list_name") == SHOWN_SIGNALS).select("list_name", F.col("value").alias("signal_list")))
    return calls.join(signals, on="list_name", how="left").drop("list_name")


def _register(spark: SparkSession, tables_dir: str, registrations: list[dict]) -> tuple[DataFrame, DataFrame]:
    stored = read_table(spark, tables_dir, "report_categories")
    calls = category_calls(_lists(spark, tables_dir), registrations)
    return publish.register_categories(stored, calls)


def _findings(
    spark: SparkSession, tables_dir: str, cfg: CrashConfig, frames: DataFrame | None = None, anchors: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    frames = frames if frames is not None else read_frames(spark, tables_dir)
    anchors = anchors if anchors is not None else episodes.crash_anchors(frames)
    merged = episodes.merged_episodes(frames, cfg, anchors)
    findings = crash_findings(merged, read_table(spark, tables_dir, "dtc_mapping"), cfg)
    return findings, anchors


def analyse_crashes(
    spark: SparkSession,
    tables_dir: str,
    env: Column | int = PRODUCTION,
    cfg: CrashConfig = DEFAULT_CONFIG,
    frames: DataFrame | None = None,
    envs: DataFrame | None = None,
    anchors: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    findings, anchors = _findings(spark, tables_dir, cfg, frames, anchors)
    if envs is not None:
        findings = findings.join(envs.distinct(), on=KEY, how="inner")
        env_col = F.col("env")
    else:
        env_col = F.lit(env) if isinstance(env, int) else env
    categories, levels = _register(spark, tables_dir, [CRASH_CATEGORY])
    level = levels.select("business_type", "level")
    rows = report_rows(findings, anchors, env_col, level, _lists(spark, tables_dir), cfg)
    return rows, categories, anchors


def build_reports(
    spark: SparkSession,
    tables_dir: str,
    env: Column | int = PRODUCTION,
    cfg: CrashConfig = DEFAULT_CONFIG,
    frames: DataFrame | None = None,
    envs: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Report rows for every crash in ``frames`` (all telemetry by default).

    With ``envs`` (``vin, crash_date, env`` rows, e.g. from requests) one row
    is produced per crash and requested environment; otherwise ``env`` is
    used for all.  Also registers the report category and returns the
    category table after registration.
    """
    rows, categories, _ = analyse_crashes(spark, tables_dir, env, cfg, frames, envs)
    return rows, categories


def crash_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category table with the crash report's type registered."""
    return _register(spark, tables_dir, [CRASH_CATEGORY])[0]


def store_reports(
    spark: SparkSession, tables_dir: str, rows: DataFrame, before_release: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Upsert report rows, and copies of the non-production ones, into the stored report table; return that table."""
    stored = publish.conform_reports(read_table(spark, tables_dir, "crash_reports"))
    # Weather is added by its own job; a new report must not wipe it.
    kept = {*REPORT_KEY, "id", "create_time", "update_time", *WEATHER_COLUMNS}
    supplied = [c for c in REPORT_SCHEMA.names if c not in kept]
    table = publish.upsert_reports(stored, publish.with_copies(rows, stored), supplied)
    return publish.write_snapshot(table, "crash_reports", ["crash_date"], before_release)


def store_and_notify(spark: SparkSession, tables_dir: str, rows: DataFrame, categories: DataFrame, alerts: DataFrame | None = None) -> None:
    """Store new reports with their category; write a message for each and the alerts that are new, if any are given.

    Later jobs see the reports only once the messages are written, so a failed
    run is repeated in full and no report goes without its message.
    """

    def notify(stored: DataFrame) -> None:
        # The stored rows carry the ids that messages refer to.
        new = stored.join(rows.select(*REPORT_KEY), on=REPORT_KEY, how="left_semi")
        publish.write_snapshot(publish.notification_messages(new), "notification_outbox")
        if alerts is None:
            return
        sent = read_outbox(spark, "alert_outbox")
        publish.write_snapshot(alerts if sent is None else alerts.join(sent, on=KEY, how="left_anti"), "alert_outbox")

    publish.write_snapshot(categories, "report_categories")
    store_reports(spark, tables_dir, rows, notify)


# ------------------------------------------------------------ whole reports

def crash_report(spark: SparkSession, tables_dir: str, env: int = PRODUCTION, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Full report for every vehicle-day with an impact, stored with notifications and alerts.

    Writes: the report table (upserted), the category table, the
    notification outbox (one message per new report) and the missing-data
    alert outbox for requests without telemetry.  Returns the new report rows.
    """
    rows, categories, anchors = analyse_crashes(spark, tables_dir, env, cfg)
    rows = publish.write_snapshot(rows, "crash_report_rows", partition_by=["crash_date"])
    # The first-impact table already lists every vehicle-day with an impact.
    alerts = requests.missing_data_alerts(read_table(spark, tables_dir, "crash_requests"), impacts=anchors)
    store_and_notify(spark, tables_dir, rows, categories, alerts)
    return rows


def crash_backfill(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reports for every requested past crash in one run (one row per crash and requested environment).

    The telemetry is first narrowed to the requested vehicle-days with a
    semi join, so only those crashes are analysed.  Reports are stored and
    announced as by ``crash_report``.
    """
    reqs = requests.distinct_requests(read_table(spark, tables_dir, "crash_requests"))
    frames = requests.requested_frames(read_frames(spark, tables_dir), reqs)
    rows, categories, anchors = analyse_crashes(spark, tables_dir, cfg=cfg, frames=frames, envs=reqs.select(*KEY, "env"))
    rows = publish.write_snapshot(rows, "backfill_report_rows", partition_by=["crash_date"])
    store_and_notify(spark, tables_dir, rows, categories, requests.missing_data_alerts(reqs, impacts=anchors))
    return rows


def request_catch_up(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer every request that has no stored report yet, and tell what became of each one.

    ``outcome`` is "stored" (answered before), "reported" (answered now, with the
    impact time) or "no_data" (alerted).  Only outstanding crashes are analysed.
    With ``crashlens.output.dir`` set, the next run finds what this one stored.
    """
    reqs = read_table(spark, tables_dir, "crash_requests")
    frames = read_frames(spark, tables_dir)
    anchors = episodes.crash_anchors(requests.requested_frames(frames, reqs))
    outcomes = materialize(requests.request_outcomes(reqs, anchors, read_table(spark, tables_dir, "crash_reports")), "request_outcomes")
    pending = outcomes.where("outcome = 'reported'").select(*KEY, "env", F.col("warning_id").alias("requested_id"))
    wanted = anchors.join(pending, on=KEY, how="left_semi")
    rows, categories, _ = analyse_crashes(spark, tables_dir, cfg=cfg, frames=frames, envs=pending, anchors=wanted)
    rows = publish.write_snapshot(rows, "catch_up_report_rows", partition_by=["crash_date"])
    alerts = requests.missing_data_alerts(outcomes.where("outcome = 'no_data'"), impacts=anchors)
    store_and_notify(spark, tables_dir, rows, categories, alerts)
    return outcomes.select(*KEY, "reportid", "outcome", "t0")


def stored_report_audit(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which stored reports today's telemetry no longer confirms, and in which measurements."""
    stored = read_table(spark, tables_dir, "crash_reports")
    frames = read_frames(spark, tables_dir).join(stored.select(*KEY), on=KEY, how="left_semi")
    return outdated_reports(stored, episodes.merged_episodes(frames, cfg), cfg)


# ----------------------------------------------------------------- sections

BASIC_COLUMNS = [
    "vin", "crash_date", "ts", "vid", "warningid", "reportid", "basic_totodoacrt", "basic_vehicle_model",
    "basic_drive_mode", "basic_driving_duration", "basic_driving_style", "basic_crash_time",
    "basic_crash_location", "basic_crash_lonaccr", "basic_crash_lataccr", "basic_crash_accrsnsrazre",
    "basic_crash_accrsnsrazfrntle", "basic_crash_accrsnsrazfrntri", "basic_swrt",
    "basic_expipv_switch_status", "basic_appauth_status", "basic_ecall_status", "post_impact_doa",
    "card_title", "business_type", "level", "user_list",
]
PRE_CRASH_COLUMNS = [
    "vin", "crash_date", "ts", "reportid", "prev_max_speed", "prev_max_lonaccr", "prev_min_lonaccr",
    "prev_max_lataccr", "prev_min_lataccr", "prev_vehspd", "prev_brkpedlperct", "prev_vcuaccrpedlrat",
    "prev_pinionsteeragl", "prev_pinionsteeraglspd", "prev_lonaccr", "prev_lataccr",
    "prev_brkpedlperct_crash", "prev_vcuaccrpedlrat_crash", "prev_vehicle_status", "prev_dtc_list",
    "prev_system_ok_brake", "prev_system_ok_steer", "prev_system_ok_power", "prev_system_ok_tire",
    "prev_failure_tire_list", "prev_dtc_discription_brake", "prev_dtc_discription_steer",
    "prev_dtc_discription_power", "prev_fcw_status", "prev_aeb_status", "figure_noa_start",
    "figure_noa_end", "figure_acc_start", "figure_acc_end", "figure_lcc_start", "figure_lcc_end",
    "figure_aeb_start", "figure_aeb_end",
]
POST_CRASH_COLUMNS = [
    "vin", "crash_date", "ts", "reportid", "post_win_open_perct_driver", "post_win_open_perct_pass",
    "post_win_open_perct_rearleft", "post_win_open_perct_rearright", "post_win_open_perct_driver_ok",
    "post_win_open_perct_pass_ok", "post_win_open_perct_rearleft_ok", "post_win_open_perct_rearright_ok",
    "post_on_stsofindcr", "post_vcuhvst", "post_hvbattinsulrn", "post_hvbattinsulrn_ok",
    "post_frntmotmodsts", "post_remotmodsts", "post_dtc_list", "post_system_ok_tire",
    "post_failure_tire_list",
]


def report_basic(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Basic section of each report: identity, vehicle facts, style, direction, title, level, recipients."""
    rows, _ = build_reports(spark, tables_dir, PRODUCTION, cfg)
    return rows.select(*BASIC_COLUMNS)


def _section(findings: DataFrame, columns: list[str], renamed: dict[str, str], extra: list) -> DataFrame:
    """Report columns of one section from the findings (``ts`` is the impact time)."""
    cols = [F.col(renamed.get(c, c)).alias(c) for c in columns if c != "reportid"]
    return findings.select(*cols, *extra)


ASSIST_RENAMES = {
    "prev_fcw_status": "fcw_status",
    "prev_aeb_status": "aeb_status",
    **{f"figure_{n}_{e}": f"{n}_{e}" for n in ("noa", "acc", "lcc", "aeb") for e in ("start", "end")},
}
WINDOW_RENAMES = {
    "post_win_open_perct_driver": "window_driver",
    "post_win_open_perct_pass": "window_passenger",
    "post_win_open_perct_rearleft": "window_rear_left",
    "post_win_open_perct_rearright": "window_rear_right",
}


def report_pre_crash(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pre-crash section: extremes, snapshot, tires, faults, systems, driver assist and the pre-crash summary."""
    findings, _ = _findings(spark, tables_dir, cfg)
    return _section(findings, PRE_CRASH_COLUMNS, {"ts": "t0", **ASSIST_RENAMES}, [F.col("pre_summary")])


def report_post_crash(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Post-crash section: windows, hazard lights, high voltage, insulation, motors, tires, faults and summary."""
    findings, _ = _findings(spark, tables_dir, cfg)
    return _section(
        findings, POST_CRASH_COLUMNS, {"ts": "t0", **WINDOW_RENAMES}, [F.col("post_summary_list").alias("post_fault_summary")]
    )


def report_environment(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Environment section: outside temperature on the impact frame; weather left empty without a source."""
    impact = episodes.merged_episodes(read_frames(spark, tables_dir), cfg, ranges=((0, 0),), text=False)
    none = F.lit(None).cast("string")
    return impact.select(*KEY, "t0", F.col("ambtraw").alias("env_ambrawt"), *[none.alias(c) for c in WEATHER_COLUMNS])


def report_narrative(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-paragraph narrative per crash."""
    findings, _ = _findings(spark, tables_dir, cfg)
    return findings.select(*KEY, "t0", narrative_column().alias("post_summary"))


def narrative_text(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each crash with its narrative alone."""
    return report_narrative(spark, tables_dir, cfg).select(*KEY, F.col("post_summary").alias("narrative"))


# ------------------------------------------------------- requests & outboxes

def report_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report id of each request from its warning id and environment."""
    return requests.request_report_ids(read_table(spark, tables_dir, "crash_requests"))


def card_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification card title of each request."""
    return requests.request_card_titles(read_table(spark, tables_dir, "crash_requests"))


def location_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of each distinct requested crash location."""
    return requests.request_cities(read_table(spark, tables_dir, "crash_requests"))


def missing_data_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for requested crashes without telemetry, written to the alert outbox."""
    alerts = requests.missing_data_alerts(read_table(spark, tables_dir, "crash_requests"), read_frames(spark, tables_dir))
    return publish.write_snapshot(alerts, "alert_outbox")


def unreported_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested crashes with telemetry but no stored report under their report id."""
    return requests.unreported_requests(
        read_table(spark, tables_dir, "crash_requests"), read_frames(spark, tables_dir), read_table(spark, tables_dir, "crash_reports")
    )


def report_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per stored report, written to the notification outbox."""
    messages = publish.notification_messages(read_table(spark, tables_dir, "crash_reports"))
    return publish.write_snapshot(messages, "notification_outbox")


def text_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored text list as one comma-joined string."""
    return _lists(spark, tables_dir)


# ---------------------------------------------------------------- storage

def category_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the crash and impact report types; write and return the category table."""
    table, _ = _register(spark, tables_dir, [CRASH_CATEGORY, IMPACT_CATEGORY])
    return publish.write_snapshot(table, "report_categories")


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored level returned to each registration call."""
    _, levels = _register(spark, tables_dir, [CRASH_CATEGORY, IMPACT_CATEGORY])
    return levels.drop("call_no")


def report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the identity and location carried by requests into the stored reports (one write)."""
    stored = read_table(spark, tables_dir, "crash_reports")
    updates = publish.request_updates(read_table(spark, tables_dir, "crash_requests"))
    table = publish.upsert_reports(stored, updates, ["vid", "warningid", "basic_crash_location"])
    table = publish.write_snapshot(table, "crash_reports", partition_by=["crash_date"])
    return table.select(*REPORT_KEY, "vid", "warningid", "basic_crash_location", "basic_driving_style", "prev_max_speed")


def report_publish_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store non-production reports also under the bare warning id, keeping that row's recipients."""
    table = publish.publish_copies(read_table(spark, tables_dir, "crash_reports"))
    table = publish.write_snapshot(table, "crash_reports", partition_by=["crash_date"])
    return table.select(*REPORT_KEY, "warningid", "user_list", "card_title", "basic_driving_style", "prev_max_speed")


def recipient_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set every stored report's recipients to the production list and rewrite the table."""
    table = publish.refresh_recipients(read_table(spark, tables_dir, "crash_reports"), _lists(spark, tables_dir))
    table = publish.write_snapshot(table, "crash_reports", partition_by=["crash_date"])
    return table.select("id", "vin", "crash_date", "reportid", "ts", "user_list")


def report_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite stored reports in the current 88-column layout."""
    table = publish.conform_reports(read_table(spark, tables_dir, "crash_reports"))
    table = publish.write_snapshot(table, "crash_reports", partition_by=["crash_date"])
    return table.select(
        "id", "vin", "reportid", "post_frntmotmodsts", "post_remotmodsts", "basic_swrt", "post_summary",
        "prev_brkpedlperct_crash", "post_hvbattinsulrn_ok", "figure_noa_start", "prev_max_speed",
    )


# ------------------------------------------------------------ enrichment

WEATHER_COLUMNS = ["env_weather", "env_wet", "env_wind_speed", "env_visibility"]
NO_VISIBILITY = "no data"


def weather_enrich_reports(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Add weather fields to reports by the place of their location.

    ``weather`` holds ``city`` (a city without leading hyphens, or a whole location
    that names none), ``weather``, ``humidity``, ``wind_speed`` and ``visibility``.
    A report whose place has no entry keeps the weather stored with it; without
    any visibility it gets the "no data" label.
    """
    place = lambda c: F.regexp_replace(c, r"^-+", "")
    fields = dict(zip(WEATHER_COLUMNS, ("weather", "humidity", "wind_speed", "visibility")))
    looked_up = weather.groupBy(place(F.col("city")).alias("_place")).agg(F.max(F.struct("city", *fields.values())).alias("_w"))
    joined = reports.withColumn("_place", place(city_of_location(F.col("basic_crash_location")))).join(looked_up, on="_place", how="left")
    cols = []
    for field in reports.schema.fields:
        c = F.col(field.name)
        if field.name in fields:
            c = F.coalesce(F.col(f"_w.{fields[field.name]}").cast(field.dataType), c)
        if field.name == "env_visibility":
            c = F.coalesce(c, F.lit(NO_VISIBILITY))
        cols.append(c.alias(field.name))
    return joined.select(*cols)


def weather_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add weather, humidity, wind and visibility by city to the stored reports, and store them again."""
    reports = publish.conform_reports(read_table(spark, tables_dir, "crash_reports"))
    out = weather_enrich_reports(reports, read_table(spark, tables_dir, "city_weather"))
    out = publish.write_snapshot(out, "crash_reports", ["crash_date"])
    return out.select("id", *REPORT_KEY, "basic_crash_location", *WEATHER_COLUMNS)


# ------------------------------------------------------------ prompts

PROMPT_EXAMPLE = (
    "Example facts: vehicle model K0; driving style fairly smooth; impact direction 0 degrees; "
    "speed before impact 52 km/h; failed checks before impact: no fault; after impact: hazard lights.\n"
    "Example summary: A fairly smooth drive ended in a frontal impact at about 52 km/h. "
    "No fault was present before the impact; afterwards the hazard lights did not come on.\n\n"
)
PROMPT_INSTRUCTIONS = (
    "\nWrite a short, factual summary of this crash for a safety analyst in at most five sentences. "
    "Use only the facts above, state missing facts as unknown, and do not speculate about causes."
)
PROMPT_FACTS = [
    ("Vehicle", "vin"), ("Date", "crash_date"), ("Vehicle model", "basic_vehicle_model"),
    ("Drive mode", "basic_drive_mode"), ("Driving style", "style"), ("Impact direction (degrees)", "post_impact_doa"),
    ("Motion before impact", "prev_vehicle_status"), ("Speed before impact (km/h)", "prev_vehspd"),
    ("Pedal use", "pedal_behaviour"), ("Seat belt worn", "belt_worn"), ("Failed checks before impact", "pre_summary"),
    ("Failed checks after impact", "post_summary_list"), ("Driver left the seat after (s)", "exit_s"),
]


def summary_prompts(spark: SparkSession, tables_dir: str, cfg: CrashConfig = DEFAULT_CONFIG) -> DataFrame:
    """One summarisation prompt per crash: a worked example, the labelled fact sheet, instructions."""
    findings, _ = _findings(spark, tables_dir, cfg)
    facts = F.concat_ws(
        "\n", *[F.concat(F.lit(f"{label}: "), F.coalesce(F.col(c).cast("string"), F.lit("unknown"))) for label, c in PROMPT_FACTS]
    )
    prompt = F.concat(F.lit(PROMPT_EXAMPLE), F.lit("Facts:\n"), facts, F.lit(PROMPT_INSTRUCTIONS))
    return findings.select(*KEY, "t0", prompt.alias("prompt"))
