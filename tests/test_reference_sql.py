"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from crashlens.operators import diagnostics_sql, dictionary_sql, episodes_sql, faults_sql, requests_sql, studies_sql
from crashlens.plans import crashes, dictionary, reports, studies
from tests.compare import assert_same

CASES = {
    "first_impact": (crashes.first_impact, episodes_sql.FIRST_IMPACT_SQL),
    "anchor_conflicts": (crashes.anchor_conflicts, episodes_sql.ANCHOR_CONFLICTS_SQL),
    "crash_episodes": (crashes.crash_episodes, episodes_sql.CRASH_EPISODES_SQL),
    "merge_frames": (crashes.merge_frames, episodes_sql.MERGE_FRAMES_SQL),
    "crash_time_iso": (crashes.crash_time_iso, requests_sql.CRASH_TIME_ISO_SQL),
    "vehicle_facts": (crashes.vehicle_facts, diagnostics_sql.VEHICLE_FACTS_SQL),
    "pre_crash_extremes": (crashes.pre_crash_extremes, diagnostics_sql.PRE_CRASH_EXTREMES_SQL),
    "pre_crash_snapshot": (crashes.pre_crash_snapshot, diagnostics_sql.PRE_CRASH_SNAPSHOT_SQL),
    "pedal_behaviour": (crashes.pedal_behaviour, diagnostics_sql.PEDAL_BEHAVIOUR_SQL),
    "motion_status": (crashes.motion_status, diagnostics_sql.MOTION_STATUS_SQL),
    "seat_belt_status": (crashes.seat_belt_status, diagnostics_sql.SEAT_BELT_STATUS_SQL),
    "driving_style": (crashes.driving_style, diagnostics_sql.DRIVING_STYLE_SQL),
    "peak_acceleration": (crashes.peak_acceleration, diagnostics_sql.PEAK_ACCELERATION_SQL),
    "impact_direction": (crashes.impact_direction, diagnostics_sql.IMPACT_DIRECTION_SQL),
    "driver_assist_activity": (crashes.driver_assist_activity, diagnostics_sql.DRIVER_ASSIST_ACTIVITY_SQL),
    "window_drop_check": (crashes.window_drop_check, diagnostics_sql.WINDOW_DROP_CHECK_SQL),
    "hazard_light_check": (crashes.hazard_light_check, diagnostics_sql.HAZARD_LIGHT_CHECK_SQL),
    "high_voltage_check": (crashes.high_voltage_check, diagnostics_sql.HIGH_VOLTAGE_CHECK_SQL),
    "insulation_check": (crashes.insulation_check, diagnostics_sql.INSULATION_CHECK_SQL),
    "values_around_impact": (crashes.values_around_impact, diagnostics_sql.VALUES_AROUND_IMPACT_SQL),
    "motor_discharge_check": (crashes.motor_discharge_check, diagnostics_sql.MOTOR_DISCHARGE_CHECK_SQL),
    "door_status": (crashes.door_status, diagnostics_sql.DOOR_STATUS_SQL),
    "driver_exit": (crashes.driver_exit, diagnostics_sql.DRIVER_EXIT_SQL),
    "tire_health": (crashes.tire_health, diagnostics_sql.TIRE_HEALTH_SQL),
    "dtc_union": (crashes.dtc_union, faults_sql.DTC_UNION_SQL),
    "dtc_enrich": (crashes.dtc_enrich, faults_sql.DTC_ENRICH_SQL),
    "dtc_classify": (crashes.dtc_classify, faults_sql.DTC_CLASSIFY_SQL),
    "dtc_unresolved": (crashes.dtc_unresolved, faults_sql.DTC_UNRESOLVED_SQL),
    "dtc_list_json": (crashes.dtc_list_json, faults_sql.DTC_LIST_JSON_SQL),
    "system_health": (crashes.system_health, faults_sql.SYSTEM_HEALTH_SQL),
    "fleet_fault_code_counts": (crashes.fleet_fault_code_counts, faults_sql.FLEET_FAULT_CODE_COUNTS_SQL),
    "fault_vehicle_reach": (crashes.fault_vehicle_reach, faults_sql.FAULT_VEHICLE_REACH_SQL),
    "report_id": (reports.report_id, requests_sql.REPORT_ID_SQL),
    "card_title": (reports.card_title, requests_sql.CARD_TITLE_SQL),
    "location_city": (reports.location_city, requests_sql.LOCATION_CITY_SQL),
    "text_list": (reports.text_list, requests_sql.TEXT_LIST_SQL),
    "missing_data_alerts": (reports.missing_data_alerts, requests_sql.MISSING_DATA_ALERTS_SQL),
    "unreported_requests": (reports.unreported_requests, requests_sql.UNREPORTED_REQUESTS_SQL),
    "order_amounts": (studies.order_amounts, studies_sql.ORDER_AMOUNTS_SQL),
    "order_calendar": (studies.order_calendar, studies_sql.ORDER_CALENDAR_SQL),
    "monthly_volume": (studies.monthly_volume, studies_sql.MONTHLY_VOLUME_SQL),
    "monthly_revenue": (studies.monthly_revenue, studies_sql.MONTHLY_REVENUE_SQL),
    "customer_rfm": (studies.customer_rfm, studies_sql.CUSTOMER_RFM_SQL),
    "repurchase_cycle": (studies.repurchase_cycle, studies_sql.REPURCHASE_CYCLE_SQL),
    "whiten_features": (studies.whiten_features, studies_sql.WHITEN_FEATURES_SQL),
    "cluster_assign": (studies.cluster_assign, studies_sql.CLUSTER_ASSIGN_SQL),
    "door_status_groups": (crashes.door_status_groups, diagnostics_sql.DOOR_STATUS_GROUPS_SQL),
    "report_environment": (reports.report_environment, diagnostics_sql.REPORT_ENVIRONMENT_SQL),
    "impact_direction_distribution": (crashes.impact_direction_distribution, diagnostics_sql.IMPACT_DIRECTION_DISTRIBUTION_SQL),
    "safety_check_failure_rates": (crashes.safety_check_failure_rates, diagnostics_sql.SAFETY_CHECK_FAILURE_RATES_SQL),
    "fault_summaries": (crashes.fault_summaries, faults_sql.FAULT_SUMMARIES_SQL),
    "recipient_refresh": (reports.recipient_refresh, requests_sql.RECIPIENT_REFRESH_SQL),
    "report_schema_evolution": (reports.report_schema_evolution, requests_sql.REPORT_SCHEMA_EVOLUTION_SQL),
    "report_notifications": (reports.report_notifications, requests_sql.REPORT_NOTIFICATIONS_SQL),
    "report_upsert": (reports.report_upsert, requests_sql.REPORT_UPSERT_SQL),
    "report_publish_copies": (reports.report_publish_copies, requests_sql.REPORT_PUBLISH_COPIES_SQL),
    "dictionary_csv_load": (dictionary.dictionary_csv_load, dictionary_sql.DICTIONARY_CSV_LOAD_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, table_set):
    from tests.conftest import data_root

    tables = os.path.join(data_root(), table_set)
    job, sql = CASES[name]
    assert_same(job(spark, tables), tables, sql, json_cols=("dtc_list", "message"))
