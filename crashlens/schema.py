"""Declared schemas of the telemetry, report and dictionary tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["vin", "crash_date"]

# Identity columns of a telemetry frame.
FRAME_ID_TYPES = {
    "seq": T.LongType(),
    "vin": T.StringType(),
    "vid": T.StringType(),
    "warning_id": T.StringType(),
    "crash_date": T.IntegerType(),
    "ts": T.LongType(),
}

# Every signal column of a telemetry frame, with its type.  Merging, validity
# rules and the report all iterate over this mapping.
SIGNAL_TYPES = {
    "impctevntsts": T.IntegerType(),
    "impctevntsts_ts": T.LongType(),
    "soft_version": T.StringType(),
    "vehicle_model": T.StringType(),
    "driving_mode": T.StringType(),
    "position": T.StringType(),
    "totodoacrt": T.DoubleType(),
    "driving_duration": T.DoubleType(),
    "ambtraw": T.DoubleType(),
    "expipvswitch": T.IntegerType(),
    "appauthstatus": T.IntegerType(),
    "vehspd": T.DoubleType(),
    "lonaccr": T.DoubleType(),
    "lataccr": T.DoubleType(),
    "accrsnsrazre": T.DoubleType(),
    "accrsnsrazfrntle": T.DoubleType(),
    "accrsnsrazfrntri": T.DoubleType(),
    "brkpedlperct": T.DoubleType(),
    "vcuaccrpedlrat": T.DoubleType(),
    "pinionsteeragl": T.DoubleType(),
    "pinionsteeraglspd": T.DoubleType(),
    "vcuactgearlvr": T.IntegerType(),
    "frntletyrepval": T.DoubleType(),
    "frntrityrepval": T.DoubleType(),
    "reletyrepval": T.DoubleType(),
    "rerityrepval": T.DoubleType(),
    "drvrbucsts": T.IntegerType(),
    "drvrocupcysts": T.IntegerType(),
    "doordrvrsts": T.IntegerType(),
    "doorpasssts": T.IntegerType(),
    "doorlerests": T.IntegerType(),
    "doorrirests": T.IntegerType(),
    "drvrwinperctposn": T.DoubleType(),
    "passwinperctposn": T.DoubleType(),
    "relewinperctposn": T.DoubleType(),
    "reriwinperctposn": T.DoubleType(),
    "stsofindcr": T.IntegerType(),
    "vcuhvst": T.IntegerType(),
    "hvbattinsulrn": T.DoubleType(),
    "frntmotmodsts": T.IntegerType(),
    "remotmodsts": T.IntegerType(),
    "noasysstsfrmadd": T.IntegerType(),
    "adsaccstsfrmadd": T.IntegerType(),
    "drvpltsysstsfrmadd": T.IntegerType(),
    "adsaebstsfrmadd": T.IntegerType(),
    "adsfcwstsfrmadd": T.IntegerType(),
}

FRAME_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in FRAME_ID_TYPES.items()]
    + [T.StructField(n, t) for n, t in SIGNAL_TYPES.items()]
    + [T.StructField("dtc_code", T.StringType())]
)

# Current stored crash-report layout (88 columns, surrogate id included).
DEC = T.DecimalType(18, 4)
REPORT_TYPES = {
    "id": T.LongType(),
    "ts": T.LongType(),
    "crash_date": T.IntegerType(),
    "impctevntsts": T.IntegerType(),
    "vin": T.StringType(),
    "vid": T.StringType(),
    "warningid": T.StringType(),
    "reportid": T.StringType(),
    "basic_totodoacrt": DEC,
    "basic_vehicle_model": T.StringType(),
    "basic_drive_mode": T.StringType(),
    "basic_driving_duration": DEC,
    "basic_driving_style": T.StringType(),
    "basic_crash_time": T.StringType(),
    "basic_crash_location": T.StringType(),
    "basic_crash_lonaccr": DEC,
    "basic_crash_lataccr": DEC,
    "basic_crash_accrsnsrazre": DEC,
    "basic_crash_accrsnsrazfrntle": DEC,
    "basic_crash_accrsnsrazfrntri": DEC,
    "env_weather": T.StringType(),
    "env_ambrawt": T.StringType(),
    "env_wet": T.StringType(),
    "env_wind_speed": T.StringType(),
    "env_visibility": T.StringType(),
    "prev_max_speed": DEC,
    "prev_max_lonaccr": DEC,
    "prev_min_lonaccr": DEC,
    "prev_max_lataccr": DEC,
    "prev_min_lataccr": DEC,
    "prev_vehspd": DEC,
    "prev_brkpedlperct": DEC,
    "prev_vcuaccrpedlrat": DEC,
    "prev_pinionsteeragl": DEC,
    "prev_pinionsteeraglspd": DEC,
    "prev_lonaccr": DEC,
    "prev_lataccr": DEC,
    "prev_dtc_list": T.StringType(),
    "prev_system_ok_brake": T.IntegerType(),
    "prev_system_ok_steer": T.IntegerType(),
    "prev_system_ok_power": T.IntegerType(),
    "prev_system_ok_tire": T.IntegerType(),
    "prev_failure_tire_list": T.StringType(),
    "post_win_open_perct_driver": DEC,
    "post_win_open_perct_pass": DEC,
    "post_win_open_perct_rearleft": DEC,
    "post_win_open_perct_rearright": DEC,
    "post_on_stsofindcr": T.IntegerType(),
    "post_frntmotmodsts": T.IntegerType(),
    "post_remotmodsts": T.IntegerType(),
    "post_vcuhvst": T.IntegerType(),
    "post_hvbattinsulrn": DEC,
    "post_dtc_list": T.StringType(),
    "post_system_ok_tire": T.IntegerType(),
    "post_failure_tire_list": T.StringType(),
    "post_impact_doa": T.IntegerType(),
    "user_list": T.StringType(),
    "card_title": T.StringType(),
    "business_type": T.IntegerType(),
    "level": T.StringType(),
    "create_time": T.TimestampType(),
    "update_time": T.TimestampType(),
    # Columns added by later layout versions.
    "basic_swrt": T.StringType(),
    "prev_vehicle_status": T.StringType(),
    "prev_brkpedlperct_crash": DEC,
    "prev_vcuaccrpedlrat_crash": DEC,
    "post_summary": T.StringType(),
    "post_win_open_perct_driver_ok": T.IntegerType(),
    "post_win_open_perct_pass_ok": T.IntegerType(),
    "post_win_open_perct_rearleft_ok": T.IntegerType(),
    "post_win_open_perct_rearright_ok": T.IntegerType(),
    "prev_dtc_discription_brake": T.StringType(),
    "prev_dtc_discription_steer": T.StringType(),
    "prev_dtc_discription_power": T.StringType(),
    "post_hvbattinsulrn_ok": T.IntegerType(),
    "basic_expipv_switch_status": T.IntegerType(),
    "basic_appauth_status": T.IntegerType(),
    "basic_ecall_status": T.IntegerType(),
    "prev_fcw_status": T.IntegerType(),
    "prev_aeb_status": T.IntegerType(),
    "figure_noa_start": T.LongType(),
    "figure_noa_end": T.LongType(),
    "figure_acc_start": T.LongType(),
    "figure_acc_end": T.LongType(),
    "figure_lcc_start": T.LongType(),
    "figure_lcc_end": T.LongType(),
    "figure_aeb_start": T.LongType(),
    "figure_aeb_end": T.LongType(),
}

REPORT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in REPORT_TYPES.items()])
REPORT_KEY = ["vin", "crash_date", "reportid", "ts"]

# Columns of the fault mapping (one row per vehicle model, code and level).
MAPPING_COLUMNS = [
    "id", "configuration_level", "ecu", "address", "dtc_number", "code_categories",
    "dtc_description", "dtc_description_ch", "dtc_detail_description_ch",
    "dtc_detail_description", "dtc_root_cause", "dtc_level", "light_name",
    "light_signal_name", "light_signal_value", "classical_signal_name",
    "classical_signal_value", "classical_content", "national_level", "enterprise_level",
]

# Columns of the stored fault dictionary and of an uploaded dictionary file.
DICTIONARY_COLUMNS = [
    "id", "configuration_level", "ecu", "address", "dtc_number", "event_code",
    "code_categories", "dtc_description", "dtc_description_ch",
    "dtc_detail_description_ch", "dtc_detail_description", "dtc_root_cause",
    "dtc_level", "failure_scenario", "signal", "intelligent_analysis",
    "battery_model", "vehicle_mode", "light_name", "light_signal_name",
    "light_signal_value", "img_url", "light_id", "img_name",
    "classical_signal_name", "classical_signal_value", "classical_content",
    "national_level", "enterprise_level", "create_by", "update_by",
    "create_time", "update_time", "del_flag",
]
UPLOAD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DICTIONARY_COLUMNS])
