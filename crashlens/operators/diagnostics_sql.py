"""Reference SQL (DuckDB dialect) for the per-crash diagnostics.

Each constant states, independently of the DataFrame code, what one
diagnostic returns over the stored tables (registered as views under their
table names).  The tests run both and compare the rows.
"""

from __future__ import annotations

from crashlens.schema import SIGNAL_TYPES
from pyspark.sql import types as T


def _merge_expr(name: str, typ) -> str:
    cond = f"{name} IS NOT NULL"
    if isinstance(typ, (T.DoubleType, T.FloatType)):
        cond += f" AND NOT isnan({name})"
    return f"arg_max({name}, seq) FILTER (WHERE {cond}) AS {name}"


# Merged episode frames: one row per vehicle-day and timestamp inside the
# 600 s before / 60 s after window of the first impact.
MERGED_FRAMES_CTE = (
    "WITH anchors AS (SELECT vin, crash_date, min(ts) AS t0 FROM signal_frames "
    "WHERE impctevntsts = 1 GROUP BY vin, crash_date), "
    "episode AS (SELECT s.*, a.t0 FROM signal_frames s JOIN anchors a "
    "ON s.vin = a.vin AND s.crash_date = a.crash_date "
    "WHERE s.ts BETWEEN a.t0 - 600000 AND a.t0 + 60000), "
    "merged AS (SELECT vin, crash_date, ts, t0, ts - t0 AS dt, count(*) AS n_rows, "
    + ", ".join(_merge_expr(n, t) for n, t in SIGNAL_TYPES.items())
    + ", coalesce(list_sort(list_filter(list_distinct(flatten(list(string_split(dtc_code, '/')) "
    "FILTER (WHERE dtc_code IS NOT NULL))), lambda x: x <> '')), []) AS dtc_parts "
    "FROM episode GROUP BY vin, crash_date, ts, t0)"
)


def _valid(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND {x} <> -10000)"


def _ivalid(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> -10000)"


VEHICLE_FACTS_SQL = MERGED_FRAMES_CTE + """,
w AS (SELECT * FROM merged WHERE dt BETWEEN -10000 AND 0),
last AS (SELECT vin, crash_date,
  arg_max(totodoacrt, ts) FILTER (WHERE """ + _valid("totodoacrt") + """) AS basic_totodoacrt,
  arg_max(vehicle_model, ts) FILTER (WHERE vehicle_model IS NOT NULL) AS basic_vehicle_model,
  arg_max(driving_mode, ts) FILTER (WHERE driving_mode IS NOT NULL) AS basic_drive_mode,
  arg_max(driving_duration, ts) FILTER (WHERE """ + _valid("driving_duration") + """) AS basic_driving_duration,
  arg_max(position, ts) FILTER (WHERE position IS NOT NULL) AS basic_crash_location,
  arg_max(lonaccr, ts) FILTER (WHERE """ + _valid("lonaccr") + """) AS basic_crash_lonaccr,
  arg_max(lataccr, ts) FILTER (WHERE """ + _valid("lataccr") + """) AS basic_crash_lataccr
  FROM merged GROUP BY vin, crash_date),
ex AS (SELECT vin, crash_date, expipvswitch AS v, count(*) AS n FROM w WHERE expipvswitch IS NOT NULL GROUP BY ALL),
exm AS (SELECT vin, crash_date, v FROM (SELECT *, row_number() OVER (PARTITION BY vin, crash_date ORDER BY n DESC, v ASC) AS rn FROM ex) WHERE rn = 1),
ap AS (SELECT vin, crash_date, appauthstatus AS v, count(*) AS n FROM w WHERE appauthstatus IS NOT NULL GROUP BY ALL),
apm AS (SELECT vin, crash_date, v FROM (SELECT *, row_number() OVER (PARTITION BY vin, crash_date ORDER BY n DESC, v ASC) AS rn FROM ap) WHERE rn = 1)
SELECT l.vin, l.crash_date, l.basic_totodoacrt, l.basic_vehicle_model, l.basic_drive_mode, l.basic_driving_duration,
  l.basic_crash_location, l.basic_crash_lonaccr, l.basic_crash_lataccr,
  coalesce(exm.v, -1) AS basic_expipv_switch_status, coalesce(apm.v, -1) AS basic_appauth_status
FROM last l LEFT JOIN exm USING (vin, crash_date) LEFT JOIN apm USING (vin, crash_date)
"""

# The last-valid facts use the 10 s range too.
VEHICLE_FACTS_SQL = VEHICLE_FACTS_SQL.replace(
    "FROM merged GROUP BY vin, crash_date),\nex AS", "FROM w GROUP BY vin, crash_date),\nex AS"
)

PRE_CRASH_EXTREMES_SQL = MERGED_FRAMES_CTE + """
SELECT vin, crash_date,
  max(abs(vehspd)) FILTER (WHERE dt BETWEEN -10000 AND -900 AND """ + _valid("vehspd") + """) AS prev_max_speed,
  max(lonaccr) FILTER (WHERE dt BETWEEN -10000 AND -900 AND """ + _valid("lonaccr") + """) AS prev_max_lonaccr,
  min(lonaccr) FILTER (WHERE dt BETWEEN -10000 AND -900 AND """ + _valid("lonaccr") + """) AS prev_min_lonaccr,
  max(lataccr) FILTER (WHERE dt BETWEEN -10000 AND -900 AND """ + _valid("lataccr") + """) AS prev_max_lataccr,
  min(lataccr) FILTER (WHERE dt BETWEEN -10000 AND -900 AND """ + _valid("lataccr") + """) AS prev_min_lataccr
FROM merged GROUP BY vin, crash_date
"""


def _latest(x: str, valid: str) -> str:
    return f"list({x} ORDER BY ts DESC) FILTER (WHERE dt BETWEEN -10000 AND 0 AND {valid})"


def _peak(lst: str, n: int) -> str:
    hi = f"list_max(list_slice({lst}, 1, {n}))"
    lo = f"list_min(list_slice({lst}, 1, {n}))"
    return f"CASE WHEN abs({hi}) >= abs({lo}) THEN {hi} ELSE {lo} END"


PRE_CRASH_SNAPSHOT_SQL = MERGED_FRAMES_CTE + """,
l AS (SELECT vin, crash_date,
  """ + _latest("vehspd", _valid("vehspd")) + """ AS spd,
  """ + _latest("pinionsteeragl", _valid("pinionsteeragl")) + """ AS agl,
  """ + _latest("pinionsteeraglspd", _valid("pinionsteeraglspd")) + """ AS aglspd,
  """ + _latest("vcuactgearlvr", _ivalid("vcuactgearlvr")) + """ AS gear,
  """ + _latest("brkpedlperct", _valid("brkpedlperct")) + """ AS brk,
  """ + _latest("vcuaccrpedlrat", _valid("vcuaccrpedlrat")) + """ AS acc,
  """ + _latest("lonaccr", _valid("lonaccr")) + """ AS lon,
  """ + _latest("lataccr", _valid("lataccr")) + """ AS lat,
  """ + _latest("drvrbucsts", _ivalid("drvrbucsts")) + """ AS belt
  FROM merged GROUP BY vin, crash_date)
SELECT vin, crash_date,
  """ + _peak("spd", 3) + """ AS prev_vehspd,
  """ + _peak("agl", 3) + """ AS prev_pinionsteeragl,
  """ + _peak("aglspd", 3) + """ AS prev_pinionsteeraglspd,
  """ + _peak("gear", 3) + """ AS prev_gear,
  """ + _peak("brk", 10) + """ AS prev_brkpedlperct,
  """ + _peak("acc", 10) + """ AS prev_vcuaccrpedlrat,
  coalesce(lon[2], lon[1]) AS prev_lonaccr,
  coalesce(lat[2], lat[1]) AS prev_lataccr,
  coalesce(brk[2], brk[1]) AS prev_brkpedlperct_crash,
  coalesce(acc[2], acc[1]) AS prev_vcuaccrpedlrat_crash,
  coalesce(belt[2], belt[1]) AS prev_belt
FROM l
"""

PEDAL_BEHAVIOUR_SQL = "WITH snap AS (" + PRE_CRASH_SNAPSHOT_SQL + """)
SELECT vin, crash_date, CASE
  WHEN prev_brkpedlperct_crash IS NULL OR prev_vcuaccrpedlrat_crash IS NULL THEN NULL
  WHEN prev_brkpedlperct_crash > 0.01 AND prev_vcuaccrpedlrat_crash > 0.01 THEN 'both'
  WHEN prev_brkpedlperct_crash > 0.01 AND prev_vcuaccrpedlrat_crash < 0.01 THEN 'brake_only'
  WHEN prev_brkpedlperct_crash < 0.01 AND prev_vcuaccrpedlrat_crash > 0.01 THEN 'accelerator_only'
  WHEN prev_brkpedlperct_crash < 0.01 AND prev_vcuaccrpedlrat_crash < 0.01 THEN 'neither'
  ELSE 'normal_braking' END AS behaviour
FROM snap
"""

MOTION_STATUS_SQL = "WITH snap AS (" + PRE_CRASH_SNAPSHOT_SQL + """)
SELECT vin, crash_date, CASE
  WHEN prev_vehspd IS NULL THEN NULL
  WHEN prev_vehspd < 1 THEN 'stationary'
  WHEN prev_gear = 3 THEN 'forward'
  WHEN prev_gear = 2 THEN 'coasting'
  WHEN prev_gear = 1 THEN 'reversing' END AS status
FROM snap
"""

SEAT_BELT_STATUS_SQL = "WITH snap AS (" + PRE_CRASH_SNAPSHOT_SQL + """)
SELECT vin, crash_date, coalesce(prev_belt = 0, false) AS belt_worn FROM snap
"""

DRIVING_STYLE_SQL = MERGED_FRAMES_CTE + """,
f AS (SELECT *, abs(vehspd - lag(vehspd) OVER (PARTITION BY vin, crash_date ORDER BY ts)) AS jump
      FROM merged WHERE dt BETWEEN -600000 AND 0 AND vehspd IS NOT NULL),
c AS (SELECT vin, crash_date,
  (count(*) FILTER (WHERE jump > 20) >= 2)::INT
  + (count(*) FILTER (WHERE vehspd > 175) > 0)::INT
  + (count(*) FILTER (WHERE brkpedlperct > 80) > 0)::INT
  + (count(*) FILTER (WHERE vcuaccrpedlrat > 80) > 0)::INT
  + (count(*) FILTER (WHERE lataccr > 0.4) > 0)::INT
  + (count(*) FILTER (WHERE lonaccr > 0.8) > 0)::INT AS n
  FROM f GROUP BY vin, crash_date),
k AS (SELECT DISTINCT vin, crash_date FROM merged)
SELECT k.vin, k.crash_date, CAST(coalesce(c.n, 0) AS INTEGER) AS n_conditions,
  CASE WHEN coalesce(c.n, 0) >= 3 THEN 'aggressive' WHEN coalesce(c.n, 0) = 0 THEN 'very_smooth' ELSE 'fairly_smooth' END AS style
FROM k LEFT JOIN c USING (vin, crash_date)
"""

PEAK_ACCELERATION_SQL = MERGED_FRAMES_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts DESC) AS rn FROM merged WHERE dt < 0),
nb AS (SELECT vin, crash_date, count(*) AS n_before FROM merged WHERE dt < 0 GROUP BY vin, crash_date),
cand AS (SELECT vin, crash_date, ts, lonaccr, lataccr FROM merged WHERE dt = 0
         UNION ALL SELECT vin, crash_date, ts, lonaccr, lataccr FROM r WHERE rn <= 5 AND dt >= -10000),
g AS (SELECT vin, crash_date, bool_or(lonaccr IS NULL OR lataccr IS NULL) AS has_null,
      arg_max(ts, (sqrt(lonaccr * lonaccr + lataccr * lataccr), -ts)) AS pts
      FROM cand GROUP BY vin, crash_date),
k AS (SELECT DISTINCT vin, crash_date FROM merged)
SELECT k.vin, k.crash_date,
  CASE WHEN ok THEN c.ts END AS peak_ts, CASE WHEN ok THEN c.lonaccr END AS peak_lon,
  CASE WHEN ok THEN c.lataccr END AS peak_lat,
  CASE WHEN ok THEN sqrt(c.lonaccr * c.lonaccr + c.lataccr * c.lataccr) END AS magnitude
FROM k LEFT JOIN (SELECT g.*, coalesce(nb.n_before, 0) >= 5 AND NOT g.has_null AS ok FROM g LEFT JOIN nb USING (vin, crash_date)) g
  USING (vin, crash_date)
LEFT JOIN cand c ON c.vin = k.vin AND c.crash_date = k.crash_date AND c.ts = g.pts
"""

IMPACT_DIRECTION_SQL = "WITH p AS (" + PEAK_ACCELERATION_SQL + """)
SELECT vin, crash_date, CAST(CASE WHEN magnitude IS NULL OR magnitude < 0.1 THEN 360
  ELSE 45 * (((ceil((degrees(atan2(peak_lat, peak_lon)) + 180 - 22.5) / 45))::BIGINT % 8 + 8) % 8) END AS INTEGER) AS doa
FROM p
"""

HAZARD_LIGHT_CHECK_SQL = MERGED_FRAMES_CTE + """
SELECT vin, crash_date, max(stsofindcr) FILTER (WHERE dt BETWEEN -3000 AND 3000) AS max_state,
  CASE WHEN max(stsofindcr) FILTER (WHERE dt BETWEEN -3000 AND 3000) = 3 THEN 1 ELSE 0 END AS ok
FROM merged GROUP BY vin, crash_date
"""

HIGH_VOLTAGE_CHECK_SQL = MERGED_FRAMES_CTE + """,
s AS (SELECT vin, crash_date, arg_max(vcuhvst, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000 AND """ + _ivalid("vcuhvst") + """) AS state
      FROM merged GROUP BY vin, crash_date)
SELECT vin, crash_date, state, CASE WHEN state IN (0, 3) THEN 1 ELSE 0 END AS ok FROM s
"""

INSULATION_CHECK_SQL = MERGED_FRAMES_CTE + """,
s AS (SELECT vin, crash_date, min(hvbattinsulrn) FILTER (WHERE dt BETWEEN -3000 AND 3000 AND hvbattinsulrn IS NOT NULL AND NOT isnan(hvbattinsulrn)) AS m
      FROM merged GROUP BY vin, crash_date)
SELECT vin, crash_date, m AS min_resistance, CASE WHEN m < 450 THEN 0 ELSE 1 END AS ok FROM s
"""

WINDOW_DROP_CHECK_SQL = MERGED_FRAMES_CTE + """,
s AS (SELECT vin, crash_date,
  arg_max(drvrwinperctposn, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000 AND """ + _valid("drvrwinperctposn") + """) AS driver,
  arg_max(passwinperctposn, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000 AND """ + _valid("passwinperctposn") + """) AS passenger,
  arg_max(relewinperctposn, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000 AND """ + _valid("relewinperctposn") + """) AS rear_left,
  arg_max(reriwinperctposn, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000 AND """ + _valid("reriwinperctposn") + """) AS rear_right
  FROM merged GROUP BY vin, crash_date),
u AS (UNPIVOT s ON driver, passenger, rear_left, rear_right INTO NAME "window" VALUE opening),
k AS (SELECT vin, crash_date, w AS "window" FROM (SELECT DISTINCT vin, crash_date FROM merged),
      (VALUES ('driver'), ('passenger'), ('rear_left'), ('rear_right')) t(w))
SELECT k.vin, k.crash_date, k."window", u.opening,
  CASE WHEN u.opening IS NULL THEN NULL WHEN u.opening >= 20 THEN 1 ELSE 0 END AS ok
FROM k LEFT JOIN u USING (vin, crash_date, "window")
"""

VALUES_AROUND_IMPACT_SQL = MERGED_FRAMES_CTE + """,
s AS (SELECT vin, crash_date,
  coalesce(string_agg(CAST(frntmotmodsts AS VARCHAR), ', ' ORDER BY ts) FILTER (WHERE dt BETWEEN -3000 AND 3000 AND """ + _ivalid("frntmotmodsts") + """), '') AS front,
  coalesce(string_agg(CAST(remotmodsts AS VARCHAR), ', ' ORDER BY ts) FILTER (WHERE dt BETWEEN -3000 AND 3000 AND """ + _ivalid("remotmodsts") + """), '') AS rear
  FROM merged GROUP BY vin, crash_date)
SELECT vin, crash_date, motor, "values" FROM (UNPIVOT s ON front, rear INTO NAME motor VALUE "values")
"""

MOTOR_DISCHARGE_CHECK_SQL = "WITH v AS (" + VALUES_AROUND_IMPACT_SQL + """)
SELECT vin, crash_date, motor, CASE WHEN "values" = '' THEN NULL WHEN contains("values", '9') THEN 1 ELSE 0 END AS discharged FROM v
"""

DOOR_STATUS_SQL = MERGED_FRAMES_CTE + """,
kept AS (SELECT * FROM merged WHERE dt BETWEEN 0 AND 60000 AND doordrvrsts IS NOT NULL AND doorpasssts IS NOT NULL
         AND doorlerests IS NOT NULL AND doorrirests IS NOT NULL AND drvrocupcysts IS NOT NULL),
d AS (SELECT vin, crash_date, t0, 'driver' AS door, doordrvrsts AS v, ts FROM kept
      UNION ALL SELECT vin, crash_date, t0, 'passenger', doorpasssts, ts FROM kept
      UNION ALL SELECT vin, crash_date, t0, 'rear_left', doorlerests, ts FROM kept
      UNION ALL SELECT vin, crash_date, t0, 'rear_right', doorrirests, ts FROM kept),
g AS (SELECT vin, crash_date, door, count(*) FILTER (WHERE v <> 2) AS nc, count(*) FILTER (WHERE v = 0) AS nz,
      min(ts) FILTER (WHERE v = 1) - min(t0) AS first_open FROM d GROUP BY ALL),
k AS (SELECT vin, crash_date, door FROM (SELECT DISTINCT vin, crash_date FROM merged),
      (VALUES ('driver'), ('passenger'), ('rear_left'), ('rear_right')) t(door))
SELECT k.vin, k.crash_date, k.door,
  CASE WHEN coalesce(g.nc, 0) = 0 THEN 'closed' WHEN g.nz > 0 THEN 'possibly_damaged' ELSE 'opened' END AS status,
  CASE WHEN coalesce(g.nc, 0) > 0 AND g.nz = 0 THEN g.first_open / 1000.0 END::DOUBLE AS open_s
FROM k LEFT JOIN g USING (vin, crash_date, door)
"""

DRIVER_EXIT_SQL = MERGED_FRAMES_CTE + """
SELECT vin, crash_date,
  ((min(ts) FILTER (WHERE dt BETWEEN 0 AND 60000 AND doordrvrsts IS NOT NULL AND doorpasssts IS NOT NULL
    AND doorlerests IS NOT NULL AND doorrirests IS NOT NULL AND drvrocupcysts = 0)) - min(t0)) / 1000.0 AS exit_s
FROM merged GROUP BY vin, crash_date
"""


def _tire_sql() -> str:
    parts = []
    for phase, lo, hi in (("pre", -10000, -900), ("post", -3500, 10000)):
        for tire, col in (("front_left", "frntletyrepval"), ("front_right", "frntrityrepval"),
                          ("rear_left", "reletyrepval"), ("rear_right", "rerityrepval")):
            parts.append(
                f"SELECT vin, crash_date, '{phase}' AS phase, '{tire}' AS tire, {col} AS v, ts, rn FROM "
                f"(SELECT *, row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts DESC) AS rn "
                f"FROM merged WHERE dt BETWEEN {lo} AND {hi})"
            )
    keys = ("SELECT vin, crash_date, phase, tire FROM (SELECT DISTINCT vin, crash_date FROM merged), "
            "(VALUES ('pre'), ('post')) p(phase), "
            "(VALUES ('front_left'), ('front_right'), ('rear_left'), ('rear_right')) t(tire)")
    return (
        MERGED_FRAMES_CTE
        + ", r AS (" + " UNION ALL ".join(parts) + "), "
        "kept AS (SELECT * FROM r WHERE rn > 3 AND v IS NOT NULL AND NOT isnan(v)), "
        "g AS (SELECT vin, crash_date, phase, tire, bool_or(v BETWEEN 228 AND 440) AS band, "
        "min(v) FILTER (WHERE v < 228) AS lo, max(v) FILTER (WHERE v > 440) AS hi FROM kept GROUP BY ALL), "
        "k AS (" + keys + ") "
        "SELECT k.vin, k.crash_date, k.phase, k.tire, CASE WHEN NOT coalesce(g.band, false) THEN 'signal_lost' "
        "WHEN g.lo IS NOT NULL AND g.hi IS NOT NULL THEN 'low_high' WHEN g.lo IS NOT NULL THEN 'low' "
        "WHEN g.hi IS NOT NULL THEN 'high' ELSE 'ok' END AS status, "
        "CASE WHEN g.band THEN g.lo END AS low_min, CASE WHEN g.band THEN g.hi END AS high_max "
        "FROM k LEFT JOIN g USING (vin, crash_date, phase, tire)"
    )


TIRE_HEALTH_SQL = _tire_sql()


def _run_sql(col: str, lo: int, hi: int, name: str) -> str:
    return f"""
{name}_f AS (SELECT vin, crash_date, ts, coalesce({col} BETWEEN {lo} AND {hi}, false) AS act,
   row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts) AS i FROM merged WHERE dt BETWEEN -10000 AND 0),
{name}_s AS (SELECT vin, crash_date, min(i) FILTER (WHERE act) AS si FROM {name}_f GROUP BY ALL),
{name}_e AS (SELECT f.vin, f.crash_date, min(f.i) FILTER (WHERE NOT f.act AND f.i > s.si) AS ei, max(f.i) AS n
   FROM {name}_f f JOIN {name}_s s USING (vin, crash_date) GROUP BY ALL),
{name} AS (SELECT s.vin, s.crash_date, fs.ts AS {name}_start, CASE WHEN s.si IS NOT NULL THEN fe.ts END AS {name}_end FROM {name}_s s JOIN {name}_e e USING (vin, crash_date)
   LEFT JOIN {name}_f fs ON fs.vin = s.vin AND fs.crash_date = s.crash_date AND fs.i = s.si
   LEFT JOIN {name}_f fe ON fe.vin = s.vin AND fe.crash_date = s.crash_date AND fe.i = coalesce(e.ei - 1, e.n))"""


DRIVER_ASSIST_ACTIVITY_SQL = (
    MERGED_FRAMES_CTE + ","
    + ",".join([
        _run_sql("noasysstsfrmadd", 3, 9, "noa"),
        _run_sql("adsaccstsfrmadd", 2, 6, "acc"),
        _run_sql("drvpltsysstsfrmadd", 3, 11, "lcc"),
        _run_sql("adsaebstsfrmadd", 2, 2, "aeb"),
    ])
    + """,
fl AS (SELECT vin, crash_date,
  CASE WHEN count(*) FILTER (WHERE dt BETWEEN -20000 AND 0 AND adsfcwstsfrmadd = 2) > 0 THEN 1 ELSE 0 END AS fcw_status,
  CASE WHEN count(*) FILTER (WHERE dt BETWEEN -20000 AND 0 AND adsaebstsfrmadd = 2) > 0 THEN 1 ELSE 0 END AS aeb_status
  FROM merged GROUP BY vin, crash_date)
SELECT fl.vin, fl.crash_date, noa_start, noa_end, acc_start, acc_end, lcc_start, lcc_end, aeb_start, aeb_end, fcw_status, aeb_status
FROM fl LEFT JOIN noa USING (vin, crash_date) LEFT JOIN acc USING (vin, crash_date)
LEFT JOIN lcc USING (vin, crash_date) LEFT JOIN aeb USING (vin, crash_date)
"""
)

DOOR_STATUS_GROUPS_SQL = "WITH ds AS (" + DOOR_STATUS_SQL + """),
d AS (SELECT *, CASE door WHEN 'driver' THEN 1 WHEN 'passenger' THEN 2 WHEN 'rear_left' THEN 3 ELSE 4 END AS idx FROM ds),
g AS (SELECT vin, crash_date, status, open_s, min(idx) AS first_idx, list(door ORDER BY idx) AS doors
      FROM d GROUP BY vin, crash_date, status, open_s)
SELECT vin, crash_date, CAST(row_number() OVER (PARTITION BY vin, crash_date ORDER BY first_idx) AS INTEGER) AS group_no,
  doors, status, open_s FROM g
"""

REPORT_ENVIRONMENT_SQL = MERGED_FRAMES_CTE + """
SELECT vin, crash_date, min(t0) AS t0, max(ambtraw) FILTER (WHERE dt = 0) AS env_ambrawt,
  CAST(NULL AS VARCHAR) AS env_weather, CAST(NULL AS VARCHAR) AS env_wet, CAST(NULL AS VARCHAR) AS env_wind_speed,
  CAST(NULL AS VARCHAR) AS env_visibility
FROM merged GROUP BY vin, crash_date
"""

IMPACT_DIRECTION_DISTRIBUTION_SQL = "WITH doa AS (" + IMPACT_DIRECTION_SQL + "), model AS (" + MERGED_FRAMES_CTE + """
SELECT vin, crash_date, max(vehicle_model) FILTER (WHERE dt = 0) AS vehicle_model FROM merged GROUP BY vin, crash_date),
c AS (SELECT m.vehicle_model, d.doa, count(*) AS n_episodes FROM doa d JOIN model m USING (vin, crash_date) GROUP BY ALL)
SELECT vehicle_model, doa, n_episodes, n_episodes / sum(n_episodes) OVER (PARTITION BY vehicle_model) AS share FROM c
"""

SAFETY_CHECK_FAILURE_RATES_SQL = (
    "WITH w AS (" + WINDOW_DROP_CHECK_SQL + "), h AS (" + HAZARD_LIGHT_CHECK_SQL + "), v AS (" + HIGH_VOLTAGE_CHECK_SQL
    + "), i AS (" + INSULATION_CHECK_SQL + "), mo AS (" + MOTOR_DISCHARGE_CHECK_SQL + "), t AS (" + TIRE_HEALTH_SQL
    + "), model AS (" + MERGED_FRAMES_CTE + """
SELECT vin, crash_date, max(vehicle_model) FILTER (WHERE dt = 0) AS vehicle_model FROM merged GROUP BY vin, crash_date),
checks AS (
  SELECT vin, crash_date, CASE "window" WHEN 'driver' THEN 'driver_window' WHEN 'passenger' THEN 'passenger_window'
    WHEN 'rear_left' THEN 'rear_left_window' ELSE 'rear_right_window' END AS "check", ok AS verdict FROM w
  UNION ALL SELECT vin, crash_date, 'hazard_lights', ok FROM h
  UNION ALL SELECT vin, crash_date, 'high_voltage', ok FROM v
  UNION ALL SELECT vin, crash_date, 'insulation', ok FROM i
  UNION ALL SELECT vin, crash_date, motor || '_motor', discharged FROM mo
  UNION ALL SELECT vin, crash_date, 'tires', CASE WHEN bool_and(status = 'ok') THEN 1 ELSE 0 END FROM t WHERE phase = 'post' GROUP BY vin, crash_date)
SELECT m.vehicle_model, c."check", count(c.verdict) AS n_evaluated, count(*) FILTER (WHERE c.verdict = 0) AS n_failed
FROM checks c JOIN model m USING (vin, crash_date) GROUP BY m.vehicle_model, c."check"
"""
)
