"""Reference SQL (DuckDB dialect) for the fault-code queries."""

from __future__ import annotations

from crashlens.operators import diagnostics_sql as _d
from crashlens.operators.diagnostics_sql import MERGED_FRAMES_CTE

# Fault rows per crash, phase, code and ECU name, with the phase's vehicle model.
FAULT_ROWS_CTE = MERGED_FRAMES_CTE + """,
ph AS (SELECT vin, crash_date, 'pre' AS phase, unnest(dtc_parts) AS part FROM merged WHERE dt BETWEEN -30000 AND -5000
       UNION ALL SELECT vin, crash_date, 'post', unnest(dtc_parts) FROM merged WHERE dt BETWEEN -3500 AND 10000),
obj AS (SELECT DISTINCT vin, crash_date, phase, part FROM ph WHERE json_valid(part) AND json_type(part) = 'OBJECT'),
kv AS (SELECT vin, crash_date, phase, part, unnest(json_keys(part)) AS code FROM obj),
kvv AS (SELECT *, json_extract(part, '$."' || code || '"') AS v FROM kv),
names AS (
  SELECT vin, crash_date, phase, code, json_extract_string(v, '$') AS ecu FROM kvv WHERE json_type(v) = 'VARCHAR'
  UNION ALL
  SELECT vin, crash_date, phase, code, json_extract_string(e, '$') FROM
    (SELECT vin, crash_date, phase, code, unnest(json_extract(v, '$[*]')) AS e FROM kvv WHERE json_type(v) = 'ARRAY')
  WHERE json_type(e) = 'VARCHAR'),
models AS (SELECT vin, crash_date,
  arg_min_null(vehicle_model, ts) FILTER (WHERE dt BETWEEN -10000 AND -900) AS pre_model,
  arg_min_null(vehicle_model, ts) FILTER (WHERE dt BETWEEN -3500 AND 10000) AS post_model
  FROM (SELECT vin, crash_date, ts, dt, vehicle_model FROM merged) GROUP BY vin, crash_date),
rows AS (SELECT DISTINCT n.vin, n.crash_date, n.phase, n.code AS dtc_number, n.ecu,
  CASE WHEN n.phase = 'pre' THEN m.pre_model ELSE m.post_model END AS vehicle_model
  FROM names n JOIN models m USING (vin, crash_date)),
lookup AS (SELECT configuration_level, dtc_number, arg_max(dtc_description_ch, id) AS dtc_description_ch,
  arg_max(dtc_level, id) AS dtc_level, true AS hit FROM dtc_mapping GROUP BY ALL),
enriched AS (SELECT r.vin, r.crash_date, r.phase, r.dtc_number, r.ecu, r.vehicle_model, coalesce(l.hit, false) AS known,
  l.dtc_description_ch, l.dtc_level,
  CASE WHEN r.ecu = '' THEN NULL WHEN r.ecu IN ('BCP', 'BCS') THEN 'brake' WHEN r.ecu IN ('EPS', 'EPS2') THEN 'steer'
       WHEN r.ecu IN ('FEDS', 'REDS', 'REDS2') THEN 'power' ELSE 'other' END AS category
  FROM rows r LEFT JOIN lookup l ON l.configuration_level = r.vehicle_model AND l.dtc_number = r.dtc_number)
"""

# arg_max over a NULL description would skip it; take the winning row explicitly.
FAULT_ROWS_CTE = FAULT_ROWS_CTE.replace(
    """lookup AS (SELECT configuration_level, dtc_number, arg_max(dtc_description_ch, id) AS dtc_description_ch,
  arg_max(dtc_level, id) AS dtc_level, true AS hit FROM dtc_mapping GROUP BY ALL),""",
    """lookup AS (SELECT configuration_level, dtc_number, dtc_description_ch, dtc_level, true AS hit FROM
  (SELECT *, row_number() OVER (PARTITION BY configuration_level, dtc_number ORDER BY id DESC) AS rn FROM dtc_mapping) WHERE rn = 1),""",
)

DTC_UNION_SQL = FAULT_ROWS_CTE + """
SELECT vin, crash_date, phase, code AS dtc_number, list_sort(list_distinct(list(ecu))) AS ecus
FROM names GROUP BY vin, crash_date, phase, code
"""

DTC_ENRICH_SQL = FAULT_ROWS_CTE + """
SELECT vin, crash_date, phase, dtc_number, ecu, vehicle_model, known, dtc_description_ch, dtc_level FROM enriched
"""

DTC_CLASSIFY_SQL = FAULT_ROWS_CTE + """
SELECT vin, crash_date, phase, dtc_number, ecu, category FROM enriched
"""

DTC_UNRESOLVED_SQL = FAULT_ROWS_CTE + """
SELECT vehicle_model, dtc_number, count(DISTINCT (vin, crash_date)) AS n_episodes
FROM enriched WHERE NOT known GROUP BY vehicle_model, dtc_number
"""

DTC_LIST_JSON_SQL = FAULT_ROWS_CTE + """,
k AS (SELECT vin, crash_date, phase FROM (SELECT DISTINCT vin, crash_date FROM merged), (VALUES ('pre'), ('post')) p(phase)),
l AS (SELECT vin, crash_date, phase,
  to_json(list({'dtcNumber': dtc_number, 'ECU': ecu, 'dtcDescriptionCh': dtc_description_ch, 'dtcLevel': dtc_level}
    ORDER BY dtc_number, ecu))::VARCHAR AS dtc_list FROM enriched GROUP BY ALL)
SELECT k.vin, k.crash_date, k.phase, coalesce(l.dtc_list, '[]') AS dtc_list FROM k LEFT JOIN l USING (vin, crash_date, phase)
"""

SYSTEM_HEALTH_SQL = FAULT_ROWS_CTE + """,
k AS (SELECT vin, crash_date, system FROM (SELECT DISTINCT vin, crash_date FROM merged), (VALUES ('brake'), ('steer'), ('power')) s(system)),
f AS (SELECT vin, crash_date, category AS system,
  string_agg(CASE WHEN known THEN dtc_description_ch ELSE dtc_number END, chr(10) ORDER BY dtc_number, ecu) AS descriptions
  FROM enriched WHERE phase = 'pre' AND category IN ('brake', 'steer', 'power')
   AND (NOT known OR (dtc_description_ch IS NOT NULL AND dtc_description_ch <> '')) GROUP BY ALL)
SELECT k.vin, k.crash_date, k.system, CASE WHEN f.descriptions IS NULL THEN 1 ELSE 0 END AS ok, f.descriptions
FROM k LEFT JOIN f USING (vin, crash_date, system)
"""

FLEET_FAULT_CODE_COUNTS_SQL = FAULT_ROWS_CTE + """
SELECT phase, dtc_number, ecu, any_value(category) AS category, count(DISTINCT (vin, crash_date)) AS n_episodes,
  count(DISTINCT vin) AS n_vehicles FROM enriched GROUP BY phase, dtc_number, ecu
"""

FAULT_VEHICLE_REACH_SQL = """
WITH p AS (SELECT vin, unnest(string_split(dtc_code, '/')) AS part FROM signal_frames WHERE dtc_code IS NOT NULL),
obj AS (SELECT DISTINCT vin, part FROM p WHERE part <> '' AND json_valid(part) AND json_type(part) = 'OBJECT'),
kv AS (SELECT vin, part, unnest(json_keys(part)) AS code FROM obj),
kvv AS (SELECT *, json_extract(part, '$."' || code || '"') AS v FROM kv),
named AS (
  SELECT vin, code FROM kvv WHERE json_type(v) = 'VARCHAR'
  UNION ALL
  SELECT vin, code FROM (SELECT vin, code, unnest(json_extract(v, '$[*]')) AS e FROM kvv WHERE json_type(v) = 'ARRAY')
  WHERE json_type(e) = 'VARCHAR')
SELECT code AS dtc_number, count(DISTINCT vin) AS n_vehicles_est FROM named GROUP BY code
"""


FAULT_SUMMARIES_SQL = (
    "WITH sh AS (" + SYSTEM_HEALTH_SQL + "), t AS (" + _d.TIRE_HEALTH_SQL + "), w AS (" + _d.WINDOW_DROP_CHECK_SQL
    + "), h AS (" + _d.HAZARD_LIGHT_CHECK_SQL + "), v AS (" + _d.HIGH_VOLTAGE_CHECK_SQL + "), i AS (" + _d.INSULATION_CHECK_SQL
    + "), mo AS (" + _d.MOTOR_DISCHARGE_CHECK_SQL + """),
s AS (SELECT vin, crash_date, max(ok) FILTER (WHERE system = 'brake') AS brake, max(ok) FILTER (WHERE system = 'steer') AS steer,
      max(ok) FILTER (WHERE system = 'power') AS power FROM sh GROUP BY ALL),
tp AS (SELECT vin, crash_date, bool_or(status <> 'ok') FILTER (WHERE phase = 'pre') AS pre_bad,
       bool_or(status <> 'ok') FILTER (WHERE phase = 'post') AS post_bad FROM t GROUP BY ALL),
ww AS (SELECT vin, crash_date, max(ok) FILTER (WHERE "window" = 'driver') AS wd, max(ok) FILTER (WHERE "window" = 'passenger') AS wp,
       max(ok) FILTER (WHERE "window" = 'rear_left') AS wl, max(ok) FILTER (WHERE "window" = 'rear_right') AS wr FROM w GROUP BY ALL),
mm AS (SELECT vin, crash_date, max(discharged) FILTER (WHERE motor = 'front') AS fm, max(discharged) FILTER (WHERE motor = 'rear') AS rm
       FROM mo GROUP BY ALL),
lists AS (SELECT s.vin, s.crash_date,
  concat_ws(', ', CASE WHEN s.brake = 0 THEN 'brake system' END, CASE WHEN s.steer = 0 THEN 'steering system' END,
            CASE WHEN s.power = 0 THEN 'power system' END, CASE WHEN tp.pre_bad THEN 'tires' END) AS pre,
  concat_ws(', ', CASE WHEN ww.wd = 0 THEN 'driver window' END, CASE WHEN ww.wp = 0 THEN 'passenger window' END,
            CASE WHEN ww.wl = 0 THEN 'rear left window' END, CASE WHEN ww.wr = 0 THEN 'rear right window' END,
            CASE WHEN h.ok = 0 THEN 'hazard lights' END, CASE WHEN i.ok = 0 THEN 'insulation' END,
            CASE WHEN v.ok = 0 THEN 'high voltage' END, CASE WHEN mm.fm = 0 THEN 'front motor discharge' END,
            CASE WHEN mm.rm = 0 THEN 'rear motor discharge' END, CASE WHEN tp.post_bad THEN 'tires' END) AS post
  FROM s JOIN tp USING (vin, crash_date) JOIN ww USING (vin, crash_date) JOIN h USING (vin, crash_date)
  JOIN v USING (vin, crash_date) JOIN i USING (vin, crash_date) JOIN mm USING (vin, crash_date))
SELECT vin, crash_date, CASE WHEN pre = '' THEN 'no fault' ELSE pre END AS pre_summary,
  CASE WHEN post = '' THEN 'no fault' ELSE post END AS post_summary FROM lists
"""
)
