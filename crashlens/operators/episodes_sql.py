"""Reference SQL (DuckDB dialect) for first impacts, episodes and frame merging."""

FIRST_IMPACT_SQL = """
-- First impact per vehicle-day: t0 and the identity of the anchor frame.
WITH imp AS (
  SELECT * FROM signal_frames WHERE impctevntsts = 1
), t AS (
  SELECT vin, crash_date, min(ts) AS t0, count(*) AS n_impact_rows FROM imp GROUP BY vin, crash_date
), a AS (
  SELECT vin, crash_date, ts, seq, warning_id, vid, impctevntsts_ts,
         row_number() OVER (PARTITION BY vin, crash_date, ts ORDER BY seq DESC) AS rn
  FROM imp
)
SELECT t.vin, t.crash_date, t.t0, a.seq, a.warning_id, a.vid, a.impctevntsts_ts, t.n_impact_rows
FROM t JOIN a ON a.vin = t.vin AND a.crash_date = t.crash_date AND a.ts = t.t0 AND a.rn = 1
"""

ANCHOR_CONFLICTS_SQL = """
-- First impacts whose reported impact time differs from the frame time.
WITH imp AS (
  SELECT * FROM signal_frames WHERE impctevntsts = 1
), t AS (
  SELECT vin, crash_date, min(ts) AS t0 FROM imp GROUP BY vin, crash_date
), a AS (
  SELECT vin, crash_date, ts, impctevntsts_ts,
         row_number() OVER (PARTITION BY vin, crash_date, ts ORDER BY seq DESC) AS rn
  FROM imp
)
SELECT t.vin, t.crash_date, t.t0, a.impctevntsts_ts, a.impctevntsts_ts - t.t0 AS diff_ms
FROM t JOIN a ON a.vin = t.vin AND a.crash_date = t.crash_date AND a.ts = t.t0 AND a.rn = 1
WHERE a.impctevntsts_ts IS NOT NULL AND abs(a.impctevntsts_ts - t.t0) > 0.1
"""

CRASH_EPISODES_SQL = """
-- Telemetry rows from 600 s before to 60 s after each vehicle-day's first impact.
WITH t AS (
  SELECT vin, crash_date, min(ts) AS t0 FROM signal_frames WHERE impctevntsts = 1 GROUP BY vin, crash_date
)
SELECT s.seq, s.vin, s.crash_date, s.ts, t.t0, s.ts - t.t0 AS dt
FROM signal_frames s JOIN t ON s.vin = t.vin AND s.crash_date = t.crash_date
WHERE s.ts BETWEEN t.t0 - 600000 AND t.t0 + 60000
"""

MERGE_FRAMES_SQL = """
-- One merged frame per episode timestamp: latest non-missing value of each signal.
WITH t AS (
  SELECT vin, crash_date, min(ts) AS t0 FROM signal_frames WHERE impctevntsts = 1 GROUP BY vin, crash_date
), e AS (
  SELECT s.*, t.t0 FROM signal_frames s JOIN t ON s.vin = t.vin AND s.crash_date = t.crash_date
  WHERE s.ts BETWEEN t.t0 - 600000 AND t.t0 + 60000
)
SELECT vin, crash_date, ts, t0, ts - t0 AS dt, count(*) AS n_rows,
  arg_max(impctevntsts, seq) FILTER (WHERE impctevntsts IS NOT NULL) AS impctevntsts,
  arg_max(vehspd, seq) FILTER (WHERE vehspd IS NOT NULL AND NOT isnan(vehspd)) AS vehspd,
  arg_max(lonaccr, seq) FILTER (WHERE lonaccr IS NOT NULL AND NOT isnan(lonaccr)) AS lonaccr,
  arg_max(brkpedlperct, seq) FILTER (WHERE brkpedlperct IS NOT NULL AND NOT isnan(brkpedlperct)) AS brkpedlperct,
  arg_max(doordrvrsts, seq) FILTER (WHERE doordrvrsts IS NOT NULL) AS doordrvrsts,
  arg_max(vehicle_model, seq) FILTER (WHERE vehicle_model IS NOT NULL) AS vehicle_model,
  coalesce(list_sort(list_filter(list_distinct(flatten(list(string_split(dtc_code, '/')) FILTER (WHERE dtc_code IS NOT NULL))), lambda x: x <> '')), []) AS dtc_parts
FROM e GROUP BY vin, crash_date, ts, t0
"""
