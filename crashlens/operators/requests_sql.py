"""Reference SQL (DuckDB dialect) for the request-driven queries."""

REPORT_ID_SQL = """
SELECT request_id, warning_id || CASE env WHEN 0 THEN '_dev' WHEN 1 THEN '_pre' WHEN 2 THEN '' ELSE '_branch' END AS reportid,
  warning_id AS published_id
FROM (SELECT DISTINCT ON (request_id) * FROM crash_requests)
"""

CARD_TITLE_SQL = """
SELECT request_id, CASE WHEN env = 2 THEN '' ELSE '[update] ' END || 'Crash analysis report VIN-' || right(vin, 6) AS card_title
FROM (SELECT DISTINCT ON (request_id) * FROM crash_requests)
"""

LOCATION_CITY_SQL = """
WITH l AS (SELECT DISTINCT location FROM crash_requests WHERE location IS NOT NULL),
m AS (SELECT location, regexp_matches(location, '^(.+?省)?(.+市)-(.+)') AS hit,
  regexp_extract(location, '^(.+?省)?(.+市)-(.+)', 1) AS g1, regexp_extract(location, '^(.+?省)?(.+市)-(.+)', 2) AS g2,
  regexp_extract(location, '^(.+?省)?(.+市)-(.+)', 3) AS g3 FROM l)
SELECT location, CASE WHEN NOT hit THEN location WHEN g1 <> '' AND NOT suffix(g3, '市区') THEN g2 ELSE g3 END AS city FROM m
"""

TEXT_LIST_SQL = """
SELECT list_name, string_agg(trim(coalesce(line, ''), ''''), ',' ORDER BY line_no, line_id) AS value
FROM recipient_lines GROUP BY list_name
"""

MISSING_DATA_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT vin, crash_date FROM crash_requests),
k AS (SELECT DISTINCT vin, crash_date FROM signal_frames WHERE impctevntsts = 1)
SELECT r.vin, r.crash_date, 'Crash analysis report VIN-' || right(r.vin, 6) AS title,
  'Event details: Crash analysis report VIN-' || right(r.vin, 6) || ' raw data missing ' || lpad(CAST(r.crash_date AS VARCHAR), 8, '0') AS content
FROM r ANTI JOIN k USING (vin, crash_date)
"""

UNREPORTED_REQUESTS_SQL = """
WITH r AS (SELECT vin, crash_date, warning_id || CASE env WHEN 0 THEN '_dev' WHEN 1 THEN '_pre' WHEN 2 THEN '' ELSE '_branch' END AS reportid,
  received_at FROM crash_requests),
k AS (SELECT DISTINCT vin, crash_date FROM signal_frames WHERE impctevntsts = 1)
SELECT r.vin, r.crash_date, r.reportid, max(r.received_at) AS last_received
FROM r SEMI JOIN k USING (vin, crash_date)
WHERE NOT EXISTS (SELECT 1 FROM crash_reports c WHERE c.vin = r.vin AND c.crash_date = r.crash_date AND c.reportid = r.reportid)
GROUP BY r.vin, r.crash_date, r.reportid
"""

CRASH_TIME_ISO_SQL = """
WITH t AS (SELECT vin, crash_date, min(ts) AS t0 FROM signal_frames WHERE impctevntsts = 1 GROUP BY vin, crash_date)
SELECT vin, crash_date, t0,
  strftime(make_timestamp((t0 + 28800000) * 1000), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN (t0 + 28800000) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(((t0 + 28800000) % 1000) * 1000 AS VARCHAR), 6, '0') END
  || '+08:00' AS basic_crash_time
FROM t
"""

RECIPIENT_REFRESH_SQL = """
WITH l AS (SELECT string_agg(trim(coalesce(line, ''), ''''), ',' ORDER BY line_no, line_id) AS value
           FROM recipient_lines WHERE list_name = 'recipients_pro')
SELECT r.id, r.vin, r.crash_date, r.reportid, r.ts, l.value AS user_list FROM crash_reports r LEFT JOIN l ON true
"""

REPORT_SCHEMA_EVOLUTION_SQL = """
SELECT id, vin, reportid,
  CASE WHEN regexp_full_match(trim(post_frntmotmodsts, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\\.[0-9]*)?')
       THEN TRY_CAST(trunc(CAST(trim(post_frntmotmodsts, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38, 10))) AS INTEGER) END AS post_frntmotmodsts,
  CASE WHEN regexp_full_match(trim(post_remotmodsts, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?[0-9]+(\\.[0-9]*)?')
       THEN TRY_CAST(trunc(CAST(trim(post_remotmodsts, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38, 10))) AS INTEGER) END AS post_remotmodsts,
  CAST(NULL AS VARCHAR) AS basic_swrt, CAST(NULL AS VARCHAR) AS post_summary, CAST(NULL AS DECIMAL(18, 4)) AS prev_brkpedlperct_crash,
  CAST(NULL AS INTEGER) AS post_hvbattinsulrn_ok, CAST(NULL AS BIGINT) AS figure_noa_start, prev_max_speed
FROM crash_reports
"""

REPORT_NOTIFICATIONS_SQL = """
SELECT id, reportid, json_object('businessType', business_type, 'reportId', reportid, 'vin', vin, 'level', level,
  'triggerTime', ts, 'happenLocation', basic_crash_location, 'cardTitle', card_title, 'userList', user_list)::VARCHAR AS message
FROM crash_reports
"""

REPORT_UPSERT_SQL = """
WITH u AS (SELECT vin, crash_date, warning_id AS reportid, trigger_ts AS ts, vid, warning_id AS warningid, location AS basic_crash_location
           FROM (SELECT *, row_number() OVER (PARTITION BY vin, crash_date, warning_id, trigger_ts ORDER BY received_at DESC, request_id DESC) AS rn
                 FROM crash_requests) WHERE rn = 1)
SELECT coalesce(s.vin, u.vin) AS vin, coalesce(s.crash_date, u.crash_date) AS crash_date, coalesce(s.reportid, u.reportid) AS reportid,
  coalesce(s.ts, u.ts) AS ts,
  CASE WHEN u.vin IS NOT NULL THEN u.vid ELSE s.vid END AS vid,
  CASE WHEN u.vin IS NOT NULL THEN u.warningid ELSE s.warningid END AS warningid,
  CASE WHEN u.vin IS NOT NULL THEN u.basic_crash_location ELSE s.basic_crash_location END AS basic_crash_location,
  s.basic_driving_style, s.prev_max_speed
FROM crash_reports s FULL OUTER JOIN u ON s.vin = u.vin AND s.crash_date = u.crash_date AND s.reportid = u.reportid AND s.ts = u.ts
"""

REPORT_PUBLISH_COPIES_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vin, crash_date, warningid, ts ORDER BY update_time DESC, id DESC) AS rn
           FROM crash_reports WHERE reportid IN (warningid || '_dev', warningid || '_pre', warningid || '_branch')) WHERE rn = 1)
SELECT coalesce(s.vin, c.vin) AS vin, coalesce(s.crash_date, c.crash_date) AS crash_date, coalesce(s.reportid, c.warningid) AS reportid,
  coalesce(s.ts, c.ts) AS ts,
  CASE WHEN c.vin IS NOT NULL THEN c.warningid ELSE s.warningid END AS warningid,
  s.user_list,
  CASE WHEN c.vin IS NOT NULL THEN c.card_title ELSE s.card_title END AS card_title,
  CASE WHEN c.vin IS NOT NULL THEN c.basic_driving_style ELSE s.basic_driving_style END AS basic_driving_style,
  CASE WHEN c.vin IS NOT NULL THEN c.prev_max_speed ELSE s.prev_max_speed END AS prev_max_speed
FROM crash_reports s FULL OUTER JOIN c ON s.vin = c.vin AND s.crash_date = c.crash_date AND s.reportid = c.warningid AND s.ts = c.ts
"""
