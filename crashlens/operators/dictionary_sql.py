"""Reference SQL (DuckDB dialect) for dictionary upkeep."""

# New, cleaned rows of an uploaded fault dictionary.
DICTIONARY_CSV_LOAD_SQL = """
WITH c AS (SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT) AS id,
  configuration_level,
  ecu,
  address,
  dtc_number,
  event_code,
  code_categories,
  dtc_description,
  dtc_description_ch,
  dtc_detail_description_ch,
  dtc_detail_description,
  dtc_root_cause,
  dtc_level,
  coalesce(failure_scenario, ' ') AS failure_scenario,
  coalesce(signal, ' ') AS signal,
  coalesce(intelligent_analysis, ' ') AS intelligent_analysis,
  coalesce(battery_model, ' ') AS battery_model,
  coalesce(vehicle_mode, ' ') AS vehicle_mode,
  coalesce(light_name, ' ') AS light_name,
  coalesce(light_signal_name, ' ') AS light_signal_name,
  coalesce(light_signal_value, ' ') AS light_signal_value,
  coalesce(img_url, ' ') AS img_url,
  coalesce(light_id, ' ') AS light_id,
  coalesce(img_name, ' ') AS img_name,
  coalesce(classical_signal_name, ' ') AS classical_signal_name,
  coalesce(classical_signal_value, ' ') AS classical_signal_value,
  coalesce(classical_content, ' ') AS classical_content,
  coalesce(national_level, ' ') AS national_level,
  coalesce(enterprise_level, ' ') AS enterprise_level,
  coalesce(create_by, ' ') AS create_by,
  coalesce(update_by, ' ') AS update_by,
  coalesce(CASE WHEN regexp_full_match(create_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(create_time, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}') THEN try_strptime(create_time, '%Y/%m/%d %H:%M') WHEN regexp_full_match(create_time, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(create_time, '%Y-%m-%d') WHEN regexp_full_match(create_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') THEN try_strptime(substr(create_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END, TIMESTAMP '1997-01-01 00:00:00') AS create_time,
  coalesce(CASE WHEN regexp_full_match(update_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(update_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(update_time, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}') THEN try_strptime(update_time, '%Y/%m/%d %H:%M') WHEN regexp_full_match(update_time, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(update_time, '%Y-%m-%d') WHEN regexp_full_match(update_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?') THEN try_strptime(substr(update_time, 1, 19), '%Y-%m-%dT%H:%M:%S') END, TIMESTAMP '1997-01-01 00:00:00') AS update_time,
  CAST(CASE WHEN del_flag IN ('0', '1') THEN CAST(del_flag AS INTEGER) ELSE 0 END AS TINYINT) AS del_flag
  FROM dtc_uploads WHERE regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL)
SELECT id, configuration_level, dtc_number, dtc_description, vehicle_mode, battery_model, light_name, create_by, create_time, update_time, del_flag
FROM c WHERE id NOT IN (SELECT id FROM dtc_dictionary)
"""
