-- Nulls in required columns, overlong text and repeated ids, per stored table.
WITH hospital_counts AS (
    SELECT 'hospitals' AS table_name, count(*) AS checked_rows,
           count(*) - count(facility_id) AS null_facility_id,
           count(*) - count(facility_name) AS null_facility_name,
           count(*) - count(updated_at) AS null_updated_at,
           count(*) FILTER (length(facility_id) > 10) AS long_facility_id,
           count(*) FILTER (length(facility_name) > 200) AS long_facility_name,
           count(*) FILTER (length(address) > 200) AS long_address,
           count(*) FILTER (length(city) > 100) AS long_city,
           count(*) FILTER (length(state) > 2) AS long_state,
           count(*) FILTER (length(zip_code) > 10) AS long_zip_code,
           count(*) FILTER (length(phone) > 20) AS long_phone,
           count(*) FILTER (length(hospital_type) > 100) AS long_hospital_type,
           count(*) FILTER (sharing > 1) AS repeated_id
    FROM (SELECT *, count(facility_id) OVER (PARTITION BY facility_id) AS sharing FROM hospitals)
), metric_counts AS (
    SELECT 'visit_metrics' AS table_name, count(*) AS checked_rows,
           count(*) - count(metric_id) AS null_metric_id,
           count(*) - count(facility_id) AS null_facility_id,
           count(*) - count(collected_at) AS null_collected_at,
           count(*) - count(measure_id) AS null_measure_id,
           count(*) FILTER (length(facility_id) > 10) AS long_facility_id,
           count(*) FILTER (length(measure_id) > 50) AS long_measure_id,
           count(*) FILTER (length(measure_name) > 300) AS long_measure_name,
           count(*) FILTER (sharing > 1) AS repeated_id
    FROM (SELECT *, count(metric_id) OVER (PARTITION BY metric_id) AS sharing FROM visit_metrics)
), run_counts AS (
    SELECT 'etl_log' AS table_name, count(*) AS checked_rows,
           count(*) - count(log_id) AS null_log_id,
           count(*) - count(run_start) AS null_run_start,
           count(*) - count(status) AS null_status,
           count(*) FILTER (length(error_message) > 4000) AS long_error_message,
           count(*) FILTER (sharing > 1) AS repeated_id
    FROM (SELECT *, count(log_id) OVER (PARTITION BY log_id) AS sharing FROM etl_log)
)
SELECT rule, table_name, checked_rows, violations
FROM (FROM hospital_counts UNION ALL BY NAME FROM metric_counts UNION ALL BY NAME FROM run_counts)
UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name, checked_rows))))
