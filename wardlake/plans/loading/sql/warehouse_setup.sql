-- The rows that each table keeps and refuses under its constraints.
WITH kept_hospitals AS (
    SELECT * FROM hospitals
    WHERE coalesce(emergency_services, 'Y') IN ('Y', 'N') AND coalesce(overall_rating, 1) BETWEEN 1 AND 5
), kept_metrics AS (
    SELECT * FROM visit_metrics SEMI JOIN kept_hospitals USING (facility_id)
    WHERE coalesce(compared_to_national, 'Same') IN ('Better', 'Same', 'Worse', 'Not Available')
), kept_runs AS (
    SELECT * FROM etl_log WHERE status IN ('SUCCESS', 'FAILED', 'RUNNING')
)
SELECT 'hospitals' AS table_name, 13 AS column_count, count(*) AS stored_rows,
       (SELECT count(*) FROM hospitals) - count(*) AS refused_rows
FROM kept_hospitals
UNION ALL
SELECT 'visit_metrics', 11, count(*), (SELECT count(*) FROM visit_metrics) - count(*) FROM kept_metrics
UNION ALL
SELECT 'etl_log', 7, count(*), (SELECT count(*) FROM etl_log) - count(*) FROM kept_runs
