-- The rows that break each of seven rules.
WITH checks(rule, table_name, broken) AS (
    SELECT 'bad_rating', 'hospitals', list(overall_rating NOT BETWEEN 1 AND 5) FROM hospitals
    UNION ALL SELECT 'bad_emergency', 'hospitals', list(emergency_services NOT IN ('Y', 'N')) FROM hospitals
    UNION ALL
    SELECT 'unknown_facility', 'visit_metrics', list(facility_id NOT IN (SELECT facility_id FROM hospitals))
    FROM visit_metrics
    UNION ALL
    SELECT 'bad_comparison', 'visit_metrics',
           list(compared_to_national NOT IN ('Better', 'Same', 'Worse', 'Not Available'))
    FROM visit_metrics
    UNION ALL SELECT 'no_period_end', 'visit_metrics', list(period_end IS NULL) FROM visit_metrics
    UNION ALL
    SELECT 'repeated_key', 'visit_metrics', list(sharing > 1)
    FROM (SELECT count(period_end) OVER (PARTITION BY facility_id, upper(measure_id), period_end) AS sharing
          FROM visit_metrics)
    UNION ALL SELECT 'bad_status', 'etl_log', list(status NOT IN ('SUCCESS', 'FAILED', 'RUNNING')) FROM etl_log
)
SELECT rule, table_name, coalesce(len(broken), 0) AS checked_rows,
       coalesce(len([flag FOR flag IN broken IF flag]), 0) AS violations
FROM checks
