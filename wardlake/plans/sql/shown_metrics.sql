-- Metrics with their measure id in upper case.
SELECT * REPLACE (upper(measure_id) AS measure_id) FROM visit_metrics
