-- The rows that appending every landed record adds.
-- uses: mergeable_metric_records
SELECT (SELECT coalesce(max(metric_id), 0) FROM visit_metrics) + place AS metric_id,
       facility_id, pulled_at AS collected_at, measure_id, measure_name, score, number_of_patients,
       number_returned, compared_to_national, period_start, period_end
FROM mergeable_metric_records
