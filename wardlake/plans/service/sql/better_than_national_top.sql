-- The fifty lowest scores of one measure among results labelled Better.
-- uses: hospital_metrics
SELECT (row_number() OVER (ORDER BY score NULLS FIRST, metric_id))::INT AS row_no,
       facility_id, facility_name, state, city, score, compared_to_national, number_of_patients, period_end
FROM hospital_metrics
WHERE measure_id = 'RETURN_30_CARDIAC' AND compared_to_national = 'Better'
QUALIFY row_no <= 50
