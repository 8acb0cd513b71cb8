-- The ten most recently collected metrics of one hospital.
-- uses: hospital_metrics
SELECT (row_number() OVER (ORDER BY collected_at DESC, metric_id DESC))::INT AS row_no,
       measure_id, measure_name, score, number_of_patients, number_returned, compared_to_national,
       period_start, period_end, collected_at
FROM hospital_metrics
WHERE facility_id = '700100'
QUALIFY row_no <= 10
