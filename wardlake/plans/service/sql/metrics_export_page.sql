-- The second page of a thousand rows of the export.
-- uses: hospital_metrics
SELECT row_number() OVER (ORDER BY lower(facility_name), measure_id, metric_id) AS row_no,
       count(*) OVER () AS total,
       facility_id, facility_name, state, city, hospital_type, emergency_services, overall_rating,
       measure_id, measure_name, score, compared_to_national, number_of_patients, period_start, period_end
FROM hospital_metrics
QUALIFY row_no BETWEEN 1001 AND 2000
