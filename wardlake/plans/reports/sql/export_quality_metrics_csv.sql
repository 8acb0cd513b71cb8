-- The metric export as it reads back: in order, and with empty text as null.
-- uses: hospital_metrics
SELECT row_number() OVER (ORDER BY lower(m.facility_name), m.measure_id, metric_id) AS row_no,
       nullif(facility_id, '') AS facility_id,
       nullif(facility_name, '') AS facility_name,
       nullif(state, '') AS state,
       nullif(city, '') AS city,
       nullif(hospital_type, '') AS hospital_type,
       nullif(emergency_services, '') AS emergency_services,
       overall_rating,
       nullif(measure_id, '') AS measure_id,
       nullif(measure_name, '') AS measure_name,
       score,
       nullif(compared_to_national, '') AS compared_to_national,
       number_of_patients, period_start, period_end
FROM hospital_metrics m
