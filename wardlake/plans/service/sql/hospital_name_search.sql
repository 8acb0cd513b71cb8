-- The first page of the hospitals whose name starts with "cedar".
-- uses: shown_hospitals
SELECT (row_number() OVER (ORDER BY lower(facility_name), facility_id))::INT AS row_no,
       facility_id, facility_name, city, state, emergency_services, overall_rating, hospital_type
FROM shown_hospitals
WHERE starts_with(lower(facility_name), 'cedar')
QUALIFY row_no <= 20
