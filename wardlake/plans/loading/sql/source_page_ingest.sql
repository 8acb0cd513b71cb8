-- The records of all complete downloads.
-- uses: reached_pages
WITH complete AS (
    SELECT * FROM reached_pages QUALIFY bool_or(is_last) OVER (PARTITION BY pull_id, dataset)
), records AS (
    SELECT pull_id, dataset, page_offset + unnest(range(size)) AS record_no, unnest(results) AS record
    FROM complete
)
SELECT pull_id, dataset, record_no,
       record ->> 'facility_id' AS facility_id,
       record ->> 'facility_name' AS facility_name,
       record ->> 'address' AS address,
       record ->> 'citytown' AS citytown,
       record ->> 'city' AS city,
       record ->> 'state' AS state,
       record ->> 'zip_code' AS zip_code,
       record ->> 'telephone_number' AS telephone_number,
       record ->> 'phone' AS phone,
       record ->> 'hospital_type' AS hospital_type,
       record ->> 'emergency_services' AS emergency_services,
       record ->> 'hospital_overall_rating' AS hospital_overall_rating,
       record ->> 'lat' AS lat,
       record ->> 'lng' AS lng,
       record ->> 'measure_id' AS measure_id,
       record ->> 'measure_name' AS measure_name,
       record ->> 'score' AS score,
       record ->> 'number_of_patients' AS number_of_patients,
       record ->> 'number_returned' AS number_returned,
       record ->> 'number_of_patients_returned' AS number_of_patients_returned,
       record ->> 'compared_to_national' AS compared_to_national,
       record ->> 'start_date' AS start_date,
       record ->> 'end_date' AS end_date
FROM records
