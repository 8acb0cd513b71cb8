-- The first page of California's emergency hospitals with four stars or more.
-- uses: shown_hospitals
SELECT row_number() OVER (ORDER BY lower(facility_name), facility_id) AS row_no,
       count(*) OVER () AS total,
       * EXCLUDE (updated_at)
FROM shown_hospitals
WHERE state = 'CA' AND emergency_services = 'Y' AND overall_rating >= 4
QUALIFY row_no <= 20
