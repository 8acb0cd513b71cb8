-- The hospital export as it reads back: in order, and with empty text as null.
-- uses: shown_hospitals
SELECT row_number() OVER (ORDER BY lower(h.facility_name), h.facility_id) AS row_no,
       nullif(COLUMNS(* EXCLUDE (overall_rating, latitude, longitude, updated_at)), ''),
       overall_rating, latitude, longitude
FROM shown_hospitals h
