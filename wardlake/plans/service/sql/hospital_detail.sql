-- One hospital by its id.
-- uses: shown_hospitals
SELECT * FROM shown_hospitals WHERE facility_id = '700100'
