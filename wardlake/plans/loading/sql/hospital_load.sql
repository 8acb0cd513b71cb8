-- The hospital master after the landed records are merged into it.
-- uses: last_hospital_records
SELECT * FROM last_hospital_records
UNION ALL BY NAME
SELECT * FROM hospitals ANTI JOIN last_hospital_records USING (facility_id)
