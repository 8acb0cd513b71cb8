-- The last accepted record of every facility, as a row of the hospital master.
-- uses: clean_hospitals
SELECT * EXCLUDE (record_id, pulled_at, reject_reason), pulled_at AS updated_at
FROM clean_hospitals
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY pulled_at DESC, record_id DESC) = 1
