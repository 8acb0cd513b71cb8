-- Accepted measure records of known hospitals, numbered in the order in which they apply.
-- uses: clean_metrics
SELECT * EXCLUDE (reject_reason), row_number() OVER (ORDER BY pulled_at, record_id) AS place
FROM clean_metrics SEMI JOIN hospitals USING (facility_id)
WHERE reject_reason IS NULL
