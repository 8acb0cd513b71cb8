-- A version for each stretch in which a hospital kept its rating.
-- uses: clean_hospitals
WITH observations AS (
    SELECT facility_id, overall_rating::INT AS overall_rating, 0 AS pulled, updated_at AS seen_at FROM hospitals
    UNION ALL
    SELECT facility_id, overall_rating, 1, pulled_at FROM clean_hospitals WHERE reject_reason IS NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY facility_id, pulled_at)
), starts AS (
    SELECT * FROM observations
    WINDOW in_order AS (PARTITION BY facility_id ORDER BY pulled, seen_at)
    QUALIFY row_number() OVER in_order = 1 OR overall_rating IS DISTINCT FROM lag(overall_rating) OVER in_order
)
SELECT facility_id, (row_number() OVER in_order)::INT AS version_no, overall_rating,
       seen_at AS valid_from, lead(seen_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY facility_id ORDER BY pulled, seen_at)
