-- Every list request's page, cut out of the full list for its filters.
-- uses: validated_requests, shown_hospitals
WITH asked AS (
    SELECT request_id, row_limit, row_offset,
           if(state_ok, upper(state), '') AS wanted_state,
           if(upper(emergency) IN ('Y', 'N'), upper(emergency), '') AS wanted_emergency,
           coalesce(rating, '') AS wanted_rating
    FROM validated_requests WHERE route = 'list' AND status = 200
), lists AS (
    SELECT filters.*, list(facility_id ORDER BY lower(facility_name), facility_id) AS ids
    FROM (SELECT DISTINCT wanted_state, wanted_emergency, wanted_rating FROM asked) filters
    JOIN shown_hospitals
      ON wanted_state IN ('', state) AND wanted_emergency IN ('', emergency_services)
     AND (wanted_rating = '' OR overall_rating >= try_cast(wanted_rating AS DOUBLE))
    GROUP BY ALL
), answers AS (
    SELECT request_id, len(ids) AS total, ids[row_offset + 1 : row_offset + row_limit] AS page
    FROM asked LEFT JOIN lists USING (wanted_state, wanted_emergency, wanted_rating)
)
SELECT request_id, coalesce(total, 0) AS total, coalesce(len(page), 0)::INT AS returned,
       coalesce(array_to_string(page, ','), '') AS facility_ids
FROM answers
