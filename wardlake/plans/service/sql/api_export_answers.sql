-- The size and the two ends of every export request's page.
-- uses: validated_requests, hospital_metrics
WITH asked AS (
    SELECT request_id, row_limit, row_offset, coalesce(upper(state), '') AS wanted_state
    FROM validated_requests WHERE route = 'export' AND status = 200
), exports AS (
    SELECT wanted_state, metric_id,
           row_number() OVER (PARTITION BY wanted_state
                              ORDER BY lower(facility_name), measure_id, metric_id) AS place
    FROM (SELECT DISTINCT wanted_state FROM asked) JOIN hospital_metrics ON wanted_state IN ('', state)
), page_rows AS (
    SELECT request_id, wanted_state, row_offset + unnest(generate_series(1, row_limit)) AS place FROM asked
)
SELECT request_id,
       (SELECT count(*) FROM exports e WHERE e.wanted_state = page_rows.wanted_state) AS total,
       count(metric_id)::INT AS returned,
       arg_min(metric_id, place) AS first_metric_id,
       arg_max(metric_id, place) AS last_metric_id
FROM page_rows LEFT JOIN exports USING (wanted_state, place)
GROUP BY request_id, page_rows.wanted_state
