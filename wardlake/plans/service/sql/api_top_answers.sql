-- Every leaderboard request's lowest scores.
-- uses: validated_requests, hospital_metrics
WITH asked AS (
    SELECT request_id, row_limit, upper(measure_id) AS measure_id, coalesce(upper(state), '') AS wanted_state
    FROM validated_requests WHERE route = 'top' AND status = 200
), boards AS (
    SELECT *, row_number() OVER (PARTITION BY measure_id, wanted_state ORDER BY score, metric_id) AS place
    FROM (SELECT DISTINCT measure_id, wanted_state FROM asked) JOIN hospital_metrics USING (measure_id)
    WHERE score IS NOT NULL AND wanted_state IN ('', state)
)
SELECT request_id, place::INT AS row_no, metric_id, facility_id, score
FROM asked JOIN boards USING (measure_id, wanted_state)
WHERE place <= row_limit
