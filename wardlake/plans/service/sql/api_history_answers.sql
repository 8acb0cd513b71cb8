-- Every history request's newest metrics.
-- uses: validated_requests, shown_metrics
WITH asked AS (
    SELECT request_id, row_limit, facility_id, coalesce(upper(measure_id), '') AS wanted_measure
    FROM validated_requests WHERE route = 'history' AND status = 200
), histories AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id, wanted_measure
                                 ORDER BY collected_at DESC, metric_id DESC) AS place
    FROM (SELECT DISTINCT facility_id, wanted_measure FROM asked) JOIN shown_metrics USING (facility_id)
    WHERE wanted_measure IN ('', measure_id)
)
SELECT request_id, place::INT AS row_no, metric_id, measure_id, score, collected_at
FROM asked JOIN histories USING (facility_id, wanted_measure)
WHERE place <= row_limit
