-- Every landed record under the first outcome that applies to it.
-- uses: clean_hospitals, clean_metrics
WITH fates AS (
    SELECT 'hospitals' AS dataset, pulled_at,
           CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                WHEN row_number() OVER (PARTITION BY facility_id, reject_reason
                                        ORDER BY pulled_at DESC, record_id DESC) > 1 THEN 'superseded'
                ELSE 'applied' END AS outcome
    FROM clean_hospitals
    UNION ALL
    SELECT 'metrics', pulled_at,
           CASE WHEN reject_reason IS NOT NULL THEN reject_reason
                WHEN facility_id NOT IN (SELECT facility_id FROM hospitals) THEN 'unknown_facility'
                WHEN period_end IS NOT NULL
                 AND row_number() OVER (PARTITION BY facility_id, measure_id, period_end, reject_reason
                                        ORDER BY pulled_at DESC, record_id DESC) > 1 THEN 'superseded'
                ELSE 'applied' END
    FROM clean_metrics
)
SELECT dataset, pulled_at, outcome, count(*) AS records FROM fates GROUP BY ALL
