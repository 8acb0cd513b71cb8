-- The audit log after starts have opened runs and the latest ends have closed them.
WITH opened AS (
    SELECT * FROM etl_log
    UNION ALL BY NAME
    SELECT log_id, min(event_at) AS run_start, 'RUNNING' AS status
    FROM run_events ANTI JOIN etl_log USING (log_id)
    WHERE status = 'RUNNING'
    GROUP BY log_id
), last_ends AS (
    SELECT * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT * FROM opened ANTI JOIN last_ends USING (log_id)
UNION ALL
SELECT log_id, o.run_start, e.event_at, e.hospitals_loaded, e.metrics_loaded, e.status, e.error_message[:4000]
FROM opened o JOIN last_ends e USING (log_id)
