-- Every run's earliest start beside its latest end.
WITH starts AS (
    SELECT log_id, min(event_at) AS started_at FROM run_events WHERE status = 'RUNNING' GROUP BY log_id
), last_ends AS (
    SELECT * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY event_at DESC, event_id DESC) = 1
)
SELECT log_id, started_at, event_at AS ended_at, coalesce(status, 'RUNNING') AS status,
       error_message[:500] AS error_message,
       date_diff('second', date_trunc('second', started_at), date_trunc('second', event_at)) AS duration_sec
FROM starts FULL JOIN last_ends USING (log_id)
