-- The audit log, with runs that are still open at the end of their twelve-hour slot closed there as failed.
SELECT * EXCLUDE (slot_end, abandoned)
         REPLACE (if(abandoned, slot_end, run_end) AS run_end,
                  if(abandoned, 'FAILED', status) AS status,
                  if(abandoned, 'no end was logged before the next run was due', error_message) AS error_message)
FROM (
    SELECT *,
           run_start::DATE + to_hours(if(hour(run_start) < 12, 12, 24)) AS slot_end,
           status = 'RUNNING' AND slot_end <= TIMESTAMP '2026-07-01' AS abandoned
    FROM etl_log
)
