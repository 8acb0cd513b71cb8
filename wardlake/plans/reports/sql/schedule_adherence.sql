-- The 730 twelve-hour slots of the last year and the runs in each.
SELECT slot_start,
       count(log_id) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS successes,
       CASE WHEN successes > 0 THEN 'ok' WHEN runs = 0 THEN 'missed' ELSE 'unsuccessful' END AS outcome,
       (SELECT max(run_start) FROM etl_log
        WHERE status = 'SUCCESS' AND run_start < slot_start + INTERVAL 12 HOURS) AS last_success_start
FROM range(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 12 HOURS) slots(slot_start)
LEFT JOIN etl_log ON run_start >= slot_start AND run_start < slot_start + INTERVAL 12 HOURS
GROUP BY slot_start
