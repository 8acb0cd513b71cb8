-- The runs of the last 30 days by status.
SELECT status, count(*) AS runs, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM etl_log
WHERE run_start >= TIMESTAMP '2026-07-01' - INTERVAL 30 DAYS AND run_start < TIMESTAMP '2026-07-01'
GROUP BY status
