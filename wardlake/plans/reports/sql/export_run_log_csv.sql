-- The eight latest runs as they read back from their export.
-- uses: timed_runs
SELECT row_no::INT AS row_no, log_id, strftime(run_start - INTERVAL 8 HOURS, '%Y-%m-%d %H:%M') AS run_start,
       nullif(status, '') AS status, hospitals_loaded, metrics_loaded, duration_sec
FROM timed_runs WHERE row_no <= 8
