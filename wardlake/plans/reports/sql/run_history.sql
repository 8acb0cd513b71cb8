-- All load runs, numbered from the newest.
-- uses: timed_runs
SELECT row_no, log_id, run_start, run_end, duration_sec, hospitals_loaded, metrics_loaded, status
FROM timed_runs
