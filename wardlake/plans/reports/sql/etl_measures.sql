-- The seven load-operations measures.
-- uses: timed_runs
SELECT count(*) AS total_runs,
       avg(if(status = 'SUCCESS', 100, 0)) AS success_pct,
       avg(duration_sec) FILTER (status = 'SUCCESS') AS avg_duration_sec,
       sum(hospitals_loaded)::BIGINT AS total_hospitals_loaded,
       sum(metrics_loaded)::BIGINT AS total_metrics_loaded,
       max(run_start) AS last_run,
       (SELECT if(count(DISTINCT status) = 1, min(status), NULL) FROM etl_log
        WHERE run_start = (SELECT max(run_start) FROM etl_log)) AS last_status
FROM timed_runs
