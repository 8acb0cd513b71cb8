-- Runs and loaded records per day.
SELECT run_start::DATE AS run_date, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
       sum(hospitals_loaded)::BIGINT AS hospitals_loaded, sum(metrics_loaded)::BIGINT AS metrics_loaded
FROM etl_log GROUP BY run_date
