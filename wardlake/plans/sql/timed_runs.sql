-- Load runs with their duration, numbered from the newest.
SELECT *,
       date_diff('second', date_trunc('second', run_start), date_trunc('second', run_end)) AS duration_sec,
       row_number() OVER (ORDER BY run_start DESC, log_id DESC) AS row_no
FROM etl_log
