-- With all samples in one batch: the breaches in windows that ended ten minutes before the newest sample.
-- Samples dated over five minutes after their arrival do not count.
-- uses: usable_samples
WITH watched AS (
    SELECT * FROM usable_samples
    WHERE metric IN ('cpu_percent', 'connection_failed', 'deadlock') AND sampled_at <= received_at + INTERVAL 5 MINUTES
), windowed AS (
    SELECT *, date_trunc('minute', sampled_at) - to_minutes(unnest(range(5))) AS window_start FROM watched
)
SELECT resource, metric, window_start,
       if(metric = 'cpu_percent', avg(reading), sum(reading)) AS alert_value,
       count(*) AS samples,
       if(metric = 'deadlock', 1, 2) AS severity
FROM windowed
WHERE window_start + INTERVAL 15 MINUTES <= (SELECT max(sampled_at) FROM watched)
GROUP BY resource, metric, window_start
HAVING alert_value > CASE metric WHEN 'cpu_percent' THEN 80 WHEN 'connection_failed' THEN 10 ELSE 0 END
