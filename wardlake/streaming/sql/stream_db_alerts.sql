-- The sliding five-minute windows that breach a threshold.
-- uses: usable_samples
WITH windowed AS (
    SELECT *, date_trunc('minute', sampled_at) - to_minutes(unnest(range(5))) AS window_start FROM usable_samples
)
SELECT resource, metric, window_start,
       if(metric = 'cpu_percent', avg(reading), sum(reading)) AS alert_value,
       count(*) AS samples,
       if(metric = 'deadlock', 1, 2) AS severity
FROM windowed
GROUP BY resource, metric, window_start
HAVING alert_value > CASE metric WHEN 'cpu_percent' THEN 80 WHEN 'connection_failed' THEN 10
                                 WHEN 'deadlock' THEN 0 END
