-- Hourly points of the five charted metrics over the last 24 hours.
-- uses: usable_samples
SELECT resource, metric, date_trunc('hour', sampled_at) AS hour_start, count(*) AS samples,
       CASE metric WHEN 'cpu_percent' THEN avg(reading) WHEN 'storage' THEN max(reading)
                   ELSE sum(reading) END AS chart_value
FROM usable_samples
WHERE sampled_at >= TIMESTAMP '2026-06-30' AND sampled_at < TIMESTAMP '2026-07-01'
  AND metric IN ('cpu_percent', 'storage', 'connection_successful', 'connection_failed', 'deadlock')
GROUP BY resource, metric, hour_start
