-- Runs of breaching windows that start a minute apart.
-- uses: stream_db_alerts
WITH marked AS (
    SELECT *, window_start - INTERVAL 1 MINUTE IS DISTINCT FROM
              lag(window_start) OVER (PARTITION BY resource, metric ORDER BY window_start) AS opens
    FROM stream_db_alerts
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY resource, metric ORDER BY window_start) AS episode FROM marked
)
SELECT resource, metric,
       min(window_start) + INTERVAL 5 MINUTES AS fired_at,
       max(window_start) + INTERVAL 6 MINUTES AS resolved_at,
       count(*) AS windows, max(alert_value) AS peak_value, min(severity) AS severity
FROM numbered GROUP BY resource, metric, episode
