-- The mean score per state and measure over the last 365 days.
-- uses: hospital_metrics
SELECT state, measure_id, avg(score) AS avg_score, count(*) AS record_count
FROM hospital_metrics
WHERE score IS NOT NULL AND collected_at >= TIMESTAMP '2026-07-01' - INTERVAL 365 DAYS
GROUP BY ALL
