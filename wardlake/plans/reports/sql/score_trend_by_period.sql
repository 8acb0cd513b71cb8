-- The national mean score per measure and period.
-- uses: hospital_metrics
SELECT measure_id, period_end, count(*) AS record_count, count(score) AS scored_count, avg(score) AS avg_score
FROM hospital_metrics WHERE period_end IS NOT NULL GROUP BY ALL
