-- Every hospital's mean score per measure and period, beside the previous one.
-- uses: shown_metrics
SELECT facility_id, measure_id, period_end, count(*) AS record_count, avg(score) AS avg_score,
       lag(period_end) OVER by_period AS previous_period_end,
       lag(avg(score)) OVER by_period AS previous_avg_score
FROM shown_metrics WHERE score IS NOT NULL AND period_end IS NOT NULL
GROUP BY facility_id, measure_id, period_end
WINDOW by_period AS (PARTITION BY facility_id, measure_id ORDER BY period_end)
