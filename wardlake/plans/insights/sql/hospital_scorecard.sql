-- Every hospital's latest results against its state and the nation.
-- uses: latest_metrics, shown_hospitals
WITH compared AS (
    SELECT facility_id, measure_id, compared_to_national,
           state IS NOT NULL AND score * count(score) OVER in_state < sum(score) OVER in_state AS below_mean,
           if(score IS NULL, NULL,
              (rank() OVER (nationwide ORDER BY score NULLS LAST) - 1) / count(score) OVER nationwide) AS share
    FROM latest_metrics JOIN shown_hospitals USING (facility_id)
    WINDOW in_state AS (PARTITION BY state, measure_id), nationwide AS (PARTITION BY measure_id)
)
SELECT facility_id, state, overall_rating,
       count(measure_id) AS measures,
       count(*) FILTER (compared_to_national = 'Better') AS better_count,
       count(*) FILTER (compared_to_national = 'Worse') AS worse_count,
       count(*) FILTER (below_mean) AS below_state_mean,
       avg(share) AS mean_percentile
FROM shown_hospitals LEFT JOIN compared USING (facility_id)
GROUP BY ALL
