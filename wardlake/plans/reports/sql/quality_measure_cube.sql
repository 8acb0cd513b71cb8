-- The nine quality measures at all four grains.
-- uses: hospital_metrics
SELECT ['state_measure', 'state', 'measure', 'nation'][grouping(state, measure_id) + 1] AS grain,
       state,
       measure_id,
       count(*) AS total_records,
       sum(score)::DOUBLE / count(score) AS avg_score,
       count(*) FILTER (compared_to_national = 'Better') AS better_count,
       count(*) FILTER (compared_to_national = 'Same') AS same_count,
       count(*) FILTER (compared_to_national = 'Worse') AS worse_count,
       100 * better_count / nullif(better_count + same_count + worse_count, 0) AS better_pct,
       min(score) AS min_score,
       max(score) AS max_score,
       count(DISTINCT measure_id) AS unique_measures
FROM hospital_metrics GROUP BY CUBE (state, measure_id)
