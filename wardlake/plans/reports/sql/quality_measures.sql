-- The nine quality measures for California and three measures.
-- uses: hospital_metrics
SELECT count(*) AS total_records,
       avg(score) AS avg_score,
       count(*) FILTER (compared_to_national = 'Better') AS better_count,
       count(*) FILTER (compared_to_national = 'Same') AS same_count,
       count(*) FILTER (compared_to_national = 'Worse') AS worse_count,
       100 * better_count / nullif(better_count + same_count + worse_count, 0) AS better_pct,
       min(score) AS min_score,
       max(score) AS max_score,
       count(DISTINCT measure_id) AS unique_measures
FROM hospital_metrics
WHERE state = 'CA' AND measure_id IN ('RETURN_30_CARDIAC', 'RETURN_30_LUNG', 'RETURN_30_RENAL')
