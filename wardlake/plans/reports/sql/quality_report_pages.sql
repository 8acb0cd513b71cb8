-- Every entry of every visual of the quality page for three measures, nationally and per state.
-- uses: hospital_metrics
WITH chosen AS (
    SELECT * FROM hospital_metrics WHERE measure_id IN ('RETURN_30_CARDIAC', 'RETURN_30_LUNG', 'RETURN_30_RENAL')
), paged AS (
    SELECT state AS page_state, * FROM chosen WHERE state IS NOT NULL
    UNION ALL SELECT NULL, * FROM chosen
), shown AS (
    SELECT *, 'cards' AS visual, 1 AS entry_no, NULL::VARCHAR AS label FROM paged
    UNION ALL SELECT *, 'comparison', dense_rank() OVER (PARTITION BY page_state ORDER BY state NULLS FIRST), state
              FROM paged
    UNION ALL SELECT *, 'trend', dense_rank() OVER (PARTITION BY page_state ORDER BY period_end), period_end::VARCHAR
              FROM paged WHERE period_end IS NOT NULL
    UNION ALL SELECT *, 'top_ten', row_number() OVER (PARTITION BY page_state ORDER BY score, metric_id) AS place,
                     facility_name
              FROM paged WHERE score IS NOT NULL QUALIFY place <= 10
    UNION ALL BY NAME SELECT 'cards' AS visual, 1 AS entry_no
)
SELECT page_state, visual, entry_no::INT AS entry_no, label,
       if(visual = 'top_ten', min(facility_id), NULL) AS facility_id,
       count(metric_id) AS total_records,
       avg(score) AS avg_score,
       count(*) FILTER (compared_to_national = 'Better') AS better_count,
       count(*) FILTER (compared_to_national = 'Same') AS same_count,
       count(*) FILTER (compared_to_national = 'Worse') AS worse_count,
       100 * better_count / nullif(better_count + same_count + worse_count, 0) AS better_pct,
       count(DISTINCT measure_id) AS unique_measures
FROM shown
GROUP BY page_state, visual, entry_no, label
