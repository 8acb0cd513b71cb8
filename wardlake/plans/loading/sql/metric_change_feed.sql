-- The last dated record of every key beside the key's most recently collected stored row.
-- uses: mergeable_metric_records
WITH incoming AS (
    SELECT * FROM mergeable_metric_records WHERE period_end IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY facility_id, measure_id, period_end)
), kept AS (
    SELECT * REPLACE (upper(measure_id) AS measure_id) FROM visit_metrics
    QUALIFY row_number() OVER (PARTITION BY facility_id, upper(measure_id), period_end
                               ORDER BY collected_at DESC, metric_id DESC) = 1
)
SELECT facility_id, measure_id, period_end,
       CASE WHEN k.metric_id IS NULL THEN 'insert'
            WHEN k.measure_name IS DISTINCT FROM i.measure_name
              OR k.score IS DISTINCT FROM i.score
              OR k.number_of_patients IS DISTINCT FROM i.number_of_patients
              OR k.number_returned IS DISTINCT FROM i.number_returned
              OR k.compared_to_national IS DISTINCT FROM i.compared_to_national
              OR k.period_start IS DISTINCT FROM i.period_start THEN 'update'
            ELSE 'unchanged' END AS action,
       k.score AS old_score, i.score AS new_score,
       k.compared_to_national AS old_comparison, i.compared_to_national AS new_comparison
FROM incoming i LEFT JOIN kept k USING (facility_id, measure_id, period_end)
